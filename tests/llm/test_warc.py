"""Tests for WARC archives and the capture index. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from loadloom.llm import queries, warc
from loadloom.llm.capture_index import search_index, url_key, write_index
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
PAGE_ROWS = [
    *(
        (n, f"https://{'abc'[n % 3]}.example.org/{n % 40}", f"<p>{n % 50}</p>")
        for n in range(150)
    ),
    (200, "http://example.org/", generate_text(8, 200_000)),
    (201, "http://example.organic/", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
    (202, None, None),
    (203, "http://example.net/a b\r\nWARC-Type: x", ""),
    (204, "", "é"),
    (None, "http://example.net/no-id", "é"),
    *[(205, "http://example.net/twice", "twice")] * 2,
]


def build_expected_captures(
    rows: list[tuple], url_filter=lambda url: True
) -> list[tuple]:
    captures = []
    for page_id, url, html in rows:
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        if url_filter(url or ""):
            captures.append((page_id, *record_fields, (html or "").encode()))
    return sorted(
        captures, key=lambda capture: -1 if capture[0] is None else capture[0]
    )


def collect_captures(captures) -> list[tuple]:
    return to_sorted_tuples(captures, "page_id", "record_type", "refers_to", "payload")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    pages = with_conflicting_columns(table(spark, PAGE_ROWS, PAGES_SCHEMA))
    warc.write_archive(pages, archive_dir, file_bytes=4000, entries_per_block=3)
    return archive_dir


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/A?y=1&x=2#z": "org,example)/a?x=2&y=1",
        "http://me@blog.example.org:80": "org,example,blog)/",
        "example.org:8080/a/?": "org,example:8080)/a/",
        "": ")/",
    }
    urls = table(spark, zip(expected_keys), "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_fetch_urls_returns_all_archived_pages(spark, archive):
    urls = table(spark, PAGE_ROWS, PAGES_SCHEMA).select(warc.target_url().alias("url"))
    assert collect_captures(warc.fetch_urls(urls, archive)) == build_expected_captures(
        PAGE_ROWS
    )


def test_url_and_domain_lookups_return_only_matching_captures(spark, archive):
    urls = table(
        spark,
        [("HTTP://www.b.example.org/1#x",), ("http://a.absent",), (None,)],
        "url string",
    )
    expected = build_expected_captures(
        PAGE_ROWS, lambda url: url == "https://b.example.org/1"
    )
    assert (
        len(expected) == 2
        and collect_captures(warc.fetch_urls(urls, archive)) == expected
    )
    domains = table(spark, [("example.org",), ("a.example.org",)], "domain string")
    expected = build_expected_captures(PAGE_ROWS, lambda url: "example.org/" in url)
    assert collect_captures(warc.fetch_domains(domains, archive)) == expected


def test_warc_files_can_be_read_sequentially_without_index(archive):
    record_types = []
    for path in Path(archive, "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(r"\nWARC-Type: (re\w+)", header.decode())
            remaining = remaining[size + 4 :]
    assert sorted(record_types) == sorted(
        capture[1] for capture in build_expected_captures(PAGE_ROWS)
    )


def test_hot_key_spans_shards_and_search_reads_only_matching_blocks(
    spark, like_a_cluster, tmp_path
):
    entries = spark.range(900).selectExpr(
        "if(id < 600, 100 + id, 999) || '' key", "id || '' entry"
    )
    write_index(entries, str(tmp_path), per_block=10)
    shards = sorted(spark.read.parquet(f"{tmp_path}/shards").collect())
    assert sum(shard.last == "999" for shard in shards) > 1
    # Deliberately corrupt the first block so that any attempt to read it fails.
    first_shard_path = tmp_path / "blocks" / shards[0].file
    first_shard_path.write_bytes(bytes(20) + first_shard_path.read_bytes()[20:])
    ranges = table(
        spark,
        [("999", "999"), ("150", "151"), ("151", "152")],
        "low string, high string",
    )
    actual = to_sorted_tuples(search_index(ranges, str(tmp_path)), "int(entry)")
    assert actual == list(zip([50, 51, 52, *range(600, 900)]))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark, [(n, "http://a.example", "x" * (n // 2)) for n in range(4)], PAGES_SCHEMA
    )
    warc.write_archive(pages, str(tmp_path), min_revisit_bytes=1)
    actual = to_sorted_tuples(
        warc.fetch_urls(pages, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == [(0, None), (1, None), (2, 3), (3, None)]


def test_empty_archive_returns_no_captures(spark, tmp_path):
    warc.write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        warc.fetch_urls(
            table(spark, PAGE_ROWS[:1], PAGES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )


def test_archived_pages_reports_payload_size_and_digest(spark, data_dir):
    pages = to_sorted_tuples(
        queries.read(spark, data_dir, "pages"), "page_id", "binary(html)"
    )
    expected = [
        (n, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        for n, p in pages
    ]
    result = queries.archived_pages(spark, data_dir)
    assert (
        to_sorted_tuples(result, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
