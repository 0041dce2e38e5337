"""Tests for exact deduplication."""

from __future__ import annotations

import duckdb
import pytest

from loadloom.llm import queries
from loadloom.llm.exact_dedup import (
    BASE,
    PRIME,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def deduplicate_brute_force(texts: list[str | None]) -> list[tuple]:
    normalized = [(text or "").encode().lower() for text in texts]
    groups = [
        [doc_id for doc_id, text in enumerate(normalized) if text == key]
        for key in normalized
    ]
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in enumerate(groups)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPY_GROUPS_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copy_groups(spark, data_dir), expected)


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    long_text = generate_text(1, 25_000)
    texts = [
        long_text,
        long_text.replace("a", "A"),
        long_text[:-1] + "#",
        "É",
        "é",
        "",
        None,
        "a",
        "a\0",
        "Seven b",
    ]
    result_df = find_exact_duplicates(table(spark, enumerate(texts)), chunk_bytes)
    assert to_sorted_tuples(result_df, *GROUP_COLUMNS) == deduplicate_brute_force(texts)
    for doc_id, fingerprint in to_sorted_tuples(result_df, "doc_id", "fingerprint"):
        expected = 0
        for byte in reversed((texts[doc_id] or "").encode().lower()):
            expected = (expected * BASE + byte) % PRIME
        assert fingerprint == expected


def test_resolves_hash_collisions_in_large_group(spark, like_a_cluster):
    # With base 1, all anagrams collide.
    texts = ["abcd", "ABDC", "dcba"] * 90 + ["other"]
    result_df = find_exact_duplicates(
        table(spark, enumerate(texts)), chunk_bytes=2, base=1
    )
    assert to_sorted_tuples(result_df, *GROUP_COLUMNS) == deduplicate_brute_force(texts)


def test_handles_duplicate_rows_duplicate_ids_and_extra_columns(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "B"), (None, "b"), (3, None), (3, "")]
    docs_df = with_conflicting_columns(table(spark, rows))
    expected = [(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert to_sorted_tuples(find_exact_duplicates(docs_df), *GROUP_COLUMNS) == expected
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "nvl(text, '')") == [
        (1, "a"),
        (2, "B"),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
