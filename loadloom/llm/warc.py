"""Write pages to WARC 1.1 files and read them back through the capture index.

Each record is a separate gzip member. Payloads are deduplicated: duplicate captures are written as
revisit records, whose index entries also point to the response, so one lookup locates both.

An archive folder contains ``records/`` (the WARC files), ``captures/`` (a Parquet manifest of all
records) and ``index/``. WARC files missing from the manifest are orphans left by lost tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.batches import Batches, rows_to_batches, batches_to_rows
from loadloom.llm.capture_index import (
    ENTRIES_PER_BLOCK,
    search_index,
    url_key,
    write_index,
)
from loadloom.llm.skew import with_group_totals
from loadloom.llm.task_files import GzipMemberReader, GzipMemberWriter
from loadloom.operators.lanes import lookup, get_shuffle_partitions
from loadloom.sources.storage import materialize

FILE_BYTES = 1 << 30
# Records in the same byte range of this size are read by one task, in offset order.
READ_RANGE_BYTES = 1 << 22

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_ENTRY_SCHEMA = pa.schema({"record": _LOCATION_TYPE, "response": _LOCATION_TYPE})
_CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "record": _LOCATION_TYPE,
    }
)
_FETCHED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder on shared storage.

    Among identical payloads of at least ``min_revisit_bytes``, the highest ``page_id`` becomes the
    response (null IDs rank lowest) and the rest become revisits. Null html is written as an empty
    payload, and a null URL falls back to ``target_url``. Exact duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    records = pages.select(
        col("page_id").cast("long"),
        target_url().alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn(
        "record_id", expr("md5(concat_ws(' ', page_id, xxhash64(payload), url))")
    )
    write_partition = partial(
        _write_records,
        folder=f"{folder}/records",
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    joined = records.join(
        _find_revisits(records, min_revisit_bytes), "record_id", "left"
    )
    joined = joined.select("page_id", "url", "record_id", "payload", "response")
    joined.mapInArrow(
        write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    ).write.parquet(f"{folder}/captures")

    captures = spark.read.schema(from_arrow_schema(_CAPTURE_SCHEMA)).parquet(
        f"{folder}/captures"
    )
    responses = captures.where("response_id IS NULL")
    locations = (
        responses.groupBy("record_id")
        .agg(F.min("record"))
        .toDF("response_id", "response")
    )
    revisits = lookup(
        captures.where("response_id IS NOT NULL"), locations, "response_id", "record_id"
    )
    entries = revisits.unionByName(responses, allowMissingColumns=True).select(
        url_key(col("url")).alias("key"),
        to_json(struct(*_ENTRY_SCHEMA.names)).alias("entry"),
    )
    write_index(entries, f"{folder}/index", entries_per_block)


def fetch_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture matching a ``url`` once, ignoring scheme, case and query parameter order.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for revisits, the response's page
    ID), the full ``payload`` and its ``payload_digest``. Raises an error if a payload does not
    match its digest.
    """
    key = url_key(col("url"))
    return _fetch_key_ranges(urls.select(key.alias("low"), key.alias("high")), folder)


def fetch_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Fetch all captures of each ``domain`` and its subdomains, with the ``fetch_urls`` schema."""
    host = substring_index(url_key(col("domain")), ")", 1)
    prefixes = explode(array(*(concat(host, lit(delimiter)) for delimiter in "),:")))
    lower_bounds = domains.select(prefixes.alias("low"))
    return _fetch_key_ranges(
        lower_bounds.withColumn("high", concat("low", lit("\U0010ffff"))), folder
    )


def target_url() -> Column:
    """Return the page's ``url``, or a placeholder built from ``page_id`` if the URL is null."""
    return coalesce("url", concat_ws("/", lit("http://no-url.invalid"), "page_id"))


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``record_id`` to its ``response``, shuffling digests, not payloads."""
    digests = materialize(
        records.where(length("payload") >= min_bytes).select(
            "page_id", "url", "record_id", unhex(sha2("payload", 256)).alias("content")
        )
    )
    response_agg = ("max", "struct(page_id, url, record_id)")
    grouped = with_group_totals(
        digests, ["content"], "record_id", response=response_agg
    )
    revisits = grouped.where("record_id != response.record_id").select(
        "record_id", "response"
    )
    return materialize(revisits.distinct())


def _fetch_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    entry = from_json("entry", from_arrow_schema(_ENTRY_SCHEMA)).alias("entry")
    offset_bucket = expr(f"record.offset DIV {READ_RANGE_BYTES}")
    # Index entries are much smaller than their records, so partitions must not be coalesced by size.
    return (
        search_index(ranges, f"{folder}/index")
        .select(entry)
        .select("entry.*")
        .repartition(get_shuffle_partitions(ranges), "record.file", offset_bucket)
        .sortWithinPartitions("record")
        .mapInArrow(
            partial(_read_records, folder=f"{folder}/records"),
            from_arrow_schema(_FETCHED_PAGE_SCHEMA),
        )
    )


def _write_records(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def write_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
        for first_page in pages:
            with GzipMemberWriter(folder, ".warc.gz") as writer:
                writer.append(_build_warcinfo_record(writer.name, date))
                for page_id, url, record_id, payload, response in chain(
                    [first_page], pages
                ):
                    record = _build_page_record(
                        page_id, url, record_id, payload, response, date
                    )
                    location = (writer.name, *writer.append(record))
                    yield url, record_id, response and response["record_id"], location
                    if writer.size >= file_bytes:
                        break

    return rows_to_batches(write_pages(batches_to_rows(batches)), _CAPTURE_SCHEMA)


def _read_records(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    def read_page(location: dict, response_location: dict | None) -> tuple:
        fields, payload = _parse_record(record_reader.read(*location.values()))
        refers_to = None
        if fields["WARC-Type"] == "revisit":
            response_fields, payload = _parse_record(
                response_reader.read(*response_location.values())
            )
            refers_to = _parse_page_id(response_fields)
        digest = _sha1_base32(payload)
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"The record at {location} does not match its digest.")
        url = fields["WARC-Target-URI"]
        record_type = fields["WARC-Type"]
        return _parse_page_id(fields), url, record_type, refers_to, digest, payload

    with GzipMemberReader(folder) as record_reader, GzipMemberReader(
        folder
    ) as response_reader:
        yield from rows_to_batches(
            (read_page(*locations) for locations in batches_to_rows(batches)),
            _FETCHED_PAGE_SCHEMA,
        )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(uuid.uuid4().hex),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        fields, b"software: loadloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page_id: int | None,
    url: str,
    record_id: str,
    payload: bytes,
    response: dict | None,
    date: str,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(response["record_id"]),
            "WARC-Refers-To-Target-URI": _escape_uri(response["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _serialise_record(
        fields,
        _HTTP_HEADER % len(payload) + _BLANK_LINE + (b"" if response else payload),
    )


def _serialise_record(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC header fields and the payload that follows its HTTP header."""
    block_start = record.index(_BLANK_LINE) + len(_BLANK_LINE)
    lines = record[: block_start - len(_BLANK_LINE)].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    payload_start = record.index(_BLANK_LINE, block_start) + len(_BLANK_LINE)
    return fields, record[payload_start : block_start + int(fields["Content-Length"])]


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
