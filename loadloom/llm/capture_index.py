"""A two-level index of web captures, keyed by URL with the host reversed (SURT).

Entries are sorted by key into shards, and each shard is split into compressed blocks. A shard ends
with its block index: the first key, last key and byte range of every block. A lookup runs a binary
search over the shard bounds, then over the block index, and reads only blocks that may contain its
keys. Pages of a site and its subdomains sort together, so one range scan can list them.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.batches import Batches, rows_to_batches, batches_to_rows
from loadloom.llm.task_files import GzipMemberReader, GzipMemberWriter
from loadloom.operators.lanes import get_shuffle_partitions

ENTRIES_PER_BLOCK = 1024
# Each search task holds all shard bounds in memory. There is one shard per shuffle partition.
MAX_SHARDS = 200_000

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_SHARD_SCHEMA = pa.schema(
    {"first": pa.string(), "last": pa.string(), **_LOCATION_FIELDS}
)
_HIT_SCHEMA = pa.schema({**_LOCATION_FIELDS, "low": pa.string(), "high": pa.string()})
_ENTRY_SCHEMA = pa.schema({"key": pa.string(), "entry": pa.string()})


def url_key(url: Column) -> Column:
    """Build a URL sort key: ``https://www.Example.org/A?y&x#z`` becomes ``org,example)/a?x&y``."""
    bare_url = regexp_replace(
        lower(trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]*@)?|(?s)#.*", ""
    )
    bare_url = regexp_replace(bare_url, r"[\x00-\x20]", "%20")
    authority = regexp_extract(bare_url, "^[^/?]*", 0)
    host = regexp_replace(authority, r"^www[0-9]*\.|\.?(:[0-9]*)?$", "")
    port = regexp_extract(authority, ":(?!80$|443$)[0-9]+$", 0)
    path = regexp_extract(bare_url, "^[^/?]*/?([^?]*)", 1)
    query_params = array_remove(
        split(regexp_extract(bare_url, r"(?s)\?(.*)", 1), "&"), ""
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat(reversed_host, port, lit(")/"), concat_ws("?", path, query))


def write_index(
    entries: DataFrame, folder: str, per_block: int = ENTRIES_PER_BLOCK
) -> None:
    """Write a sharded index of ``key`` and ``entry`` strings.

    Neither may contain line breaks, and keys may not contain spaces. The entry is part of the sort
    order, so even a hot key with many captures is spread across shards.
    """
    partitioned = entries.select("key", "entry").repartitionByRange("key", "entry")
    write_partition = partial(
        _write_shard, folder=f"{folder}/blocks", per_block=per_block
    )
    shards = partitioned.sortWithinPartitions("key", "entry").mapInArrow(
        write_partition, from_arrow_schema(_SHARD_SCHEMA)
    )
    shards.repartition(1).write.parquet(f"{folder}/shards")


def search_index(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and ``entry`` rows in any ``low`` to ``high`` range, each only once."""
    shards_df = ranges.sparkSession.read.schema(
        from_arrow_schema(_SHARD_SCHEMA)
    ).parquet(f"{folder}/shards")
    shards = sorted(map(tuple, shards_df.take(MAX_SHARDS + 1)))
    if len(shards) > MAX_SHARDS:
        raise ValueError(f"The index has more than {MAX_SHARDS} shards.")
    blocks_dir = f"{folder}/blocks"
    query_ranges = (
        ranges.select("low", "high").dropna().distinct().repartitionByRange("low")
    )
    return (
        query_ranges.sortWithinPartitions("low")
        .mapInArrow(
            partial(_find_blocks, shards=shards, folder=blocks_dir),
            from_arrow_schema(_HIT_SCHEMA),
        )
        .repartition(get_shuffle_partitions(ranges), "file", "offset")
        .sortWithinPartitions("file", "offset", "low")
        .mapInArrow(
            partial(_read_blocks, folder=blocks_dir), from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def _write_shard(
    batches: Batches, folder: str, per_block: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched(batches_to_rows(batches), per_block)
    if not (first_block := next(blocks, None)):
        return
    with GzipMemberWriter(folder, ".cdxj.gz") as shard:
        block_index = []
        for block in chain([first_block], blocks):
            lines = "".join(f"{key} {entry}\n" for key, entry in block)
            block_index.append(
                (block[0][0], block[-1][0], *shard.append(lines.encode()))
            )
        location = shard.append(json.dumps(block_index).encode())
    yield from rows_to_batches(
        [(block_index[0][0], block_index[-1][1], shard.name, *location)], _SHARD_SCHEMA
    )


def _find_blocks(
    batches: Batches, shards: list[tuple], folder: str
) -> Iterator[pa.RecordBatch]:
    with GzipMemberReader(folder) as reader:
        read_block_index = lru_cache(8)(
            lambda *location: json.loads(reader.read(*location))
        )
        hits = (
            (file, offset, length, low, high)
            for low, high in batches_to_rows(batches)
            for _, _, file, *location in _find_overlapping_spans(shards, low, high)
            for _, _, offset, length in _find_overlapping_spans(
                read_block_index(file, *location), low, high
            )
        )
        yield from rows_to_batches(hits, _HIT_SCHEMA)


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return spans overlapping a key range, given sorted ``(first_key, last_key, ...)`` spans."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_right(spans, high, key=itemgetter(0))]


def _read_blocks(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    def iter_entries(reader: GzipMemberReader) -> Iterator[list[str]]:
        current_block, lines, cursor = None, [], 0
        for *block, low, high in batches_to_rows(batches):
            if block != current_block:
                text = reader.read(*block).decode()
                current_block = block
                lines = [x.split(" ", 1) for x in text.split("\n")[:-1]]
                cursor = 0
            start = bisect_left(lines, low, lo=cursor, key=itemgetter(0))
            cursor = bisect_right(lines, high, lo=start, key=itemgetter(0))
            yield from lines[start:cursor]

    with GzipMemberReader(folder) as reader:
        yield from rows_to_batches(iter_entries(reader), _ENTRY_SCHEMA)
