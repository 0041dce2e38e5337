"""Near-duplicate detection using 64-bit SimHash and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in one of their
``m`` segments. Distinct fingerprints are indexed by each segment's value. A fingerprint probes each
index with the Hamming ball around its own value, and candidates are verified on the full distance,
so there are no false negatives. Identical fingerprints are searched once, and edges are contracted
to stars within each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from loadloom.llm.batches import Batches
from loadloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edge_stream,
)
from loadloom.llm.skew import with_group_totals
from loadloom.operators.lanes import lookup
from loadloom.sources.storage import materialize
from loadloom.sources.tables import ensure_min_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Two 32-bit segments keep the indexes sparse up to a few billion distinct fingerprints.
SEGMENTS = 2
# Buckets with more fingerprints than this are split into tiles that separate tasks search.
TILE_SIZE = 512

_SLAB_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BUCKET_KEYS = ["segment", "value"]


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed long) and ``component_id`` (lowest connected id).

    Null or blank text has fingerprint 0 and is matched normally. Each input row produces one output
    row, so duplicate rows are preserved, and a shared id does not create an edge. Rows with a null
    id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    texts = ensure_min_partitions(
        docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(texts.select(col("doc_id").cast("long"), fingerprint))
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    # Use sort-merge joins: per-document rows are small on disk but much larger once broadcast.
    joined = lookup(
        fingerprints.hint("merge"), roots, "fingerprint", spread_by="doc_id"
    )
    joined = materialize(
        joined.withColumn("root", coalesce("root", "fingerprint"))
    ).hint("merge")
    components = with_group_totals(
        joined, ["root"], "doc_id", component_id=("min", "doc_id")
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each component, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are dropped.
    """
    canonical = simhash_components(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        rows.join(canonical, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(text_bytes: bytes) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in _iter_shingle_batches(text_bytes, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_text(value.as_py() or b"") for value in texts), pa.int64()
        )

    return arrow_udf(hash_batch, "long")(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = SEGMENTS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return fingerprint edges ``a``, ``b`` with the same connectivity as all matching pairs."""
    if num_segments not in (2, 4, 8):
        raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")
    width = 64 // num_segments
    segment_exprs = (
        f"shiftrightunsigned(fingerprint, {width * segment}) & {(1 << width) - 1}"
        for segment in range(num_segments)
    )
    entries = materialize(fingerprints.select("fingerprint").distinct()).selectExpr(
        "fingerprint",
        f"posexplode(array({', '.join(segment_exprs)})) AS (segment, value)",
    )
    tile_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("tiles > 1"))

    index = (
        entries.join(skewed_buckets, _BUCKET_KEYS, "left")
        .withColumn("tile", expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1))"))
        .groupBy(*_BUCKET_KEYS, "tile")
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Compare neighbouring buckets only once: the higher value probes the lower.
    probes = (
        entries.withColumn(
            "flip",
            explode(lit(_hamming_ball_masks(width, max_distance // num_segments))),
        )
        .filter("(value ^ flip) <= value")
        .selectExpr("fingerprint", "segment", "value ^ flip AS value")
        .join(skewed_buckets, _BUCKET_KEYS, "left")
        .selectExpr(
            "fingerprint",
            *_BUCKET_KEYS,
            "explode(sequence(0L, nvl(tiles, 1) - 1)) AS tile",
        )
    )
    neighbours = f"filter(members, m -> bit_count(m ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    # Use a sort-merge join: Spark's size estimate ignores explode, so it would broadcast the probes.
    matches = probes.join(index.hint("merge"), [*_BUCKET_KEYS, "tile"])
    return matches.selectExpr("fingerprint", neighbours).mapInArrow(
        _contract_match_batches, EDGE_SCHEMA
    )


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _iter_shingle_batches(text_bytes: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk of text at a time, to limit memory use on very large texts."""
    words, offset, is_short = [], 0, True
    while offset < len(text_bytes):
        space_match = _SPACE.search(text_bytes, offset + _SLAB_BYTES)
        end = space_match.end() if space_match else len(text_bytes)
        words += text_bytes[offset:end].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
        offset = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _contract_match_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    def extract_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        src = np.repeat(batch["fingerprint"].to_numpy(), batch["near"].value_lengths())
        return src, batch["near"].flatten().to_numpy()

    return contract_edge_stream(map(extract_edges, batches))
