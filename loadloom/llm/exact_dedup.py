"""Exact deduplication using composable polynomial fingerprints and chunk-level verification.

The fingerprint of bytes ``s`` is the sum of ``s[i] * base**i`` modulo a prime. Because
``H(x + y) = H(x) + base**len(x) * H(y)``, the chunks of a large document can be hashed by different
tasks, shifted by their offsets and summed. Fingerprints only identify candidate groups. Each member
is then compared with the group's canonical document, so a hash collision never causes data loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from loadloom.llm.batches import Batches
from loadloom.llm.skew import with_group_totals
from loadloom.operators.lanes import get_shuffle_partitions
from loadloom.sources.storage import materialize

PRIME = (1 << 61) - 1
BASE = 0x1B873593CC9E2D51
CHUNK_BYTES = 1 << 16
# Target number of group members per salt bucket. Each bucket gets one copy of the canonical text.
MEMBERS_PER_LANE = 64

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_GROUP_KEYS = ["n_bytes", "fingerprint"]


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = BASE
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``fingerprint`` and ``variant``, one
    row per document. Null text is treated as empty. Rows with the same id and text count once. Rows
    that share only the id are separate documents, distinguished by ``variant``. Rows with a null id
    are dropped, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        variant_key().alias("variant"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    pending = materialize(compute_fingerprints(texts, chunk_bytes, base))
    verified = []
    while True:
        candidates = materialize(_group_by_fingerprint(pending))
        collisions = materialize(_find_hash_collisions(texts, candidates, chunk_bytes))
        if collisions.isEmpty():
            break
        verified.append(
            _group_by_fingerprint(pending.join(collisions, _DOCUMENT_KEYS, "left_anti"))
        )
        pending = materialize(pending.join(collisions, _DOCUMENT_KEYS, "left_semi"))
    return reduce(DataFrame.unionByName, verified, candidates).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "fingerprint",
        "variant",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, with all columns. Drop rows with a null id."""
    canonical_keys = find_exact_duplicates(docs).filter("kept").select(*_DOCUMENT_KEYS)
    keyed_docs = docs.select(
        "doc_id", variant_key().alias("variant"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(canonical_keys, _DOCUMENT_KEYS, "left_semi")
        .dropDuplicates(_DOCUMENT_KEYS)
        .select("row.*")
    )


def variant_key() -> Column:
    """Return a hash of the text, used to distinguish documents that share an id."""
    return xxhash64(coalesce("text", lit("")))


def normalise_text(text: Column) -> Column:
    """Normalise text for comparison: lowercase ASCII letters and treat null as empty."""

    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(lower, "string")(coalesce(text, lit("")))


def compute_fingerprints(texts: DataFrame, chunk_bytes: int, base: int) -> DataFrame:
    """Compute ``n_bytes`` and ``fingerprint`` from each document's ``bytes``.

    Single-chunk documents are hashed map-side. Only the chunks of longer documents are shuffled.
    """
    hash_udf = _make_chunk_hasher(chunk_bytes, base)
    is_single_chunk = col("n_bytes") <= chunk_bytes
    chunks = _split_into_chunks(
        texts.withColumn("n_bytes", length("bytes")), chunk_bytes
    )
    repartitioned = chunks.withColumns(
        {
            "term": hash_udf(when(is_single_chunk, col("chunk")), "start"),
            "chunk": when(~is_single_chunk, col("chunk")),
        }
    ).repartition(*_DOCUMENT_KEYS, "start")
    terms = repartitioned.withColumn(
        "term", coalesce("term", hash_udf("chunk", "start"))
    ).drop("chunk")
    fingerprint = expr(f"bigint(sum(CAST(term AS decimal(19, 0))) % {PRIME})")
    return (
        terms.distinct()
        .groupBy(*_DOCUMENT_KEYS, "n_bytes")
        .agg(fingerprint.alias("fingerprint"))
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    offsets_expr = (
        f"explode(sequence(0, greatest(length(bytes) - 1, 0), {chunk_bytes})) AS start"
    )
    chunk = expr(f"substring(bytes, start + 1, {chunk_bytes})")
    return texts.selectExpr("*", offsets_expr).withColumn("chunk", chunk).drop("bytes")


def _make_chunk_hasher(chunk_bytes: int, base: int):
    """Build a UDF that computes a chunk's fingerprint term from its bytes and offset."""
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("chunk_bytes must be from 1 to 2**24, or the sums overflow.")

    def hash_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        powers = accumulate(
            repeat(base, chunk_bytes - 1), lambda acc, x: acc * x % PRIME, initial=1
        )
        # Split the powers into high and low halves so that the weighted sums fit in 64 bits.
        halves = np.stack(np.divmod(np.fromiter(powers, np.int64), 1 << 31))

        def hash_chunk(chunk: bytes | None, offset: int) -> int | None:
            if chunk is None:
                return None
            high, low = (
                halves[:, : len(chunk)] @ np.frombuffer(chunk.lower(), np.uint8)
            ).tolist()
            return ((high << 31) + low) * pow(base, offset, PRIME) % PRIME

        for chunks, offsets in batches:
            yield pa.array(
                map(hash_chunk, chunks.to_pylist(), offsets.to_pylist()), pa.int64()
            )

    return arrow_udf(hash_batches, "long")


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    doc_key_expr = f"struct({', '.join(_DOCUMENT_KEYS)})"
    aggregations = {"keeper": ("max", doc_key_expr), "group_size": ("sum", "1")}
    grouped = with_group_totals(fingerprints, _GROUP_KEYS, "doc_id", **aggregations)
    return grouped.withColumn("kept", expr(f"keeper = {doc_key_expr}"))


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Find members that differ from their group's canonical document. Large groups are salted."""
    num_buckets_expr = (
        f"least(ceil(group_size / {MEMBERS_PER_LANE}), {get_shuffle_partitions(texts)})"
    )
    salts_expr = f"if(kept, sequence(0L, {num_buckets_expr} - 1), array(pmod(xxhash64(doc_id), {num_buckets_expr})))"
    members = texts.join(
        candidates.filter("group_size > 1"), _DOCUMENT_KEYS
    ).selectExpr(
        *_DOCUMENT_KEYS, "keeper", "kept", "bytes", f"explode({salts_expr}) AS lane"
    )
    partition_keys = ["keeper", "start", "lane"]
    return (
        _split_into_chunks(members, chunk_bytes)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, desc("kept"))
        .select(*_DOCUMENT_KEYS, "kept", "chunk")
        .mapInArrow(_find_mismatched_chunks, "doc_id long, variant long")
    )


def _find_mismatched_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the document keys of chunks that differ from their canonical chunk.

    Input must be sorted so that each canonical chunk directly precedes those compared with it.
    """
    expected = None
    for batch in batches:
        mismatch_mask = []
        for is_canonical, chunk in zip(batch["kept"].to_pylist(), batch["chunk"]):
            actual = chunk.as_py().lower()
            expected = actual if is_canonical else expected
            mismatch_mask.append(actual != expected)
        yield batch.select(_DOCUMENT_KEYS).filter(pa.array(mismatch_mask, pa.bool_()))
