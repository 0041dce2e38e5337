"""Hierarchical packing of documents into training sequences of multiple context sizes.

Documents are partitioned into pools by a seeded hash. Within a pool, each is assigned to the
smallest tier it fits; documents exceeding the largest tier are split into full-length chunks first.
Tiers are packed from largest to smallest, and the space left after a sequence's first piece is
filled from the smaller tiers. Each tier's sequences are then grouped into training steps with equal
token counts and near-equal attention cost. Copies of a document, such as those produced by mixing,
are packed in successive epochs so that they do not share a sequence or a step.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from loadloom.llm.batches import Batches, to_binary_array, slice_by_bytes
from loadloom.llm.tokens import TOKEN_DTYPE, WordwiseEncoder
from loadloom.sources.storage import read_text_file

# Target text size per task. A task tokenizes each distinct word in its pools only once.
TASK_BYTES = 80 << 20
# An id exceeding both this row count and this fraction of all rows is salted across pools.
HOT_ROWS, HOT_SHARE = 1000, 0.001

_SEQUENCE_SCHEMA = (
    "sequence_id long, step_id long, epoch int, context_size int, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packed sequences and training steps."""

    end_id: int
    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    tokens_per_step: int = 1 << 16
    # Average text size per pool. Each pool has at most one partially filled sequence per epoch.
    pool_bytes: int = 8 << 20
    # Copies of a document are assigned round-robin across this many epochs.
    epochs: int = 8
    seed: int = 42

    def __post_init__(self):
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or not self.tiers
            or self.tiers[0] < 1
        ):
            raise ValueError("The tiers must be positive and ascending.")
        if self.tokens_per_step < self.tiers[-1]:
            raise ValueError("A step must hold a sequence of the longest tier.")
        if self.epochs < 1:
            raise ValueError("There must be at least one epoch.")


class Piece(NamedTuple):
    """A contiguous token span from one document in a pool. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack every token exactly once.

    Returns one row per sequence: ``sequence_id``, ``step_id``, ``epoch``, ``context_size``,
    ``token_ids`` (little-endian uint32, without padding) and ``pieces``. Sequence and step ids are
    unique but not consecutive.

    Null or empty text produces only the end token. Every row is packed: duplicates (same id and
    text) go to successive epochs, and null ids are preserved. Other columns are ignored. Empty
    input returns an empty DataFrame. The result is deterministic for a given input and seed unless
    an id is a hot key.
    """
    spark = docs.sparkSession
    definition = read_text_file(spark, tokenizer_path)
    if not definition:
        raise FileNotFoundError(f"There is no tokenizer at {tokenizer_path}.")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    num_rows, total_bytes = texts.selectExpr(
        "count(*)", "nvl(sum(octet_length(text) + 32L), 1)"
    ).first()
    num_pools = math.ceil(total_bytes / packing.pool_bytes)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        num_pools, num_cores * math.ceil(total_bytes / TASK_BYTES / num_cores)
    )

    row_hash = xxhash64(lit(packing.seed), "doc_id", "text", _salt(texts, num_rows))
    hashed = texts.withColumn("draw", row_hash).withColumn(
        "pool", pmod("draw", lit(num_pools))
    )
    return (
        hashed.repartitionById(
            num_partitions, (col("pool") % num_partitions).cast("int")
        )
        .sortWithinPartitions("pool", "draw")
        .mapInArrow(
            partial(_pack_pools, definition=definition, packing=packing),
            _SEQUENCE_SCHEMA,
        )
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences by tier. At most one is not full."""
    sequences = defaultdict(list)
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        tail_start = length - length % max_tier
        sequences[max_tier] += (
            [Piece(max_tier, doc_index, start)]
            for start in range(0, tail_start, max_tier)
        )
        if length > tail_start:
            pending.append(Piece(length - tail_start, doc_index, tail_start))
    pending.sort()

    while pending:
        sequence = [pending.pop()]
        tier = tiers[bisect_left(tiers, sequence[0].length)]
        remaining = tier - sequence[0].length
        while remaining and pending:
            num_fitting = bisect_right(pending, remaining, key=itemgetter(0))
            # Take the longest piece that fits. If none fits, split the shortest.
            piece = pending.pop(max(num_fitting - 1, 0))
            if piece.length > remaining:
                insort(
                    pending,
                    Piece(
                        piece.length - remaining,
                        piece.document,
                        piece.start + remaining,
                    ),
                )
                piece = piece._replace(length=remaining)
            sequence.append(piece)
            remaining -= piece.length
        sequences[tier].append(sequence)
    return {tier: packed for tier, packed in sequences.items() if packed}


def balance_steps(
    sequences: list[list[Piece]], batch_size: int
) -> list[list[list[Piece]]]:
    """Group sequences into steps of ``batch_size``, balancing the sum of squared piece lengths.

    Any leftover sequences form a final partial step.
    """
    costs = np.array([sum(piece.length**2 for piece in pieces) for pieces in sequences])
    order = np.argsort(-costs, kind="stable")
    num_steps, remainder = divmod(len(sequences), batch_size)
    steps = np.empty((num_steps, batch_size), int)
    loads = np.zeros(num_steps, np.int64)
    for slot, indices in enumerate(order[remainder:].reshape(batch_size, num_steps)):
        steps_by_load = np.argsort(loads, kind="stable")
        steps[steps_by_load, slot] = indices
        loads[steps_by_load] += costs[indices]
    assignments = [*steps.tolist(), order[:remainder].tolist()]
    return [[sequences[index] for index in step] for step in assignments if step]


def _salt(texts: DataFrame, num_rows: int) -> Column:
    """Build a salt column for hot ids. Fewer than 1 / HOT_SHARE keys are collected."""
    key = xxhash64("doc_id")
    hot_counts = (
        texts.groupBy(key)
        .count()
        .filter(col("count") > max(HOT_ROWS, HOT_SHARE * num_rows))
    )
    hot_keys = [row[0] for row in hot_counts.collect()]
    return (
        when(key.isin(hot_keys), spark_partition_id())
        if hot_keys
        else lit(None).cast("int")
    )


def _pack_pools(
    batches: Batches, definition: str, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encoder = WordwiseEncoder(definition)
    for pool_id, pool_batches in groupby(_split_by_pool(batches), key=itemgetter(0)):
        doc_ids, hashes, documents = [], [], []
        for _, batch in pool_batches:
            token_ids, offsets = encoder.encode(batch["text"])
            tokens_with_eos = np.insert(token_ids, offsets[1:], packing.end_id)
            documents += np.split(
                tokens_with_eos, offsets[1:-1] + np.arange(1, len(batch))
            )
            doc_ids += batch["doc_id"].to_pylist()
            hashes += batch["draw"].to_pylist()
        # Hashes are sorted and duplicate rows share a hash, so this numbers the copies of each row.
        epochs = (
            np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
        ) % packing.epochs
        yield _pack_pool(pool_id, doc_ids, documents, epochs, packing)


def _split_by_pool(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        runs = np.unique(
            batch["pool"].to_numpy(), return_index=True, return_counts=True
        )
        for pool_id, start, count in zip(*(values.tolist() for values in runs)):
            pool_batch = batch.slice(start, count)
            yield from (
                (pool_id, pool_batch[row_slice])
                for row_slice in slice_by_bytes(pool_batch["text"])
            )


def _pack_pool(
    pool_id: int,
    doc_ids: list[int | None],
    documents: list[np.ndarray],
    epochs: np.ndarray,
    packing: PackingConfig,
) -> pa.RecordBatch:
    lengths = [len(tokens) for tokens in documents]
    steps = []
    for epoch in np.unique(epochs).tolist():
        epoch_lengths = np.where(epochs == epoch, lengths, 0).tolist()
        for tier, packed in pack_tiers(epoch_lengths, packing.tiers).items():
            tier_steps = balance_steps(packed, packing.tokens_per_step // tier)
            steps += ((epoch, tier, step) for step in tier_steps)
    sequences = [sequence for *_, step in steps for sequence in step]
    step_indices = np.repeat(np.arange(len(steps)), [len(step) for *_, step in steps])
    pieces, tokens, byte_offsets = [], [], [0]
    for sequence in sequences:
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        placements = zip(sequence, offsets)
        pieces.append(
            [
                (doc_ids[d], start, n, lengths[d], offset)
                for (n, d, start), offset in placements
            ]
        )
        tokens += (documents[d][start : start + n] for n, d, start in sequence)
        byte_offsets.append(byte_offsets[-1] + num_tokens * TOKEN_DTYPE.itemsize)
    fields = [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
    return pa.record_batch(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(sequences)),
            "step_id": (pool_id << 32) + step_indices,
            "epoch": np.array([epoch for epoch, _, _ in steps], np.int32)[step_indices],
            "context_size": np.array([tier for _, tier, _ in steps], np.int32)[
                step_indices
            ],
            "token_ids": to_binary_array(
                np.concatenate(tokens), np.array(byte_offsets)
            ).cast(pa.binary()),
            "pieces": pa.array(pieces, pa.list_(pa.struct(fields))),
        }
    )
