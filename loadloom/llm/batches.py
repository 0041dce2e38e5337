"""Helpers for processing a partition's Arrow batches in bounded-size chunks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 22

_ROWS_PER_BATCH = 512


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one small chunk at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _ROWS_PER_BATCH).columns)
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches, flushing early if the last column reaches ``SLICE_BYTES``."""
    rows = iter(rows)
    for first_row in rows:
        buffer, num_bytes = [], 0
        for row in chain([first_row], rows):
            buffer.append(row)
            num_bytes += sys.getsizeof(row[-1])
            if len(buffer) == _ROWS_PER_BATCH or num_bytes >= SLICE_BYTES:
                break
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each value's start, then the total size."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
