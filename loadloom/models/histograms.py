"""Executor-side routines for tree training and scoring: binning, row routing and histograms.

Rows are stored in blocks, which are dicts of arrays. ``codes`` packs the bins of two features into
one integer, so a single pass aggregates both. A tree is a ``NODE_DTYPE`` array sorted by node id:
the root has id 1, and the children of node n have ids 2n and 2n + 1.
"""

from __future__ import annotations

import gc
import math
import os
import pickle
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of histogram bins per feature.
NUM_BINS = 64
BLOCK_ROWS = 150_000
_COUNT_BITS = BLOCK_ROWS.bit_length()

# ``input`` is the split feature, or -1 for a leaf. Rows go right if their bin exceeds ``bin``.
NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("id", "input", "bin")]
    + [(name, np.float64) for name in ("value", "gain", "rows", "weight")]
)

# A model's settings as plain attributes: its hyperparameters, plus ``depth``, ``max_rounds``,
# ``patience``, ``seed`` and ``largest_sum`` (the bound on gradient sums). A classifier also has
# ``level``, the demand level above which a row is positive, and optional per-level ``weights``;
# otherwise these are None.
TrainingConfig = SimpleNamespace

# Up to this many nodes, comparing whole columns is faster than looking up each row's split.
_SMALL_NODE_COUNT = 32
# Each split has a fixed call overhead regardless of row count, so score Arrow batches in chunks.
_BATCHES_PER_CHUNK = 8
# Marks a Python worker whose modules the garbage collector already skips.
_MODULES_FROZEN_ENV_VAR = "LOADLOOM_MODULES_FROZEN"


def encode_bins(
    rows: pa.RecordBatch | pa.Table, bin_edges: dict[str, np.ndarray]
) -> np.ndarray:
    """Bin each row's features and pack the bin indices in pairs."""
    codes = np.zeros(((len(bin_edges) + 1) // 2, len(rows)), np.uint16)
    for index, (name, edges) in enumerate(bin_edges.items()):
        values = rows[name].to_numpy(zero_copy_only=False)
        if np.isnan(values).any():
            raise ValueError(f"The model input {name} has missing values.")
        codes[index // 2] += edges.searchsorted(values).astype(np.uint16) * _bin_stride(
            index
        )
    return codes


def encode(batch: pa.RecordBatch, bin_edges: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Replace the feature columns with the binary column ``codes``."""
    codes = encode_bins(batch, bin_edges).T.copy()
    binary_type = pa.binary(codes.itemsize * codes.shape[1])
    packed = pa.Array.from_buffers(binary_type, len(batch), [None, pa.py_buffer(codes)])
    return batch.drop_columns(list(bin_edges)).append_column(
        "codes", packed.cast(pa.binary())
    )


def pack_blocks(
    batches: Iterable[pa.RecordBatch], folder: str | None
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's encoded rows into separate pickled training and validation blocks.

    Given a ``folder`` mounted on all executors, the arrays are saved there and the blocks hold
    their paths. This avoids copying them out of the JVM on every pass.
    """
    batches = list(batches)
    for is_validation in (False, True):
        split_batches = [
            batch.filter(
                batch["validates"].to_numpy(zero_copy_only=False) == is_validation
            )
            for batch in batches
        ]
        num_rows = sum(map(len, split_batches))
        bounds = np.linspace(0, num_rows, -(-num_rows // BLOCK_ROWS) + 1).astype(int)
        for start, end in zip(bounds, bounds[1:]):
            rows = pa.Table.from_batches(split_batches)[start:end]
            codes = np.frombuffer(b"".join(rows["codes"].to_numpy()), np.uint16)
            block = {
                "codes": codes.reshape(len(rows), -1).T.copy(),
                "outcome": rows["outcome"].to_numpy(),
                "draw": rows["draw"].to_numpy().astype(np.uint32),
            }
            if folder:
                for name, values in block.items():
                    block[name] = f"{folder}/{name}-{uuid.uuid4().hex}.npy"
                    np.save(block[name], values)
            yield pa.record_batch(
                {"block": [pickle.dumps({**block, "validates": is_validation})]}
            )


def route_to_nodes(codes: np.ndarray, tree: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's node id at ``depth``. Rows that reach a leaf earlier keep going left."""
    row_nodes = np.ones(codes.shape[1], np.min_scalar_type(2 << depth))
    splits = tree[tree["input"] >= 0]
    ids = splits["id"]
    strides = _bin_stride(splits["input"])
    conditions = np.stack(
        [splits["input"] // 2, strides * (NUM_BINS - 1), strides * splits["bin"]]
    )
    level_starts = ids.searchsorted(1 << np.arange(depth + 1)).tolist()
    for level, (start, end) in enumerate(zip(level_starts, level_starts[1:])):
        if end - start <= _SMALL_NODE_COUNT:
            go_right = np.zeros(len(row_nodes), bool)
            nodes = ids[start:end].tolist()
            for node, pair, mask, threshold in zip(
                nodes, *conditions[:, start:end].tolist()
            ):
                is_above = (
                    codes[pair] & mask > threshold
                    if mask < NUM_BINS
                    else codes[pair] >= threshold + NUM_BINS
                )
                go_right |= is_above & (row_nodes == node)
        else:
            offsets = np.zeros(2 << level, np.intp)
            bits = np.zeros((2 << level, 2), np.uint16)
            offsets[ids[start:end]] = conditions[0, start:end].astype(np.intp) * len(
                row_nodes
            )
            bits[ids[start:end]] = conditions[1:, start:end].T
            nodes = row_nodes.astype(np.intp)
            mask, threshold = bits.take(nodes, axis=0).T
            go_right = (
                codes.ravel().take(offsets.take(nodes) + np.arange(len(nodes))) & mask
                > threshold
            )
        row_nodes += row_nodes
        row_nodes += go_right.view(np.uint8)
    return row_nodes


def predict(codes: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    leaves = tree[tree["input"] < 0]
    leaf_depths = np.log2(leaves["id"]).astype(int)
    depth = int(leaf_depths[-1])
    values = np.zeros(2 << depth)
    values[leaves["id"] << (depth - leaf_depths)] = leaves["value"]
    return values.take(route_to_nodes(codes, tree, depth))


def score_batches(
    batches: Iterable[pa.StructArray], ensembles: Sequence[tuple]
) -> Iterator[pa.Array]:
    """Score feature rows with each (trees, bin edges) ensemble, giving a list of scores per row."""

    def score_ensemble(
        rows: pa.Table, trees: Sequence[tuple], bin_edges: dict
    ) -> np.ndarray:
        codes = encode_bins(rows, bin_edges)
        return sum(weight * predict(codes, tree) for tree, weight in trees)

    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        rows = pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(batch) for batch in chunk]
        )
        scores = np.column_stack(
            [score_ensemble(rows, *ensemble) for ensemble in ensembles]
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(ensembles)
        yield pa.ListArray.from_arrays(offsets, scores.ravel())


def build_histograms(
    codes: np.ndarray,
    row_indices: np.ndarray | None,
    node_slots: np.ndarray | int,
    num_nodes: int,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum integer statistics into an array indexed by statistic, node, feature and bin.

    ``row_indices`` selects the rows (None for all), and ``node_slots`` assigns each selected row
    to one of ``num_nodes`` nodes.
    """
    sums = np.empty((len(stats), num_nodes, 2 * len(codes), NUM_BINS), np.int64)
    use_joint = 3 * len(stats[0]) > num_nodes * NUM_BINS**2
    shape = (num_nodes, NUM_BINS, NUM_BINS) if use_joint else (num_nodes, NUM_BINS)
    offsets = np.multiply(node_slots, math.prod(shape[1:])).astype(
        np.min_scalar_type(math.prod(shape))
    )

    def sum_by_bin(bins: np.ndarray) -> np.ndarray:
        flat_indices = (offsets + bins if num_nodes > 1 else bins).astype(np.intp)
        histograms = np.zeros((len(stats), *shape), np.int64)
        for histogram, stat in zip(histograms, stats):
            np.add.at(histogram.ravel(), flat_indices, stat)
        return histograms

    for pair, column in enumerate(codes):
        column = column if row_indices is None else column.take(row_indices)
        if use_joint:
            joint = sum_by_bin(column)
            sums[:, :, 2 * pair] = np.einsum("mnab->mnb", joint)
            sums[:, :, 2 * pair + 1] = np.einsum("mnab->mna", joint)
        else:
            sums[:, :, 2 * pair] = sum_by_bin(column & (NUM_BINS - 1))
            sums[:, :, 2 * pair + 1] = sum_by_bin(column // NUM_BINS)
    return sums


def update_scores(block: dict, scores: dict, updates: dict) -> tuple[dict, dict]:
    """Apply each model's new trees. Return the scores, plus loss sums and next root histograms.

    ``updates`` maps each model to its config, its tree count and its new (tree, weight) pairs.
    """
    block = _memory_map_block(block)
    updated_scores = {}
    sums = {}
    for model, (config, num_trees, new_trees) in updates.items():
        score = scores[model] if scores else np.zeros(len(block["outcome"]))
        for tree, weight in new_trees:
            score = score + weight * predict(block["codes"], tree)
        updated_scores[model] = score
        sums[model, "validation" if block["validates"] else "fit"] = _compute_loss(
            block, config, score
        )
        if not block["validates"]:
            row_indices = (
                np.flatnonzero(_subsample_rows(block, config, num_trees))
                if config.row_fraction < 1
                else None
            )
            stats = _pack_gradient_stats(block, config, num_trees, score, row_indices)
            sums[model] = _unpack_gradient_stats(
                build_histograms(block["codes"], row_indices, 0, 1, stats), config
            )
    return updated_scores, sums


def compute_node_histograms(block: dict, scores: dict, requests: dict) -> dict:
    """Compute histograms over the training rows in the requested nodes of each model's tree.

    ``requests`` maps each model to its config, its tree count, the tree being grown and node ids.
    """
    if block["validates"]:
        return {}
    block, sums = _memory_map_block(block), {}
    for model, (config, num_trees, tree, node_ids) in requests.items():
        depth = int(node_ids[0]).bit_length() - 1
        row_nodes = route_to_nodes(block["codes"], tree, depth)
        slots = np.full(2 << depth, -1)
        slots[node_ids] = np.arange(len(node_ids))
        if len(node_ids) <= _SMALL_NODE_COUNT:
            row_mask = reduce(
                np.logical_or, (row_nodes == node for node in node_ids.tolist())
            )
        else:
            row_mask = (slots >= 0).take(row_nodes)
        if config.row_fraction < 1:
            row_mask &= _subsample_rows(block, config, num_trees)
        row_indices = np.flatnonzero(row_mask)
        stats = _pack_gradient_stats(
            block, config, num_trees, scores[model], row_indices
        )
        packed = build_histograms(
            block["codes"],
            row_indices,
            slots.take(row_nodes.take(row_indices)),
            len(node_ids),
            stats,
        )
        sums[model] = _unpack_gradient_stats(packed, config)
    return sums


def merge(total: dict, partial: dict) -> dict:
    """Add the sums in ``partial`` to ``total``, in place."""
    for key, sums in partial.items():
        total[key] = np.add(total[key], sums, out=total[key]) if key in total else sums
    return total


def _subsample_rows(block: dict, config: TrainingConfig, tree_index: int) -> np.ndarray:
    """Return a boolean mask of the rows sampled to train a tree."""
    multiplier = Random(f"{config.seed}/{tree_index}").getrandbits(32) | 1
    return block["draw"] * np.uint32(multiplier) < int(config.row_fraction * 2**32)


def _compute_loss(block: dict, config: TrainingConfig, score: np.ndarray) -> np.ndarray:
    """Return the block's total squared or logistic loss and its total weight."""
    labels = block["outcome"]
    if config.level is None:
        losses = (labels - score) ** 2
    else:
        margin = (2.0 - 4.0 * (labels > config.level)) * score
        losses = 2 * (np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))))
    if config.weights is None:
        return np.array([losses.sum(), len(losses)])
    weights = np.take(config.weights, labels)
    return np.array([(losses * weights).sum(), weights.sum()])


def _pack_gradient_stats(
    block: dict,
    config: TrainingConfig,
    tree_index: int,
    score: np.ndarray,
    row_indices: np.ndarray | None,
) -> list[np.ndarray]:
    """Quantize the gradients and any weights, packing a row count into the gradients' low bits.

    The first tree fits the label itself, which is half the gradient.
    """
    labels = block["outcome"]
    if row_indices is not None:
        labels = labels.take(row_indices)
        score = score.take(row_indices)
    if config.level is None:
        gradient = labels - score
    else:
        gradient = 2.0 * (labels > config.level) - 1 - np.tanh(score)
    gradient *= 2 if tree_index else 1
    weights = [] if config.weights is None else [np.take(config.weights, labels)]
    gradient, *weights = (
        np.rint(values / _quantization_step(config)).astype(np.int64)
        for values in (math.prod(weights, start=gradient), *weights)
    )
    return [(gradient << _COUNT_BITS) + 1, *weights]


def _unpack_gradient_stats(sums: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Decode summed ``_pack_gradient_stats`` values into gradients, row counts and any weights."""
    gradients = sums[:1] >> _COUNT_BITS
    counts = sums[:1] & (2**_COUNT_BITS - 1)
    return np.concatenate(
        [
            gradients * _quantization_step(config),
            counts,
            sums[1:] * _quantization_step(config),
        ]
    )


def _quantization_step(config: TrainingConfig) -> float:
    """Return the fixed-point step that makes sums of the statistics independent of their order."""
    return 2.0 ** (math.frexp(config.largest_sum)[1] + _COUNT_BITS - 63)


def _memory_map_block(block: dict) -> dict:
    """Return the block with its file paths replaced by memory-mapped arrays."""
    # Workers run garbage collection after each task. Scanning all loaded modules every time would
    # take as long as the task itself.
    if _MODULES_FROZEN_ENV_VAR not in os.environ:
        os.environ[_MODULES_FROZEN_ENV_VAR] = "1"
        gc.freeze()
    return {
        name: (
            np.asarray(np.load(value, mmap_mode="r"))
            if isinstance(value, str)
            else value
        )
        for name, value in block.items()
    }


def _bin_stride(feature_index: int | np.ndarray) -> int | np.ndarray:
    """Return a feature's bin multiplier in its packed code: 1 if even, ``NUM_BINS`` if odd."""
    return 1 + (NUM_BINS - 1) * (feature_index % 2)
