"""Connected components of an edge list, using iterative star contraction.

Each task contracts its edges into stars. A node that belongs to several stars connects their
centres, and those edges form the much smaller graph for the next iteration. Centres are chosen at
random, so long chains shrink by a constant factor per iteration and dense clusters of duplicates
collapse immediately.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.batches import Batches
from loadloom.operators.lanes import lookup
from loadloom.sources.storage import materialize

EDGE_SCHEMA = "a long, b long"
# Approximate limit on the number of edges a task buffers in memory.
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame, finish_at: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node`` and ``root`` for every endpoint of the edges ``(a, b)``.

    The root is an arbitrary node of the component. Contraction repeats until at most ``finish_at``
    edges remain, which are then resolved in a single task.
    """
    edges = materialize(edges.select("a", "b"))
    levels = []
    while not levels or edges.count() > finish_at:
        # Range partitioning co-locates most nodes with all their neighbours, while still splitting
        # high-degree nodes across tasks.
        symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange(
            "a", "b"
        )
        contract = partial(
            _contract_edge_batches, seed=len(levels), at_once=MAX_EDGES_IN_MEMORY
        )
        stars = symmetric_edges.sortWithinPartitions("a").mapInArrow(
            contract, EDGE_SCHEMA
        )
        stars = materialize(
            stars.withColumn("root", F.min("b").over(Window.partitionBy("a")))
        )
        levels.append(stars.selectExpr("a AS node", "root").distinct())
        edges = materialize(
            stars.filter("b != root").selectExpr("root AS a", "b").distinct()
        )

    contract_remaining = partial(
        _contract_edge_batches, seed=len(levels), at_once=finish_at
    )
    roots = (
        edges.coalesce(1)
        .mapInArrow(contract_remaining, EDGE_SCHEMA)
        .toDF("node", "root")
    )
    for level in reversed(levels):
        joined = lookup(level, roots.toDF("root", "top"), "root", spread_by="node")
        roots = joined.selectExpr("node", "coalesce(top, root) AS root")
    return roots


def contract_edge_stream(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
    seed: int = 0,
    at_once: int = MAX_EDGES_IN_MEMORY,
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into stars in bounded memory, preserving connectivity."""
    buffer, edge_count = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        edge_count += len(endpoints[0])
        if edge_count > at_once:
            yield pa.record_batch(
                list(contract_to_stars(*np.hstack(buffer), seed)), names=["a", "b"]
            )
            buffer, edge_count = [], 0
    if edge_count:
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(buffer), seed)), names=["a", "b"]
        )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the centre of each node's component."""
    endpoints = np.concatenate([src, dst]).astype(np.int64)
    _, first_idx, node_idx = np.unique(
        _permute_node_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_idx))
    left = node_idx[: len(src)]
    right = node_idx[len(src) :]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    nodes = endpoints[first_idx]
    return nodes, nodes[parent]


def _contract_edge_batches(
    batches: Batches, seed: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    edges = ((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)
    return contract_edge_stream(edges, seed, at_once)


def _permute_node_ids(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids bijectively, so that all tasks rank candidate centres in the same order."""
    values = nodes.view(np.uint64) + np.uint64(seed)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = values * np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values
