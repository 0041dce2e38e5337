"""Task-side code for sorted random-projection LSH: signatures and per-tile pair comparison."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.batches import Batches
from loadloom.llm.components import contract_to_stars

SIGNATURE_BITS = 64
# The first signatures double as a sketch, which prunes most candidates without reading vectors.
SKETCH_SIGNATURES = 4
# Tolerance, in standard deviations, above the expected sketch distance of a pair at the threshold.
SKETCH_MARGIN = 5.0
NO_GROUP = -1

SIGNATURE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "variant": pa.int64(),
        "size": pa.int32(),
        "content": pa.binary(),
        "tight": pa.int32(),
        "signatures": pa.list_(pa.int64()),
    }
)
VERIFIED_SCHEMA = pa.schema(
    {"node": pa.int64(), "centre": pa.int64(), "links": pa.int64()}
)


@dataclass(frozen=True)
class ProjectionPasses:
    """Random-projection passes, each defining a sort order in which neighbours are compared."""

    threshold: float
    count: int
    # Vectors sharing a signature prefix of this many bits are compared, regardless of run length.
    run_bits: int
    seed: int
    # Vectors within half the threshold angle of a centroid form a clique (the ``tight`` column).
    centres: tuple[np.ndarray, ...] = ()

    @classmethod
    def planned(
        cls,
        num_vectors: int,
        threshold: float,
        window_size: int,
        recall: float,
        seed: int,
    ) -> ProjectionPasses:
        """Plan runs of about one window, and enough passes to reach ``recall`` at the threshold."""
        run_bits = max(math.ceil(math.log2(max(num_vectors, 1) / window_size)), 1)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** run_bits
        num_passes = math.ceil(
            math.log(1 - recall) / math.log(max(1 - collision_prob, 1e-9))
        )
        return cls(threshold, num_passes, run_bits, seed)

    def sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute the content hash, clique id and LSH signatures of each valid vector."""
        num_bits = SIGNATURE_BITS * max(self.count, SKETCH_SIGNATURES)
        half_angle_cos = math.cos(math.acos(self.threshold) / 2) + 1e-9
        for rows, vectors in chain.from_iterable(
            map(_group_valid_vectors_by_dim, batches)
        ):
            normalised = _l2_normalise(vectors)
            dim = vectors.shape[1]
            hyperplanes = np.random.default_rng(self.seed).standard_normal(
                (num_bits, dim)
            )
            signatures = np.packbits(normalised @ hyperplanes.T > 0, axis=1).view(
                np.int64
            )
            digests = [
                hashlib.blake2b(vector, digest_size=16).digest() for vector in vectors
            ]
            clique_ids = np.full(len(rows), NO_GROUP, np.int32)
            for i, centroid in enumerate(self.centres):
                if len(centroid) == dim:
                    clique_ids[
                        (clique_ids == NO_GROUP)
                        & (normalised @ centroid >= half_angle_cos)
                    ] = i
            columns = [
                rows["vec_id"],
                rows["variant"],
                [dim] * len(rows),
                digests,
                clique_ids,
            ]
            yield pa.record_batch([*columns, list(signatures)], schema=SIGNATURE_SCHEMA)

    def with_centres(self, sample: pa.Table, min_size: float) -> ProjectionPasses:
        """Return a copy with the centroids of sample clusters of at least ``min_size`` vectors."""
        centroids = []
        batches = sample.sort_by("vec_id").combine_chunks().to_batches()
        for _, vectors in chain.from_iterable(
            map(_group_valid_vectors_by_dim, batches)
        ):
            normalised = _l2_normalise(vectors)
            is_similar = normalised @ normalised.T >= self.threshold
            while (
                cluster := is_similar[is_similar.sum(axis=1).argmax()].copy()
            ).sum() >= min_size:
                centroids.append(
                    _l2_normalise(normalised[cluster].sum(axis=0, keepdims=True))[0]
                )
                is_similar[:, cluster] = False
        return replace(self, centres=tuple(centroids))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the candidate rows that have a neighbour with a similar sketch."""
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        rank = tile["rank"].to_numpy()
        window_end = tile["reach"].to_numpy()
        distances = np.zeros((len(left), len(right)), np.int16)
        for word in _to_matrix(tile["sketch"]).view(np.uint64).T:
            distances += np.bitwise_count(word[left, None] ^ word[right])
        num_bits = SIGNATURE_BITS * SKETCH_SIGNATURES
        p_flip = math.acos(self.threshold) / math.pi
        cutoff = num_bits * p_flip + SKETCH_MARGIN * math.sqrt(
            num_bits * p_flip * (1 - p_flip)
        )
        in_window = (rank[left, None] < rank[right]) & (
            rank[right] <= window_end[left, None]
        )
        is_candidate = (
            in_window & (distances <= cutoff) & _unlinked_pair_mask(tile, left, right)
        )
        candidates = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.take(candidates)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Check exact cosine similarity and return each matched node's star centre and edge count.

        A pair is counted only in the first pass where it shares a window. Summing the counts over
        all tiles therefore gives the union of the passes, with no shuffle to deduplicate pairs.
        """
        tile = tile.take(np.unique(tile["node"].to_numpy(), return_index=True)[1])
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        ranks = _to_matrix(tile["ranks"])
        window_ends = _to_matrix(tile["reaches"])
        current_pass = tile["pass"][0].as_py()
        normalised = _l2_normalise(_to_matrix(tile["embedding"]).astype(np.float64))
        is_similar = (
            normalised[left] @ normalised[right].T >= self.threshold
        ) & _unlinked_pair_mask(tile, left, right)
        a, b = np.nonzero(
            is_similar & (ranks[left, current_pass, None] < ranks[right, current_pass])
        )
        a, b = left[a], right[b]
        for i, (rank, window_end) in enumerate(
            zip(ranks.T[: current_pass + 1], window_ends.T)
        ):
            in_window = np.maximum(rank[a], rank[b]) <= np.minimum(
                window_end[a], window_end[b]
            )
            a = a[in_window == (i == current_pass)]
            b = b[in_window == (i == current_pass)]

        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        degrees = np.bincount(a, copies[b], len(tile)) + np.bincount(
            b, copies[a], len(tile)
        )
        matched, centres = contract_to_stars(a, b)
        columns = [nodes[matched], nodes[centres], degrees[matched].astype(np.int64)]
        return pa.table(columns, schema=VERIFIED_SCHEMA)


def _group_valid_vectors_by_dim(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and matrix of the finite, non-zero vectors, grouped by dimension."""
    dims = pc.list_value_length(batch["embedding"])
    for dim in filter(None, pc.unique(dims).to_pylist()):
        rows = batch.filter(pc.equal(dims, dim))
        vectors = _to_matrix(rows["embedding"]).astype(np.float64) + 0.0
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if is_valid.any():
            yield rows.filter(is_valid), vectors[is_valid]


def _unlinked_pair_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that are not already linked by sharing a clique."""
    clique_ids = tile["tight"].to_numpy()
    return (clique_ids[left, None] != clique_ids[right]) | (
        clique_ids[right] == NO_GROUP
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
