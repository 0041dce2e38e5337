"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np

from loadloom.llm.embedding_dedup import find_embedding_duplicates
from loadloom.llm.projections import ProjectionPasses
from tests.compare import to_sorted_tuples
from tests.llm.corpora import find_connected_components, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_finds_all_edges_in_cluster_much_larger_than_window(spark, like_a_cluster):
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(500, 32))
    cluster = base_vectors[0] + rng.normal(0, 0.2, (300, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:20],
                3 * base_vectors[1:30],
                base_vectors[[2] * 50],
            ]
        )
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = to_sorted_tuples(
        find_embedding_duplicates(vectors_df, window=8, block=64, recall=1 - 1e-7)
    )
    adjacency = build_adjacency_matrix(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    screened_rows = spark.sparkContext.accumulator(0)
    original_screen = ProjectionPasses.screen

    def screen_spy(passes, tile):
        screened_rows.add(len(tile) / passes.count)
        return original_screen(passes, tile)

    monkeypatch.setattr(ProjectionPasses, "screen", screen_spy)
    rng = np.random.default_rng(16)
    base_vectors = rng.normal(size=(6000, 48))
    vectors = np.vstack(
        [base_vectors[0] + rng.normal(0, 0.08, (3000, 48)), base_vectors[1:]]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_embedding_duplicates(vectors_df, window=16, block=64)
    assert to_sorted_tuples(result_df.filter("n_links > 0")) == [
        (n, 2999, 0, n == 0) for n in range(3000)
    ]
    assert 0 < screened_rows.value < 3 * len(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(10)
    bases = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    cosines = np.where(np.arange(2000) % 2, 0.9501, 0.9499)[:, None]
    neighbours = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = np.vstack([bases[..., 0], neighbours])
    actual = to_sorted_tuples(
        find_embedding_duplicates(
            table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        )
    )
    degrees = np.array([row[1] for row in actual])
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert expected.sum() == 2000 and (degrees <= expected).all()
    assert degrees.sum() >= 0.98 * expected.sum()


def test_handles_invalid_vectors_duplicate_rows_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
    ]
    rows += [(22, [3e38, 1e30]), (23, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    actual = to_sorted_tuples(
        find_embedding_duplicates(
            with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
        )
    )
    expected_valid = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    assert actual == [(n, 0, n, True) for n in range(12)] + expected_valid


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []
