"""Tests for source quotas, min-cost flow allocation and document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from loadloom.llm import flow, mixing, queries
from loadloom.llm.mixing import mix_sources, apply_mix
from loadloom.llm.quotas import round_robin_weights, with_targets
from tests.compare import to_sorted_tuples
from tests.llm.corpora import table, with_conflicting_columns

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("total", "expected"),
    [(140, [20, 60, 60, 0]), (80, [20, 40, 20, 0]), (5000, [20, 60, 900, 0])],
)
def test_quota_above_ceiling_is_redistributed(spark, total, expected):
    weights = {"a": 5, "b": 2, None: 1}
    ceilings = {"a": 20, "b": 60, None: 900, "unweighted": 50}
    sources_df = table(spark, ceilings.items(), "source string, ceiling long")
    targets = dict(
        to_sorted_tuples(with_targets(sources_df, weights, total), "source", "target")
    )
    assert [targets[source] for source in ceilings] == expected


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 3)
        for pattern in [("a",), ("a", "b"), ("b", "c"), ("c",)]
    }
    demands = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > demands[s] for s in demands
        ):
            return (-1, 0)
        word_ranks = ((i + 1, sizes[p]) for p in sizes for i in range(outflow[p]))
        return inflow.total(), sum(
            -rank * flow.STEPS_PER_EPOCH // size for rank, size in word_ranks
        )

    solution = flow.min_cost_flow(sizes, demands, max_epochs=2)
    candidate_flows = product(*(range(demands[source] + 1) for _, source in arcs))
    assert score_flow([solution[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    patterns = [["a"], ["b", "a"], ["b"]]
    rows = [(n, "five words in this text", patterns[n % 3]) for n in range(300)]
    docs_df = table(spark, rows, "doc_id long, text string, source array<string>")
    mix_df = (
        mix_sources(docs_df, {"a": 2, "b": 1})
        .select("sources", "flows", "copies")
        .distinct()
    )
    assert to_sorted_tuples(mix_df) == [
        (["a"], [500], 1),
        (["a", "b"], [500, 0], 1),
        (["b"], [500], 1),
    ]


def test_independently_solved_subnetworks_match_global_flow(
    spark, like_a_cluster, monkeypatch
):
    rng = random.Random(3)
    rows = [(0, "no source", [])]
    for doc_id in range(1, 900):
        group_id, members = rng.randrange(40), rng.sample("abc", rng.randint(1, 2))
        rows.append(
            (
                doc_id,
                "w " * rng.randint(1, 30),
                sorted(f"{group_id}{m}" for m in members),
            )
        )
    docs_df = table(spark, rows, "doc_id long, text string, source array<string>")
    monkeypatch.setattr(mixing, "MAX_NETWORK_PATTERNS", 6)
    monkeypatch.setattr(mixing, "BROADCAST_PATTERNS", 0)
    mix_rows = mix_sources(
        docs_df, round_robin_weights(5, 2, 1, 1), scale=1.2
    ).collect()
    assert sorted(row.doc_id for row in mix_rows) == list(range(900))
    assert min(mix_rows).sources == [None]

    sizes = Counter()
    sampled_words = Counter()
    demands = {}
    flows = {}
    for row in sorted(mix_rows, key=lambda row: list(map(str, row.sources))):
        pattern = tuple(row.sources)
        sizes[pattern] += row.size
        sampled_words[pattern] += row.taken
        flows[pattern] = Counter(dict(zip(pattern, row.flows)))
        demands |= dict(zip(pattern, map(round, row.targets)))
    assert flows == flow.min_cost_flow(sizes, demands, max_epochs=2)
    assert all(
        abs(sampled_words[pattern] - flows[pattern].total()) <= 15 for pattern in sizes
    )


def test_sources_approximate_targets_regardless_of_partitioning(
    spark, data_dir, configure
):
    rows = sorted(queries.source_mix(spark, data_dir).collect())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    target_weight_ratios = set()
    for i, (_, source_rows) in enumerate(sorted(rows_by_source.items())):
        sizes = [row.size for row in source_rows]
        target = source_rows[0].target
        assert source_rows[0].source_size == sum(sizes) and target <= 2 * sum(sizes)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes) / 2 + 1
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )
        if target < 2 * sum(sizes):
            target_weight_ratios.add(round(target / (5, 2, 1)[i % 3], 6))
    assert len(target_weight_ratios) == 1
    total_target = sum(source_rows[0].target for source_rows in rows_by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in rows))

    configure("spark.sql.shuffle.partitions", "3")
    repartitioned_mix_df = queries.plan_mix(
        queries.read(spark, data_dir, "documents").repartition(5)
    )
    assert to_sorted_tuples(repartitioned_mix_df, "doc_id", "taken") == [
        (row.doc_id, row.taken) for row in rows
    ]


def test_short_document_fills_quota_when_long_documents_do_not_fit(spark):
    rows = [(n, "w " * 1000, "x") for n in range(9)] + [(9, "w " * 100, "x")]
    mix_df = mix_sources(
        table(spark, rows, SOURCED_DOCS_SCHEMA), {"x": 1}, scale=110 / 9100
    )
    assert to_sorted_tuples(mix_df.filter("copies > 0"), "doc_id", "taken") == [
        (9, 100)
    ]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [(1, "a b\x0bc", "x"), (1, "a b\x0bc", "x"), (2, "w " * 100_000, None)]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (3, None, "y"), (None, "lost", "x")], SOURCED_DOCS_SCHEMA)
    )
    mix_df = mix_sources(docs_df, round_robin_weights(1), scale=2)
    assert to_sorted_tuples(mix_df, "doc_id", "size", "copies") == [
        (1, 2, 2),
        (2, 100_000, 2),
        (3, 0, 0),
    ]
    mixed_df = apply_mix(docs_df, mix_df)
    assert mixed_df.columns == docs_df.columns and to_sorted_tuples(
        mixed_df, "doc_id"
    ) == [(1,), (1,), (2,), (2,)]
    assert queries.plan_mix(table(spark, [], SOURCED_DOCS_SCHEMA)).collect() == []
