"""Tests for SimHash fingerprinting and near-duplicate detection."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from loadloom.llm import queries, simhash
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    find_connected_components,
    generate_text,
    table,
    with_conflicting_columns,
)

ALL_BITS = (1 << 64) - 1


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    ]


def test_fingerprints_match_bitwise_majority_of_spark_xxhash64(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SLAB_BYTES", 5)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE  \x0bÉ",
        "a b c",
        "a b c d",
        "a b\x1fc d",
        "x " * 9,
    ]
    texts += [generate_text(2, 3000), "one        two"]
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        [b" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in words
    ]
    df = table(spark, zip(texts, shingles), "text string, shingles array<binary>")
    hashed = df.select(
        simhash.simhash(col("text")), expr("transform(shingles, s -> xxhash64(s))")
    )
    for fingerprint, hashes in hashed.collect():
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert fingerprint & ALL_BITS == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes)
        )


@pytest.mark.parametrize("distance, segments", [(3, 2), (5, 4)])
def test_skewed_buckets_preserve_connected_components(
    spark, like_a_cluster, distance, segments
):
    rng = random.Random(3)
    values = set()
    for centre in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(60):
            bit_positions = rng.choice([range(64), range(32), range(26, 38)])
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 7)))
            )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    df = table(spark, zip(fingerprints), "fingerprint long")
    edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(df, distance, segments, tile_size=4)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_query_components_match_brute_force(spark, data_dir):
    rows = queries.near_copy_components(spark, data_dir).collect()
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len(rows)


def test_handles_blank_texts_duplicate_rows_and_extra_columns(spark):
    long_text = generate_text(4, 200_000)
    rows = [
        (5, None),
        (4, " "),
        (7, long_text),
        (7, long_text),
        (8, long_text + " end"),
        (None, long_text),
        (9, "x"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    actual = to_sorted_tuples(
        simhash.simhash_components(docs), "doc_id", "component_id"
    )
    assert actual == [(4, 4), (5, 4), (7, 7), (7, 7), (8, 7), (9, 9)]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id") == [(4,), (7,), (9,)]


def test_empty_input_returns_no_components(spark):
    assert simhash.simhash_components(table(spark, [])).collect() == []


def test_probes_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    fingerprints = spark.range(2_000).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) AS fingerprint"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints)
    assert len({edge.a for edge in edges.collect()}) == 2_000
    edges.explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join" in line and "tile#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_component_id_assignment_avoids_broadcast_joins(spark, capsys):
    simhash.simhash_components(
        table(spark, [(1, "a b c"), (2, "A B C"), (3, "d")])
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
