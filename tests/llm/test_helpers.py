"""Tests for skew-resistant aggregations and connected components."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from loadloom.llm.components import connected_components
from loadloom.llm.skew import with_group_totals, with_exclusive_cumsum
from loadloom.operators.lanes import lookup
from tests.compare import to_sorted_tuples
from tests.llm.corpora import find_connected_components, table


def test_hot_key_is_spread_across_partitions(spark, like_a_cluster, configure):
    configure("spark.sql.shuffle.partitions", "40")
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    names_df = spark.range(-1, 9000).selectExpr("id AS key", "string(id) AS name")
    totals_df = with_group_totals(
        skewed_df, ["key"], "id", size=("sum", "1"), last=("max", "id")
    )
    for result_df, predicate in (
        (totals_df, "size = 3000 AND last = 8997"),
        (lookup(skewed_df, names_df, "key", "id"), "name = '-1'"),
    ):
        counts_df = result_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(expr(predicate))
        )
        _, partition_sizes, hot_key_counts = zip(*counts_df.collect())
        assert (sum(partition_sizes), sum(hot_key_counts)) == (9000, 3000)
        assert max(partition_sizes) < 900


def test_bucketed_cumsum_matches_single_window(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 3 AS key", "xxhash64(id % 700) AS draw"
    )
    expected_cumsum = F.sum("id").over(
        Window.partitionBy("key").orderBy("draw", "id")
    ) - col("id")
    result_df = with_exclusive_cumsum(df, "key", "draw", "id", "id")
    assert to_sorted_tuples(result_df, "id", "before") == to_sorted_tuples(
        df.select("id", expected_cumsum)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, like_a_cluster):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (7, 7),
    ]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(260)]
    roots = dict(
        to_sorted_tuples(
            connected_components(table(spark, edges, "a long, b long"), finish_at=60)
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(roots, roots.items()) == expected
    assert len(set(roots.values())) == len(set(expected.values()))
