"""Check distributed ranks and statistics against NumPy and pandas on range-partitioned data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from loadloom.operators import usage
from loadloom.operators.ordering import RangePartitionedRows, get_top_n
from loadloom.operators.statistics import (
    Distribution,
    compute_pairwise_correlations,
    pearson_expr,
)
from loadloom.sources.tables import literal_table
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RNG = np.random.default_rng(3)
SAMPLES_BY_GROUP = {
    "mostly idle": np.where(RNG.random(3000) < 0.6, 0, RNG.lognormal(1, 1, 3000)),
    "far from zero": 1e9 + RNG.normal(0, 1, 200),
    "signed": RNG.integers(-5, 5, 101).astype(float),
    "worked": np.array([1.0, 2, 3, 10]),
}


def make_samples_df(spark, groups: dict):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return literal_table(spark, rows, {"name": "string", "x": "double"})


def test_grouped_ranks_match_row_number_across_partitions(spark):
    df = spark.range(500).selectExpr(
        "id", "string(id % 3 > 0) AS g", "id * 7919 % 101 AS x"
    )
    partitioned = RangePartitionedRows(df, [desc("x"), "id"], by=["g"])
    assert partitioned.rows.select("_range").distinct().count() > 2
    expected_expr = "row_number() OVER (PARTITION BY g ORDER BY x DESC, id)"
    assert to_sorted_tuples(
        partitioned.ranked("rank"), "id", "rank"
    ) == to_sorted_tuples(df, "id", expected_expr)


def test_position_lookup_uses_row_weights(spark):
    df = spark.range(1, 41).selectExpr("id", "id AS copies")
    expanded_rows = [
        (value, offset) for value in range(1, 41) for offset in range(value)
    ]
    positions = {
        "first": "0",
        "middle": "total div 2",
        "last": "total - 1",
        "beyond": "total",
    }
    actual = RangePartitionedRows(df, ["id"], weight="copies").at(positions).collect()
    assert {row.position: (row.id, row.offset) for row in actual} == {
        "first": expanded_rows[0],
        "middle": expanded_rows[len(expanded_rows) // 2],
        "last": expanded_rows[-1],
    }


def test_top_n_assigns_ranks(spark):
    assert to_sorted_tuples(get_top_n(spark.range(99), [desc("id")], 2, "rank")) == [
        (1, 98),
        (2, 97),
    ]


def test_describe_matches_numpy(spark):
    summary_df = Distribution(
        make_samples_df(spark, SAMPLES_BY_GROUP), "x", ["name"]
    ).describe({"cap": 0.995})
    actual = summary_df.toPandas().set_index("name").to_dict("index")
    for name, values in SAMPLES_BY_GROUP.items():
        q25, median, q75, cap = np.quantile(values, [0.25, 0.5, 0.75, 0.995])
        iqr_margin = 1.5 * (q75 - q25)
        inliers = values[(values >= q25 - iqr_margin) & (values <= q75 + iqr_margin)]
        expected = {
            "n": len(values),
            "zeros": (values == 0).sum(),
            "negatives": (values < 0).sum(),
            "mean": values.mean(),
            "std": values.std(ddof=1),
            "skewness": pd.Series(values - median).skew(),
            "min": values.min(),
            "q25": q25,
            "median": median,
            "q75": q75,
            "cap": cap,
            "max": values.max(),
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
            "beyond_whiskers": len(values) - len(inliers),
        }
        assert actual[name] == pytest.approx(expected, rel=1e-11, abs=1e-11)


def test_describe_handles_small_and_constant_samples(spark):
    df = make_samples_df(
        spark, {"equal": [0.1] * 7, "one": [2.0, None], "two": [1.0, 1.0]}
    )
    summary_df = Distribution(df, "x", ["name"]).describe()
    assert to_sorted_tuples(summary_df, "name", "n", "mean", "std", "skewness") == [
        ("equal", 7, 0.1, 0.0, 0.0),
        ("one", 1, 2.0, None, None),
        ("two", 2, 1.0, 0.0, None),
    ]


def test_describe_returns_one_row_for_empty_input(spark):
    summary_df = Distribution(make_samples_df(spark, {}), "x").describe()
    assert to_sorted_tuples(summary_df, "n", "zeros", "beyond_whiskers", "median") == [
        (0, 0, 0, None)
    ]


def test_histograms_match_numpy(spark):
    groups = {
        "idle": SAMPLES_BY_GROUP["mostly idle"],
        "on edges": [0.0, 1, 2, 10],
        "equal": [3.0, 3.0],
    }
    histogram_pdf = (
        Distribution(make_samples_df(spark, groups), "x", ["name"])
        .histogram(5)
        .toPandas()
    )
    for name, values in groups.items():
        bins = histogram_pdf[histogram_pdf.name == name].sort_values("bin_no")
        counts, edges = np.histogram(values, 5)
        assert bins.hours.tolist() == counts.tolist()
        np.testing.assert_allclose(
            [bins.bin_low, bins.bin_high], [edges[:-1], edges[1:]]
        )
        np.testing.assert_allclose(
            bins.density, np.histogram(values, 5, density=True)[0]
        )


def test_correlations_use_pairwise_complete_observations(spark):
    df = spark.range(600).selectExpr(
        "id % 9 AS station",
        "sin(id) + id % 9 AS load",
        "id % 2 = 0 AS flag",
        "if(id % 9 = 4, NULL, 1e6 + pow(id % 9, 2)) AS power",
        "double(0.1) AS fixed",
    )
    corr_pdf = compute_pairwise_correlations(
        df, ["load", "flag"], "station", ["power", "fixed"]
    ).toPandas()
    pdf = df.drop("station").toPandas().astype(float)
    matrix = corr_pdf.pivot(index="column_a", columns="column_b", values="pearson_r")
    np.testing.assert_allclose(
        matrix.loc[pdf.columns, pdf.columns], pdf.corr(), atol=1e-9
    )
    assert set(corr_pdf.pair_rows) == {600, pdf.power.count()}
    (expr_results,) = to_sorted_tuples(
        df, pearson_expr("load", "power"), pearson_expr("load", "fixed")
    )
    assert expr_results == (pytest.approx(pdf.load.corr(pdf.power)), None)


def test_approx_percentiles_are_within_rank_error_tolerance(spark):
    df = spark.range(60_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, NULL, 'Depot') AS business_type",
        "greatest(0, 9 * sin(id)) AS load_kwh_clean",
    )
    pdf = df.toPandas()
    estimates = usage.approx_load_percentiles(df).collect()
    loads = {
        "all": np.sort(pdf.load_kwh_clean),
        "Depot": np.sort(pdf.dropna().load_kwh_clean),
    }
    assert len(estimates) == len(loads) * len(usage.PERCENTILES)
    for segment, pct, hours, load in estimates:
        assert hours == len(loads[segment])
        low, high = (
            loads[segment][round((pct / 100 + tol) * hours)] for tol in (-1e-3, 1e-3)
        )
        assert low <= load <= high
