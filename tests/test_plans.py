"""Check that physical plans and partitioning scale to a large fleet."""

from __future__ import annotations

import re

import pytest

from loadloom.fleet import Fleet
from loadloom.operators import geocoding, readings, splits, stations, statistics
from loadloom.plans import modelling, quality, reports
from loadloom.sources.storage import materialize
from tests.builders import make_meter_file_row, make_input_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        quality.cleaning_report,
        reports.week_heatmap,
        reports.dr_impact,
        reports.station_stats,
        modelling.lag_features,
        modelling.clock_lag_features,
        modelling.feature_funnel,
    ],
)
def test_query_scans_meter_lines_once_avoids_python_udfs_and_broadcasts_only_layouts(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("load_days.parquet") == 1
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
    assert re.findall(r"BroadcastHashJoin \[([a-z_]+)", plan) == ["digest"]


def test_all_station_windows_share_one_shuffle_and_one_sort(spark, data_dir, plan_of):
    plan = plan_of(modelling.lag_features(spark, data_dir))
    between_windows = plan[plan.index("Window [") : plan.rindex("Window [")]
    assert not re.search(r"Exchange|Sort \[", between_windows)


def test_hourly_aggregation_precedes_shuffle_by_station(spark, data_dir, plan_of):
    plan = plan_of(Fleet(spark, data_dir).repaired)
    station_shuffle = re.search(
        r"Exchange hashpartitioning\(customer_id#\w+, \d+\)", plan
    )
    hour_shuffle = re.search(
        r"Exchange hashpartitioning\(customer_id#\w+, timestamp_hour", plan
    )
    assert (
        station_shuffle.start()
        < hour_shuffle.start()
        < plan.index("partial_sum(load_kwh_hourly")
    )


def test_report_prunes_unused_tables_and_columns(spark, data_dir, plan_of):
    plan = plan_of(reports.monthly_trend(spark, data_dir))
    assert not re.search("holidays|station_locations|business_type", plan)


def test_headers_are_parsed_per_layout_not_per_file(spark, data_dir, plan_of):
    plan = plan_of(Fleet(spark, data_dir).tallies)
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "transform(" in line
    ]


def get_max_partition_share(df, weight_expr: str = "1") -> float:
    weights_df = df.selectExpr(
        "spark_partition_id() AS task", f"{weight_expr} AS weight"
    )
    sizes = [size for _, size in weights_df.groupBy("task").sum("weight").collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skew_shows(configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.shuffle.partitions", "24")


def test_partitions_stay_balanced_with_skewed_station_and_file_keys(spark, skew_shows):
    lines = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS customer_id",
        "customer_id AS file_id",
        "id AS line_no",
        "printf('2022%02d%02d,%d', id % 11 + 1, id % 23 + 1, id) AS line_text",
    )
    files = make_input_df(
        spark, "load_files", [make_meter_file_row(n, "date,0:00") for n in range(1000)]
    )
    hourly_df = readings.aggregate_hourly_readings(lines, files)
    assert (
        get_max_partition_share(
            readings.preaggregate_line_hours(lines, files), "observed_quarters"
        )
        < 0.1
    )
    assert get_max_partition_share(hourly_df, "readings") < 0.1
    assert get_max_partition_share(hourly_df.repartition("customer_id"), "1") < 0.1

    metadata_dfs = (
        make_input_df(spark, name, list(zip(range(900))))
        for name in ("participants", "station_locations")
    )
    malformed_lines = lines.selectExpr(
        "* EXCEPT (line_text)", "line_text || 'x' AS line_text"
    )
    assert (
        get_max_partition_share(
            readings.summarise_rejects(
                malformed_lines, files, stations.build_station_metadata(*metadata_dfs)
            )
        )
        < 0.1
    )


def test_geocoding_partitions_stay_balanced_with_skewed_city_key(spark, skew_shows):
    sites = spark.range(60_000, numPartitions=12).selectExpr(
        "id AS customer_id",
        "'P' AS province",
        "string(if(id % 10 < 7, 0, id)) AS city",
        "string(id) AS address",
    )
    gazetteer = [
        ("0, P, South Korea", 1.0, 1.0),
        *((str(n), 2.0, 2.0) for n in range(0, 60_000, 50)),
    ]
    geocoded_df = geocoding.geocode(sites, make_input_df(spark, "gazetteer", gazetteer))
    assert get_max_partition_share(geocoded_df, "nvl(lat, 1)") < 0.1


def test_histogram_does_not_shuffle_values_by_group_key(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    counts = materialize(
        spark.range(200_000).selectExpr("id % 2 kind", "sqrt(id) value", "1 weight")
    )
    plan = plan_of(statistics.histogram(counts, ["kind"], "10"))
    assert not re.search(r"Exchange hashpartitioning\(kind#\w+, \d+\)", plan)


def test_sample_rows_materializes_few_extra_rows(spark):
    df = spark.range(0, 100_000, 1, 20).selectExpr(
        "id AS customer_id", "0 AS timestamp_hour"
    )
    sample = splits.sample_rows(df, 1000)
    assert spark.read.parquet(*sample.inputFiles()).count() < 1400
    assert sample.collect() == splits.sample_rows(df, 100_000).take(1000)
