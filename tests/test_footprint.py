"""Storage, shuffle and per-task footprints stay small as the fleet grows."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from loadloom import Settings
from loadloom.fleet import Fleet
from loadloom.jobs import prepare
from loadloom.jobs.workspace import Workspace
from loadloom.models.naive import add_naive_predictions
from loadloom.models.scoring import predict_load
from loadloom.operators import hourly, readings, stations
from loadloom.plans import errors, ingest, live, modelling, reports, sql
from loadloom.sources import storage, tables
from tests.builders import make_meter_file_row, make_input_df
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture
def like_a_large_fleet(spark, odd_dir, configure, monkeypatch):
    """Make the dirty dataset require five tasks in a session with two shuffle partitions."""
    total_hours = 24 * Fleet(spark, odd_dir).lines.count()
    monkeypatch.setattr(tables, "TASK_HOURS", total_hours // 5 + 1)
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def stored_columns(monkeypatch) -> set[str]:
    """Capture the column names of all Parquet tables written during a test."""
    columns = set()
    original_write = DataFrameWriter.parquet

    def capture_columns(writer, *args, **kwargs) -> None:
        columns.update(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_columns)
    return columns


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plans of all tables and reports written during a test."""
    plans = []

    def with_plan_capture(original_write):
        def wrapper(writer, *args, **kwargs) -> None:
            plans.append(get_formatted_plan(writer._df))
            original_write(writer, *args, **kwargs)

        return wrapper

    for fmt in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, fmt, with_plan_capture(getattr(DataFrameWriter, fmt))
        )
    return plans


def get_formatted_plan(df) -> str:
    """Return the formatted ``explain`` output with expression IDs removed."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return re.sub(r"#\w+", "", explain(df._jdf.queryExecution(), "formatted"))


def get_operator_input_columns(operator: str, *plans: str) -> list[set[str]]:
    """Return the input columns of each matching plan operator, such as 'Exchange' or 'Sort'."""
    matches = re.findall(rf"\) {operator}\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    return [set(columns.split(", ")) for columns in matches]


@pytest.mark.parametrize(
    "query",
    [
        modelling.compare_model_iterations,
        modelling.backtest_forecasts,
        modelling.train_station_models,
        modelling.next_hour_forecast,
        modelling.ridge_forecast,
    ],
)
def test_ridge_queries_materialize_targets_but_not_features(
    spark, data_dir, stored_columns, query
):
    assert query(spark, data_dir).collect()
    assert "target" in stored_columns and "hour_x_weekend" not in stored_columns


def test_fleet_sets_huge_method_limit_unless_already_configured(spark, data_dir):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    Fleet(session, data_dir)
    assert session.conf.get(config_key) == "8000"
    session.conf.set(config_key, "65535")
    Fleet(session, data_dir)
    assert session.conf.get(config_key) == "65535"


@pytest.mark.usefixtures("like_a_large_fleet", "like_a_cluster")
@pytest.mark.parametrize("trim", [False, True])
def test_large_fleet_shuffles_raw_lines_then_hourly_rows_only_once(
    spark, odd_dir, capsys, trim
):
    Fleet(spark, odd_dir, Settings(trim_blank_ends=trim)).capped.explain()
    plan = re.sub(r"#\w+", "", capsys.readouterr().out)
    lines_plan = plan[: plan.index("FileScan")]
    steps = re.findall(
        r"Exchange hashpartitioning\(.*?\)|partial_sum\(load_kwh_hourly", lines_plan
    )
    assert steps == [
        "Exchange hashpartitioning(customer_id, 5)",
        "partial_sum(load_kwh_hourly",
        "Exchange hashpartitioning(customer_id, day_no, 5)",
        "Exchange hashpartitioning(file_id, 2)",
    ]


def test_partitions_scale_with_line_count_and_split_skewed_station(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_HOURS", 40_000)
    lines = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS customer_id",
        "customer_id AS file_id",
        "id AS line_no",
        "printf('2022%02d%02d,%d', id % 11 + 1, id % 23 + 1, id) AS line_text",
    )
    files = make_input_df(
        spark, "load_files", [make_meter_file_row(n, "date,0:00") for n in range(1000)]
    )
    hourly_df = readings.aggregate_hourly_readings(lines, files).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    sizes = [
        size for _, size in to_sorted_tuples(hourly_df.groupBy("task").sum("readings"))
    ]
    assert (len(sizes), sum(sizes)) == (36, 60_000) and max(sizes) < 3_000


@pytest.mark.usefixtures("like_a_large_fleet")
@pytest.mark.parametrize("query", [live.stream_dr_load, live.stream_hourly_load])
def test_streaming_merge_partitions_scale_with_table_size(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert result_df.rdd.getNumPartitions() > 2
    assert_same_rows(result_df, run_sql(sql.build_statement(query.__name__), odd_dir))


@pytest.mark.usefixtures("like_a_cluster")
def test_naive_predictions_require_no_sort(features, capsys):
    add_naive_predictions(features).explain()
    assert "Sort" not in capsys.readouterr().out


def test_station_histograms_parse_meter_lines_once(spark, odd_dir, written_plans):
    errors.station_histograms(spark, odd_dir)
    assert sum("line_text" in plan for plan in written_plans) == 1


def test_lines_are_not_shuffled_by_file_when_files_can_be_broadcast(
    spark, odd_dir, configure
):
    _, size = storage.get_content_summary(spark, f"{odd_dir}/load_files.parquet")
    configure("spark.sql.autoBroadcastJoinThreshold", str(size // 2))
    assert "hashpartitioning(file_id" not in get_formatted_plan(
        modelling.lag_features(spark, odd_dir)
    )


def test_headers_with_colliding_digests_keep_separate_layouts(spark, monkeypatch):
    monkeypatch.setattr(readings, "_SHORT_DIGEST", "length(header_text) AS digest")
    files = make_input_df(
        spark, "load_files", [make_meter_file_row(n, f"date,{n}:00") for n in (1, 2)]
    )
    lines = make_input_df(
        spark, "load_days", [(7, n, 1, f"20220101,{10 * n}") for n in (1, 2)]
    )
    hourly_df = readings.preaggregate_line_hours(lines, files).selectExpr(
        "hour(timestamp_hour)", "load_kwh_hourly"
    )
    assert to_sorted_tuples(hourly_df) == [(1, 10), (2, 20)]


def test_repartition_by_station_round_trips_timestamps_as_integers(spark):
    times = ["0001-01-01 00", "1969-12-31 23", "2022-03-13 02", "9999-12-31 23", None]
    raw_df = tables.literal_table(
        spark, enumerate(times), {"customer_id": "bigint", "at": "string"}
    )
    hourly_df = storage.materialize(
        raw_df.selectExpr(
            "customer_id", "cast(at || ':00' AS timestamp_ntz) AS timestamp_hour"
        )
    )
    repartitioned_df = hourly.repartition_by_station(hourly_df, 9 * tables.TASK_HOURS)
    assert re.search(
        r"as int\) AS timestamp_hour.*\) Exchange",
        get_formatted_plan(repartitioned_df),
        re.DOTALL,
    )
    assert repartitioned_df.dtypes == hourly_df.dtypes
    exprs = ["customer_id", "string(timestamp_hour)"]
    assert to_sorted_tuples(repartitioned_df.selectExpr(exprs)) == to_sorted_tuples(
        hourly_df.selectExpr(exprs)
    )


def test_alerts_aggregate_each_line_without_a_shuffle(spark, odd_dir, written_plans):
    live.stream_outlier_alerts(spark, odd_dir)
    batch_plans = [plan for plan in written_plans if "zscore" in plan]
    assert batch_plans and not any(
        "line_no" in columns
        for columns in get_operator_input_columns("Exchange", *batch_plans)
    )


def test_extract_line_loads_sums_any_number_of_cells_per_hour(spark):
    header = "date,0:00,0:10,0:20,1:00,0:30,0:40,0:50,2:00,total"
    files = make_input_df(spark, "load_files", [make_meter_file_row(1, header)])
    line_texts = ["20220101,1,2,,x,4,8,16,-3,99", "no date,1,2"]
    lines = make_input_df(
        spark, "load_days", [(7, 1, n, text) for n, text in enumerate(line_texts)]
    )
    loads = readings.extract_line_loads(lines, files).selectExpr(
        "hour(timestamp_hour)", "load_kwh"
    )
    assert to_sorted_tuples(loads) == [(0, 31), (1, None), (2, -3)]


def test_per_period_scores_do_not_shuffle_timestamps(spark, odd_dir):
    shuffle_inputs = get_operator_input_columns(
        "Exchange", get_formatted_plan(errors.regression_overfit(spark, odd_dir))
    )
    assert shuffle_inputs and not any(
        "timestamp_hour" in columns for columns in shuffle_inputs
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_large_station_table_uses_shuffled_hash_join(
    spark, odd_dir, monkeypatch, written_plans
):
    monkeypatch.setattr(stations, "BROADCAST_STATIONS", 1)
    hourly_df = ingest.build_hourly(spark, odd_dir)
    (plan,) = (plan for plan in written_plans if "AS missing_quarters" in plan)
    assert "ShuffledHashJoin" in plan and not get_operator_input_columns("Sort", plan)
    assert_same_rows(hourly_df, run_sql(sql.build_statement("build_hourly"), odd_dir))


@pytest.mark.usefixtures("like_a_large_fleet")
def test_naive_demand_levels_shuffle_timestamps_as_integers(
    spark, odd_dir, written_plans
):
    modelling.naive_demand_levels(spark, odd_dir)
    (plan,) = written_plans
    assert "as int) AS timestamp_hour" in plan


@pytest.mark.usefixtures("like_a_large_fleet")
def test_feature_funnel_shuffles_flags_instead_of_weather_columns(
    spark, odd_dir, written_plans
):
    workspace = Workspace(spark, odd_dir)
    prepare.build_features(workspace)
    shuffle_inputs = get_operator_input_columns(
        "Exchange", *(plan for plan in written_plans if "values_capped" in plan)
    )
    assert shuffle_inputs and not any(
        "temperature_c" in columns for columns in shuffle_inputs
    )
    expected = modelling.feature_funnel(spark, odd_dir)
    report = workspace.report("features", "feature_funnel", dict(expected.dtypes))
    assert to_sorted_tuples(report) == to_sorted_tuples(expected)
    assert report.first().rows_out == workspace.stage("features").count()


def test_streaming_load_does_not_broadcast_file_headers(spark, odd_dir, written_plans):
    live.stream_hourly_load(spark, odd_dir)
    broadcast_inputs = get_operator_input_columns("BroadcastExchange", *written_plans)
    assert broadcast_inputs and not any(
        "header_text" in columns for columns in broadcast_inputs
    )


def test_naive_predictions_shuffle_timestamps_as_integers_and_restore_them(features):
    predictions = add_naive_predictions(features)
    before_shuffle = get_formatted_plan(predictions).partition(") Exchange\n")[0]
    assert "as int) AS timestamp_hour" in before_shuffle
    preserved_columns = ["customer_id", "timestamp_hour", "target"]
    assert_same_rows(
        predictions.select(preserved_columns), features.select(preserved_columns)
    )


def test_numeric_line_fast_path_matches_per_cell_validation(spark, monkeypatch):
    # Synthetic cells: every short combination of numeric characters, plus a double overflow.
    combinations = [
        "".join(chars) for size in range(5) for chars in product("07.-", repeat=size)
    ]
    files = make_input_df(spark, "load_files", [make_meter_file_row(1, "date,0:00")])

    def parse_loads(suffix: str) -> list[tuple]:
        cells = enumerate([*combinations, "9" * 400])
        rows = [(7, 1, line_no, f"20220101,{cell}{suffix}") for line_no, cell in cells]
        parsed_df = readings.parse_quarter_hour_readings(
            make_input_df(spark, "load_days", rows), files
        )
        return to_sorted_tuples(parsed_df, "line_no", "string(load_kwh)")

    validated_loads = parse_loads(",note")
    assert {"-7.7", "0.07", None} <= {load for _, load in validated_loads}
    monkeypatch.setattr(readings, "_CELL_LOAD", "double(NULL)")
    assert parse_loads("") == validated_loads
