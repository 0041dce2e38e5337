"""Jobs write their expected outputs and can resume after an interruption."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadloom import Settings
from loadloom.__main__ import main
from loadloom.evaluation.regression import forecast_scores
from loadloom.jobs import ingest, prepare, regression
from loadloom.jobs.usage_report import usage_report
from loadloom.jobs.workspace import Workspace
from loadloom.schemas import BASELINE_SCOREBOARD_SCHEMA
from loadloom.sources import storage
from tests.builders import make_arrow_input, make_meter_file_row, write_inputs
from tests.compare import assert_same_rows, to_sorted_tuples

SHORT_SEARCH = Settings(trials_per_study=2, max_rounds=4, refit_max_rounds=6)


def get_written_reports(workspace: Workspace, topic: str) -> set[str]:
    names = storage.list_names(workspace.spark, workspace.path("reports", topic))
    return {name for name in names if workspace.has("reports", topic, name)}


@pytest.fixture(scope="module")
def modelling(spark, data_dir, features) -> Workspace:
    """Return a workspace with the feature table stored and the regressors trained and tuned."""
    workspace = Workspace(spark, data_dir, settings=SHORT_SEARCH)
    workspace.store("features", features)
    regression.tune_regressors(workspace)
    return workspace


def test_join_weather_fails_on_duplicate_weather_rows(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    workspace.fleet.weather = workspace.fleet.weather.union(workspace.fleet.weather)
    with pytest.raises(ValueError, match="changed the number of rows"):
        prepare.join_weather(workspace)
    assert not workspace.has("tables", "cleaned_with_weather")


def test_geocoding_resumes_and_keeps_earlier_failures(spark, tmp_path):
    sites = [
        (1, None, "P", "C", "First"),
        (2, None, "P", "C", "Second"),
        (3, None, "P", "C", None),
    ]
    gazetteer = [
        ("First", 1.0, 1.0),
        ("Second", 2.0, 2.0),
        ("C, P, South Korea", 3.0, 3.0),
    ]
    initial_dir = write_inputs(tmp_path / "early", station_locations=sites[:1])
    updated_dir = write_inputs(
        tmp_path / "late", station_locations=sites, gazetteer=gazetteer
    )
    # Simulate the partial output left by a run that was killed mid-write.
    (tmp_path / "out/coordinates/000001").mkdir(parents=True)
    (tmp_path / "out/coordinates/000001/part-0.csv").write_text("customer_id,addr")
    for input_dir in (initial_dir, updated_dir, updated_dir):
        coordinates = ingest.geocode_stations(
            Workspace(spark, input_dir, str(tmp_path / "out"))
        )
    assert to_sorted_tuples(coordinates, "customer_id", "lat", "geocode_status") == [
        (1, None, "failed"),
        (2, 2.0, "ok"),
        (3, 3.0, "fallback_city"),
    ]


def test_upsert_handles_out_of_order_deliveries_and_extends_existing_months(
    spark, tmp_path
):
    arrival_dates = {1: "2022-02-01", 2: "2022-03-01", 3: "2022-03-01"}
    files = [
        make_meter_file_row(file_id, "date,0:00", received)
        for file_id, received in arrival_dates.items()
    ]
    lines_by_file = {
        1: ["20220101,1", "20220102,1", "20211231,1"],
        2: ["20220101,2"],
        3: ["20220102,3", "20220102,"],
    }
    lines = [
        (7, file_id, *line)
        for file_id in lines_by_file
        for line in enumerate(lines_by_file[file_id], 3)
    ]
    initial_dir = write_inputs(
        tmp_path / "early", load_files=files, load_days=lines[3:4]
    )
    updated_dir = write_inputs(tmp_path / "late", load_files=files, load_days=lines)
    for input_dir in (initial_dir, updated_dir, updated_dir):
        merged_df = ingest.upsert_load_deliveries(
            Workspace(spark, input_dir, str(tmp_path / "out"))
        )
    assert to_sorted_tuples(
        merged_df, "string(load_date)", "file_id", "line_no", "load_kwh"
    ) == [
        ("2021-12-31", 1, 5, 1.0),
        ("2022-01-01", 2, 3, 2.0),
        ("2022-01-02", 3, 4, None),
    ]
    assert len(list((tmp_path / "out/tables/meter_days").glob("*-2022*"))) == 3


def test_usage_report_skips_map_without_coordinates(spark, data_dir, tmp_path):
    for table_path in Path(data_dir).iterdir():
        if table_path.stem != "gazetteer":
            (tmp_path / table_path.name).symlink_to(table_path)
    workspace = Workspace(spark, str(tmp_path))
    summary = usage_report(workspace).first()
    assert summary.stations > 0 and summary.located_stations == 0
    assert len(get_written_reports(workspace, "usage")) == 19
    assert "station_map" not in get_written_reports(workspace, "usage")


def test_tuning_ranks_seven_models_and_saves_best_for_error_analysis(modelling):
    scoreboards = {
        topic: modelling.report(topic, "scoreboard", schema)
        for topic, schema in regression.SCOREBOARDS.items()
    }
    baselines = scoreboards["baseline_regressors"].drop("is_best")
    scoreboard = scoreboards["tuned_regressors"]
    assert_same_rows(
        scoreboard.filter("verdict IS NULL").select(baselines.columns), baselines
    )
    rows = scoreboard.collect()
    assert [row.model for row in rows] == [
        *regression.BASELINES,
        "tuned_small",
        "tuned_deep",
    ]
    assert all(row.rmse <= 0.85 * rows[0].rmse for row in rows[-2:])
    (best,) = [row for row in rows if row.is_best]
    assert best.r2 == max(row.r2 for row in rows)
    assert modelling.load_model("regressor").name == best.model
    assert modelling.has("tables", "regressor_trials")

    test_df = regression.analyse_regression_errors(modelling).filter(
        "split_name = 'test'"
    )
    assert forecast_scores(
        test_df, {"saved": "predicted"}
    ).first().rmse == pytest.approx(best.rmse)
    assert test_df.filter("hour != hour(timestamp_hour)").isEmpty()
    assert test_df.filter("day_of_week != weekday(timestamp_hour)").isEmpty()
    assert len(get_written_reports(modelling, "regression_errors")) == 11


def test_residuals_are_binned_and_sampled_for_each_learned_baseline(modelling):
    bins = regression.analyse_baseline_residuals(modelling)
    scoreboard = modelling.report(
        "baseline_regressors", "scoreboard", BASELINE_SCOREBOARD_SCHEMA
    )
    expected = scoreboard.filter(col("model").isin(*regression.LEARNED_BASELINES))
    totals = bins.groupBy("model", "rmse").agg(F.sum("hours").alias("test_rows"))
    assert_same_rows(totals, expected.select(totals.columns))
    assert bins.count() == 150
    residual = col("mean_target") - col("mean_predicted")
    assert bins.filter(
        ~residual.between(col("bin_low") - 1e-9, col("bin_high") + 1e-9)
    ).isEmpty()
    assert "prediction_samples" in get_written_reports(modelling, "baseline_residuals")


def test_changed_settings_invalidate_dependent_outputs(spark, data_dir, modelling):
    def get_output_availability(**overrides) -> tuple[bool, bool, bool]:
        workspace = Workspace(
            spark, data_dir, modelling.folder, replace(SHORT_SEARCH, **overrides)
        )
        has_scoreboard = workspace.has("reports", "baseline_regressors", "scoreboard")
        return (
            workspace.has("tables", "features"),
            bool(workspace.load_model("regressor")),
            has_scoreboard,
        )

    assert get_output_availability() == (True, True, True)
    assert get_output_availability(max_rounds=9) == (True, True, False)
    assert (
        get_output_availability(fill_limit=1)
        == get_output_availability(trial_stations=2)
        == (False, False, False)
    )


def test_saved_model_reuses_load_caps_and_scores_new_stations(spark, odd_dir, tmp_path):
    input_dir = shutil.copytree(odd_dir, tmp_path / "raw")
    lines = pq.read_table(input_dir / "load_days.parquet").to_pylist()

    def run_forecast(input_lines: list) -> tuple[bool, dict]:
        pq.write_table(
            make_arrow_input("load_days", input_lines), input_dir / "load_days.parquet"
        )
        workspace = Workspace(spark, str(input_dir), str(tmp_path / "out"))
        station_lags = to_sorted_tuples(
            regression.next_hour_forecast(workspace), "customer_id", "load_lag_1h"
        )
        return workspace.has("tables", "features"), dict(station_lags)

    fitted, lags_before = run_forecast(
        [line for line in lines if line["customer_id"] != 5]
    )
    saved_model = Workspace(spark, str(input_dir), str(tmp_path / "out")).load_model(
        "regressor"
    )
    load_cap = saved_model.stations.filter("customer_id = 0").first().load_cap
    spike_line = (0, 0, 99_999, "20220706" + ",900" * 96)
    refitted, lags_after = run_forecast([*lines, spike_line])
    assert fitted and not refitted
    assert (
        set(lags_after) - set(lags_before) == {5} and lags_after[0] == load_cap < 3600
    )


def test_no_regressor_is_saved_when_naive_forecast_scores_best(
    spark, data_dir, features
):
    workspace = Workspace(spark, data_dir, settings=replace(SHORT_SEARCH, max_rounds=1))
    workspace.store("features", features.withColumn("target", features.load_lag_24h))
    scoreboard = regression.train_baseline_regressors(workspace)
    assert to_sorted_tuples(scoreboard.filter("is_best"), "model", "r2") == [
        ("persistence", 1)
    ]
    assert workspace.load_model("regressor") is None
    assert regression.saved_regressor(workspace).name == "boosted_deep"
    assert regression.next_hour_forecast(workspace).count() > 0


def test_cli_runs_job_with_setting_overrides(spark, data_dir, tmp_path):
    main(["build_hourly", data_dir, str(tmp_path), "--set", "trial_stations=2"])
    hourly_df = spark.read.parquet(str(tmp_path / "tables/hourly"))
    assert hourly_df.select("customer_id").distinct().count() == 2
    with pytest.raises(SystemExit):
        main(["build_hourly", data_dir, str(tmp_path), "--set", "no_such_setting=1"])
