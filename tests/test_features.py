"""Tests for history features, encodings, splits and sampling against brute-force references."""

from __future__ import annotations

import statistics
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from loadloom import Settings
from loadloom.fleet import Fleet
from loadloom.operators import features as feature_steps
from loadloom.operators import history, splits
from loadloom.plans import sql
from loadloom.schemas import HISTORY_SCHEMA, KEY_COLUMNS, STATION_HOUR_KEY_SCHEMA
from loadloom.sources.storage import materialize
from loadloom.sources.tables import literal_table
from tests.builders import make_hourly_range
from tests.compare import assert_same_rows, to_sorted_pandas, to_sorted_tuples


def make_ill_conditioned_series() -> dict:
    """Return a series with gaps whose huge, tiny, constant and zero loads make running sums lose precision."""
    rng = Random(5)
    loads = [rng.uniform(0, 1e7) for _ in range(60)]
    loads += [rng.uniform(0, 1e-3) for _ in range(200)]
    loads += [0.1] * 180 + [0.0] * 180
    hours = make_hourly_range("2022-03-01", 2000)
    hours = hours[:30] + hours[33:100:2] + hours[100:500] + hours[900:]
    return dict(zip(hours, loads))


def capped(spark, *series: dict):
    rows = [
        (station, *row) for station, loads in enumerate(series) for row in loads.items()
    ]
    return literal_table(spark, rows, STATION_HOUR_KEY_SCHEMA | {"target": "double"})


def assert_history_features(actual, lagged_loads, windows=history.WINDOWS) -> None:
    """Check rolling statistics against ``lagged_loads``: each row's loads at lags 1, 2, ... (None if missing)."""
    for name, window_size in windows.items():
        frames = [
            [load for load in loads[:window_size] if load is not None]
            for loads in lagged_loads
        ]
        means = [statistics.mean(frame) if frame else np.nan for frame in frames]
        stddevs = [
            statistics.stdev(frame) if len(frame) > 1 else np.nan for frame in frames
        ]
        np.testing.assert_allclose(actual[f"load_roll_mean_{name}"], means, rtol=1e-11)
        np.testing.assert_allclose(actual[f"load_roll_std_{name}"], stddevs, rtol=1e-11)


@pytest.mark.parametrize(
    "windows", [history.WINDOWS, {"a": 1, "b": 5, "c": 9, "d": 45}]
)
@pytest.mark.parametrize("leak", [False, True])
def test_rolling_statistics_are_exact(spark, windows, leak):
    series = make_ill_conditioned_series()
    history_df = history.add_history_features(
        capped(spark, series), windows=windows, leak_current=leak
    )
    actual = to_sorted_pandas(history_df)
    loads = list(series.values())
    assert_history_features(
        actual, [loads[: i + leak][::-1] for i in range(len(loads))], windows
    )
    for lag in history.LAGS:
        np.testing.assert_array_equal(
            actual[f"load_lag_{lag}h"], actual.target.shift(lag)
        )


def test_time_based_history_skips_missing_hours(spark):
    series = make_ill_conditioned_series()
    actual = to_sorted_pandas(
        history.add_time_based_history_features(capped(spark, series))
    )
    lagged_loads = [
        [series.get(hour - timedelta(hours=n)) for n in range(1, 169)]
        for hour in series
    ]
    assert_history_features(actual, lagged_loads)
    for lag in history.LAGS:
        expected = np.array([loads[lag - 1] for loads in lagged_loads], float)
        np.testing.assert_array_equal(actual[f"load_lag_{lag}h"], expected)


def test_features_do_not_leak_current_or_future_loads(spark):
    series = make_ill_conditioned_series()
    moment = list(series)[300]
    perturbed_series = {
        hour: load + 50 * (hour >= moment) for hour, load in series.items()
    }
    features_df = history.add_momentum_features(
        history.add_history_features(capped(spark, series, perturbed_series))
    )
    past_features = (
        to_sorted_pandas(features_df)
        .query("timestamp_hour <= @moment")
        .drop(columns="target")
    )
    baseline, perturbed = (
        past_features[past_features.customer_id == station].iloc[:, 2:]
        for station in (0, 1)
    )
    np.testing.assert_array_equal(baseline, perturbed)


def test_next_hour_features_match_full_series_features(spark):
    series = make_ill_conditioned_series()
    expected = history.add_history_features(capped(spark, series)).where(
        f"timestamp_hour = '{max(series)}'"
    )
    del series[max(series)]
    actual = history.build_next_hour_rows(capped(spark, series))
    assert_same_rows(
        actual.select(*KEY_COLUMNS, *HISTORY_SCHEMA),
        expected.select(*KEY_COLUMNS, *HISTORY_SCHEMA),
    )


def test_load_ratio_is_bounded_and_defaults_to_one(spark):
    schema = dict.fromkeys(
        ["load_lag_1h", "load_lag_2h", "load_roll_mean_24h"], "double"
    )
    history_df = literal_table(
        spark, [(None, None, None), (0.0, 1.0, 0.0), (24.0, 4.0, 1.0)], schema
    )
    momentum = to_sorted_tuples(
        history.add_momentum_features(history_df), "load_change_1h", "load_ratio_24h"
    )
    assert momentum == [(None, 1), (-1, 1), (20, 10)]


def test_encodings_are_fitted_only_on_training_stations(spark):
    schema = {
        "customer_id": "bigint",
        **dict.fromkeys(feature_steps.CATEGORICAL_COLUMNS, "string"),
    }
    schema |= {
        "contract_power_kw": "double",
        "total_quantity": "smallint",
        "fitted_on": "boolean",
    }
    rows = [
        (1, "É", "A", None, 10.0, 2, True),
        (2, "Z", "A", None, 30.0, None, True),
        (3, "New", "A", "New", 50.0, 2, False),
    ]
    stations = literal_table(spark, rows, schema)
    encoded = feature_steps.encode_station_attributes(
        stations, feature_steps.category_codes(stations)
    )
    assert to_sorted_tuples(encoded) == [
        (1, 1, 0, -1, 0, 0),
        (2, 0, 0, -1, 1, None),
        (3, -1, 0, -1, 2, 0),
    ]


def test_feature_funnel_row_counts_reconcile(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    funnel = feature_steps.feature_funnel(fleet.cleaned_with_weather)
    rows_in, *dropped_counts, rows_out, capped_count = funnel.first()
    assert all(dropped_counts)
    assert rows_in - sum(dropped_counts) == rows_out == fleet.feature_rows.count()
    assert capped_count == fleet.capped.where("target < load_kwh_clean").count()


def test_tuning_sample_is_uniform_deterministic_and_half_of_training_set(
    features, like_a_cluster
):
    targets = features.select(*KEY_COLUMNS, "target")
    training = to_sorted_pandas(targets.where(splits.is_training()))
    sample = to_sorted_pandas(splits.sample_for_tuning(targets))
    sample_size = len(training) // 2
    fit_size = len(training) // 2 * 9 // 10
    assert sample.split_name.tolist() == ["fit"] * fit_size + ["validation"] * (
        sample_size - fit_size
    )
    is_sampled = training.merge(sample, "left", on=KEY_COLUMNS).split_name.notna()
    assert is_sampled.sum() == sample_size
    for group_key in (training.customer_id, training.timestamp_hour.dt.hour // 6):
        sampling_rates = (
            is_sampled.groupby(group_key).agg(["mean", "size"]).query("size >= 1000")
        )
        assert len(sampling_rates) and sampling_rates["mean"].between(0.4, 0.6).all()
    assert sample.equals(
        to_sorted_pandas(splits.sample_for_tuning(materialize(targets.repartition(5))))
    )
    assert not sample.equals(
        to_sorted_pandas(splits.sample_for_tuning(targets, Settings(seed=1)))
    )


def test_early_test_start_assigns_all_rows_to_test_split(features):
    test_only_settings = Settings(test_start="2000-01-01")
    assert set(
        to_sorted_tuples(
            splits.assign_splits(features, test_only_settings), "split_name"
        )
    ) == {("test",)}
    assert splits.sample_for_tuning(features, test_only_settings).isEmpty()
