"""Validate backtests, station models, intervals and clustering against pandas and held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from loadloom import Settings
from loadloom.fleet import Fleet
from loadloom.models.backtest import monthly_backtest
from loadloom.models.clusters import cluster_stations
from loadloom.models.station_models import compare_with_fleet_model
from loadloom.settings import DEFAULT_SETTINGS
from tests.builders import make_hourly_range
from tests.compare import predict_closed_form_ridge, to_sorted_pandas, to_sorted_tuples

TEST_ONLY_SETTINGS = Settings(test_start="2000-01-01")


@pytest.fixture(scope="module")
def table(features):
    return to_sorted_pandas(features)


def test_monthly_backtest_trains_only_on_prior_months(features, table):
    months = table.timestamp_hour.dt.to_period("M").dt.start_time
    expected = {}
    table = table.assign(hour=table.timestamp_hour.dt.hour)
    for month in sorted(set(months))[1:]:
        train = table[months < month]
        test = table[months == month]
        station_hour_means = (
            train.groupby(["customer_id", "hour"]).target.mean().rename("peers")
        )
        forecasts = {
            "persistence": test.load_lag_24h,
            "station_hour_mean": test.join(
                station_hour_means, station_hour_means.index.names
            ).peers.fillna(train.target.mean()),
            "ridge": predict_closed_form_ridge(table, test, before=month),
        }
        if str(month) >= DEFAULT_SETTINGS.test_start:
            forecasts["ridge_frozen"] = predict_closed_form_ridge(table, test)
        for model, predicted in forecasts.items():
            errors = test.target - predicted
            train_rows = (
                sum(months < DEFAULT_SETTINGS.test_start)
                if model == "ridge_frozen"
                else len(train)
            )
            scores = errors.abs().mean(), (errors**2).mean() ** 0.5, errors.mean()
            expected[month.date(), model] = pytest.approx(
                (train_rows, len(test), *scores), abs=1e-6
            )
    actual = to_sorted_tuples(monthly_backtest(features).drop("r2"))
    assert {row[:2]: row[2:] for row in actual} == expected
    assert (
        monthly_backtest(features, TEST_ONLY_SETTINGS)
        .where("model = 'ridge_frozen'")
        .isEmpty()
    )
    assert monthly_backtest(features.limit(0)).isEmpty()


def test_station_models_train_only_on_their_own_rows(features, table):
    results_by_station = {
        row.customer_id: row for row in compare_with_fleet_model(features).collect()
    }
    assert set(results_by_station) == set(table.customer_id)
    for station, station_df in table.groupby("customer_id"):
        row, test = (
            results_by_station[station],
            station_df[station_df.timestamp_hour >= DEFAULT_SETTINGS.test_start],
        )
        assert (row.train_rows, row.test_rows) == (
            len(station_df) - len(test),
            len(test),
        )
        assert row.has_own_model == (row.train_rows >= 168)
        for mae, source_df, has_model in (
            (row.own_mae, station_df, row.has_own_model),
            (row.fleet_mae, table, True),
        ):
            if has_model and len(test):
                assert mae == pytest.approx(
                    (test.target - predict_closed_form_ridge(source_df, test))
                    .abs()
                    .mean()
                )
            else:
                assert mae is None
    assert set(
        to_sorted_tuples(
            compare_with_fleet_model(features, TEST_ONLY_SETTINGS),
            "own_mae",
            "fleet_mae",
        )
    ) == {(None, None)}


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    result = cluster_stations(Fleet(spark, data_dir).capped).toPandas()
    profiles = result.pivot(
        index=["customer_id", "cluster_no"], columns="hour", values="load_share"
    )
    centroids = profiles.groupby("cluster_no").mean()
    labels = profiles.index.get_level_values("cluster_no")
    assert list(labels.unique()) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    np.testing.assert_allclose(
        result.pivot_table("centre_share", "cluster_no", "hour"), centroids
    )
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


def test_clustering_handles_few_profiles_and_excludes_zero_or_incomplete_ones(spark):
    profiles = {
        1: [1.0] * 24,
        2: [0.0] * 23 + [5.0],
        3: [2.0] * 24,
        4: [0.0] * 24,
        5: [1.0] * 23,
    }
    rows = [
        (station, *reading)
        for station in profiles
        for reading in zip(make_hourly_range("2022-01-01", 24), profiles[station])
    ]
    hourly_df = spark.createDataFrame(
        rows, "customer_id long, timestamp_hour timestamp_ntz, target double"
    )
    assignments = (
        cluster_stations(hourly_df).select("customer_id", "cluster_no").distinct()
    )
    assert to_sorted_tuples(assignments) == [(1, 0), (2, 1), (3, 0)]
