"""Validate ridge regression against its closed form and boosted models on held-out data."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest

from loadloom import Settings
from loadloom.evaluation.regression import forecast_scores
from loadloom.fleet import Fleet
from loadloom.models.boosting import (
    REGRESSORS,
    DemandClassifierTrainer,
    LoadBooster,
    BoostingParams,
    last_gain,
    get_best_iteration,
)
from loadloom.models.ensembles import get_gbt_stages
from loadloom.models.scoring import (
    PROBABILITY_COLUMNS,
    predict_demand_level,
    feature_importance,
    predict_load,
)
from loadloom.operators import splits
from loadloom.operators.history import WINDOWS
from loadloom.plans import modelling
from loadloom.schemas import KEY_COLUMNS, MODEL_INPUTS, WEATHER_MEASURES
from loadloom.session import run_concurrently
from loadloom.settings import DEFAULT_SETTINGS
from tests.compare import predict_closed_form_ridge, to_sorted_pandas, to_sorted_tuples


@pytest.fixture(scope="module")
def split_rows(features):
    return splits.assign_splits(features)


@pytest.fixture(scope="module")
def held_out(split_rows):
    return split_rows.where(splits.is_test())


def test_boosted_regressors_beat_persistence(spark, split_rows, held_out):
    with LoadBooster(split_rows) as trainer:
        models, curve = run_concurrently(
            spark,
            lambda: trainer.fit_all(REGRESSORS),
            lambda: trainer.validation_curve(REGRESSORS["boosted_deep"]).toPandas(),
        )
    for model in models.values():
        columns = {"boosted": "predicted", "persistence": "load_lag_24h"}
        rmse = dict(
            to_sorted_tuples(
                forecast_scores(predict_load(model, held_out), columns), "model", "rmse"
            )
        )
        assert rmse["boosted"] <= 0.85 * rmse["persistence"]
    assert curve.fit_rmse.is_monotonic_decreasing
    best_iteration = get_best_iteration(models["boosted_deep"])
    assert (
        curve[curve.is_best].round_no.tolist()
        == [best_iteration]
        == [curve.validation_rmse.idxmin() + 1]
    )
    assert len(curve) == min(best_iteration + 50, 500)
    importance = feature_importance(spark, models).toPandas()
    np.testing.assert_allclose(importance.groupby("model").importance.sum(), 1)
    assert importance[importance.feature == "load_lag_1h"].is_top15.all()


def test_last_gain_returns_last_improving_round_within_patience():
    losses = [9, 8, 8.5, 8.2, 7, 7.1, 6.999, 7.2, 7.3, 6.999, 1]
    assert [last_gain(losses, patience) for patience in (1, 2, 3, 4)] == [2, 2, 7, 11]


def test_early_stopping_respects_patience_and_keeps_best_iteration(split_rows):
    settings = Settings(patience=3, max_rounds=24)
    params = BoostingParams(learning_rate=0.5, max_depth=3)
    with LoadBooster(split_rows, settings) as trainer:
        curve = trainer.validation_curve(params).toPandas()
        model = trainer.fit(params)
        score = trainer.assess(model).score
    validation_rmse = curve.validation_rmse
    assert len(validation_rmse) == get_best_iteration(model) + settings.patience
    assert score == pytest.approx(validation_rmse.min())
    with DemandClassifierTrainer(
        split_rows, Settings(patience=2, max_rounds=5)
    ) as trainer:
        assert (
            1
            <= get_best_iteration(
                trainer.fit(BoostingParams(max_depth=2, balanced=True))
            )
            <= 5
        )


def test_classifier_uses_only_model_inputs_and_importance_sums_split_gains(
    spark, split_rows
):
    with DemandClassifierTrainer(split_rows, Settings(max_rounds=3)) as trainer:
        model = trainer.fit(BoostingParams(max_depth=3, balanced=True))
    gains = np.zeros(len(MODEL_INPUTS))

    def accumulate_gains(node) -> None:
        if node.numDescendants():
            gains[node.split().featureIndex()] += (
                node.gain() * node.impurityStats().count()
            )
            accumulate_gains(node.leftChild())
            accumulate_gains(node.rightChild())

    assert len(get_gbt_stages(model)) == 3
    for tree in (tree for stage in get_gbt_stages(model) for tree in stage.trees):
        assert tree.numFeatures == 36
        accumulate_gains(tree._java_obj.rootNode())
    importance = dict(
        to_sorted_tuples(
            feature_importance(spark, {"levels": model}), "feature", "importance"
        )
    )
    np.testing.assert_allclose(
        [importance[name] for name in MODEL_INPUTS], gains / gains.sum()
    )


def test_unseen_demand_levels_are_never_predicted(split_rows):
    low_demand_df = split_rows.where("demand_level <= 1")
    with DemandClassifierTrainer(low_demand_df, Settings(max_rounds=2)) as trainer:
        predictions = predict_demand_level(
            trainer.fit(BoostingParams(max_depth=3)), low_demand_df
        )
    assert predictions.where("predicted_level > 1").isEmpty()


def test_large_dataset_yields_same_trees_regardless_of_parallelism(
    spark, split_rows, configure, monkeypatch
):
    large_df = split_rows.selectExpr("*", "explode(sequence(1, 8)) AS copy").selectExpr(
        "* EXCEPT (customer_id, target)",
        "customer_id * 8 + copy AS customer_id",
        "target * copy AS target",
    )
    tree_splits = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", str(cores))
        with LoadBooster(
            large_df.repartition(cores % 5), Settings(max_rounds=3)
        ) as trainer:
            assert trainer.fit_rows > 40_000
            gbt_model = trainer.fit(
                BoostingParams(max_depth=3, row_fraction=0.7)
            ).stages[-1]
        tree_splits.append(
            [
                line
                for line in gbt_model.toDebugString.splitlines()
                if "(feature" in line
            ]
        )
    assert tree_splits[0] == tree_splits[1]


def test_next_hour_forecast_uses_last_known_weather(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    next_hour_features = to_sorted_pandas(
        fleet.next_hour_features(fleet.modelled_stations)
    )
    loads = to_sorted_pandas(fleet.targets)
    stations = fleet.modelled_stations.toPandas().set_index("customer_id")
    weather = fleet.weather.toArrow().to_pandas().sort_values("timestamp_hour")
    ids_with_capacity = stations.dropna(
        subset=["contract_power_kw", "total_quantity"]
    ).index
    assert set(next_hour_features.customer_id) == {
        s for s in ids_with_capacity if (loads.customer_id == s).sum() >= 168
    }
    assert (
        next_hour_features.timestamp_hour.max()
        > weather[weather.city == "Harun-Si"].timestamp_hour.max()
    )
    for row in next_hour_features.itertuples():
        station_loads = loads[loads.customer_id == row.customer_id]
        assert row.timestamp_hour == station_loads.timestamp_hour.max() + pd.Timedelta(
            hours=1
        )
        assert row.load_roll_std_7d == pytest.approx(
            station_loads.target.tail(168).std()
        )
        city = (
            "Morae-Si" if stations.city[row.customer_id] == "Morae-Si" else "Harun-Si"
        )
        known_weather = weather[
            (weather.city == city) & (weather.timestamp_hour <= row.timestamp_hour)
        ]
        for measure in WEATHER_MEASURES:
            assert getattr(row, measure) == known_weather[measure].dropna().iloc[-1]
    actual = (
        modelling.next_hour_forecast(spark, odd_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    expected = predict_closed_form_ridge(
        to_sorted_pandas(fleet.features), next_hour_features
    )
    np.testing.assert_allclose(actual.predicted, expected, atol=1e-6)


def test_model_iterations_match_pandas_reference(spark, odd_dir):
    def build_leaky_features(fleet: Fleet) -> pd.DataFrame:
        loads = to_sorted_pandas(fleet.targets).set_index(KEY_COLUMNS).target
        pdf = to_sorted_pandas(fleet.features).set_index(KEY_COLUMNS)
        for name, window_size in WINDOWS.items():
            windows = loads.groupby("customer_id").rolling(window_size)
            pdf[f"load_roll_mean_{name}"] = windows.apply(np.mean, raw=True).droplevel(
                0
            )
            rolling_std = windows.apply(lambda window: window.std(ddof=1), raw=True)
            pdf[f"load_roll_std_{name}"] = rolling_std.droplevel(0)
        mean = pdf.load_roll_mean_24h
        pdf["load_ratio_24h"] = (
            (pdf.load_lag_1h / mean).where(mean > 0, 1).clip(upper=10)
        )
        return pdf.reset_index()

    fleet = Fleet(spark, odd_dir)
    fleet_with_residential = Fleet(spark, odd_dir, Settings(keep_residential=True))
    feature_tables = [
        build_leaky_features(fleet_with_residential),
        build_leaky_features(fleet),
        to_sorted_pandas(fleet.features),
    ]
    actual = to_sorted_tuples(modelling.compare_model_iterations(spark, odd_dir))
    for iteration, (row, pdf) in enumerate(zip(actual, feature_tables, strict=True), 1):
        test_pdf = pdf[pdf.timestamp_hour >= DEFAULT_SETTINGS.test_start]
        errors = test_pdf.target - predict_closed_form_ridge(pdf, test_pdf)
        mse = (errors**2).mean()
        counts = pdf.customer_id.nunique(), len(pdf) - len(test_pdf), len(test_pdf)
        scores = errors.abs().mean(), mse**0.5, 1 - mse / test_pdf.target.var(ddof=0)
        assert row == pytest.approx((iteration, *counts, *scores))
