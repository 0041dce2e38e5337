"""Features, splits, forecasters and classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadloom.fleet import Fleet
from loadloom.jobs import chain, classification, prepare, regression
from loadloom.jobs.workspace import Workspace
from loadloom.models import (
    backtest,
    clusters,
    intervals,
    naive,
    ridge,
    scoring,
    station_models,
)
from loadloom.models.boosting import (
    CLASSIFIERS,
    REGRESSORS,
    DemandClassifierTrainer,
    LoadBooster,
    get_best_iteration,
)
from loadloom.operators import features, history, splits
from loadloom.operators.shaping import stack
from loadloom.schemas import HISTORY_SCHEMA, KEY_COLUMNS, MOMENTUM_SCHEMA
from loadloom.session import run_concurrently
from loadloom.settings import Settings
from loadloom.sources.storage import materialize


def raw_to_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw files to features, and score the two naive forecasts."""
    return chain.raw_to_forecast_scores(Workspace(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: the target and 36 features for every complete hour."""
    return prepare.build_features(Workspace(spark, data_dir))


def feature_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours dropped and loads capped at each step of the feature build."""
    return features.feature_funnel(Fleet(spark, data_dir).cleaned_with_weather)


def capped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours used for modelling, with load capped at the station's 99.5th percentile."""
    return Fleet(spark, data_dir).capped


def training_capped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``capped_load``, but fit the caps on the training period only to avoid leakage."""
    return Fleet(spark, data_dir, Settings(fit_on_training_only=True)).capped


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and momentum over each station's preceding rows."""
    df = history.add_momentum_features(
        history.add_history_features(Fleet(spark, data_dir).capped)
    )
    return df.select(*KEY_COLUMNS, "target", *HISTORY_SCHEMA, *MOMENTUM_SCHEMA)


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and rolling statistics over each station's preceding hours."""
    return history.add_time_based_history_features(
        Fleet(spark, data_dir).capped
    ).select(*KEY_COLUMNS, "target", *HISTORY_SCHEMA)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code of each station category in the feature table."""
    return Fleet(spark, data_dir).category_codes


def station_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled station's category codes and its capacities scaled to [0, 1]."""
    return Fleet(spark, data_dir).encodings


def model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row a split and demand level. Validation uses the highest station IDs."""
    return _select_split_columns(Fleet(spark, data_dir))


def time_ordered_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``model_splits``, but validate on the latest training hours, as in real forecasting."""
    return _select_split_columns(
        Fleet(spark, data_dir, Settings(validate_by_time=True))
    )


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible 50% sample of training rows used for hyperparameter search."""
    sample_df = splits.sample_for_tuning(Fleet(spark, data_dir).feature_rows)
    return sample_df.select(*KEY_COLUMNS, "split_name", "target")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each demand level's frequency per split and its balancing class weight."""
    return splits.class_balance(model_splits(spark, data_dir))


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hour as the load 24 rows earlier, and as the station's mean for that hour."""
    df = naive.add_naive_predictions(Fleet(spark, data_dir).feature_rows)
    return df.select(
        *KEY_COLUMNS, "split_name", "target", *naive.NAIVE_FORECASTS, "used_fallback"
    )


def naive_demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict demand levels using the majority class, both overall and per station and hour."""
    df = naive.add_naive_predictions(Fleet(spark, data_dir).feature_rows)
    level_columns = ["demand_level", "majority_level", "predicted_level"]
    return df.select(
        *KEY_COLUMNS,
        "split_name",
        *level_columns,
        *scoring.PROBABILITY_COLUMNS,
        "confidence",
    )


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with ridge regression."""
    return ridge.ridge_forecast(Fleet(spark, data_dir).features)


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for models refitted on an expanding window and one never refitted."""
    return backtest.monthly_backtest(Fleet(spark, data_dir).features)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval for the load in each hour of the test period."""
    return intervals.forecast_intervals(_materialize_features(spark, data_dir))


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge model per station and compare its test errors with the fleet-wide model's."""
    return station_models.compare_with_fleet_model(Fleet(spark, data_dir).features)


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five clusters by daily load shape, with each cluster's typical curve."""
    return clusters.cluster_stations(Fleet(spark, data_dir).capped)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with each of the two default boosted regressors."""
    df = splits.assign_splits(_materialize_features(spark, data_dir))
    with LoadBooster(df) as trainer:
        models = trainer.fit_all(REGRESSORS)
    test_df = df.filter(splits.is_test())
    forecasts = {
        name: scoring.predict_load(model, test_df).select(
            *KEY_COLUMNS,
            "target",
            "predicted",
            lit(get_best_iteration(model)).alias("best_round"),
        )
        for name, model in models.items()
    }
    return stack(forecasts, "model")


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deep regressor's training and validation error as trees are added."""
    with LoadBooster(
        splits.assign_splits(_materialize_features(spark, data_dir))
    ) as trainer:
        return trainer.validation_curve(REGRESSORS["boosted_deep"])


def boosted_demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test period with the default unweighted and class-balanced classifiers."""
    df = splits.assign_splits(_materialize_features(spark, data_dir))
    with DemandClassifierTrainer(df) as trainer:
        models = trainer.fit_all(CLASSIFIERS)
    test_df = df.filter(splits.is_test())
    output_columns = [
        *KEY_COLUMNS,
        "demand_level",
        "predicted_level",
        *scoring.PROBABILITY_COLUMNS,
    ]
    predictions = {
        name: scoring.predict_demand_level(model, test_df).select(output_columns)
        for name, model in models.items()
    }
    return stack(predictions, "model")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gain-based feature importance for the deep regressor and the balanced classifier."""
    df = splits.assign_splits(_materialize_features(spark, data_dir))
    with LoadBooster(df) as regressor_trainer, DemandClassifierTrainer(
        df
    ) as classifier_trainer:
        regressor, classifier = run_concurrently(
            spark,
            lambda: regressor_trainer.fit(REGRESSORS["boosted_deep"]),
            lambda: classifier_trainer.fit(CLASSIFIERS["boosted_balanced"]),
        )
    return scoring.feature_importance(
        spark, {"boosted_deep": regressor, "boosted_balanced": classifier}
    )


def regressor_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hyperparameter search trials for the boosted regressors."""
    return regression.search_regressors(Workspace(spark, data_dir))


def classifier_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hyperparameter search trials for the boosted classifiers."""
    return classification.search_classifiers(Workspace(spark, data_dir))


def train_baseline_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for five baseline forecasters with default hyperparameters."""
    return regression.train_baseline_regressors(Workspace(spark, data_dir))


def tune_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the two tuned regressors and the five baselines."""
    return regression.tune_regressors(Workspace(spark, data_dir))


def train_demand_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the default and tuned classifiers and the majority-class baseline."""
    return classification.train_demand_classifiers(Workspace(spark, data_dir))


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the load for each station's next unmetered hour using a saved model."""
    return regression.next_hour_forecast(Workspace(spark, data_dir))


def compare_model_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much residential stations and rolling-window leakage inflate test scores."""
    return regression.compare_model_iterations(Workspace(spark, data_dir))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(Fleet(spark, data_dir).features)


def _select_split_columns(fleet: Fleet) -> DataFrame:
    df = splits.assign_splits(fleet.feature_rows, fleet.settings)
    return df.select(*KEY_COLUMNS, "split_name", "target", "demand_level")
