"""Compare per-station ridge models with a single fleet-wide model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.models.moments import own_errors
from loadloom.models.ridge import INPUTS_AND_TARGET, fit_ridge
from loadloom.models.scoring import predict_load
from loadloom.operators.splits import is_training
from loadloom.settings import DEFAULT_SETTINGS, Settings

_COMPARISON_SCHEMA = (
    "customer_id long, train_rows long, test_rows long, has_own_model boolean, "
    "own_mae double, own_rmse double, fleet_mae double, fleet_rmse double"
)


def compare_with_fleet_model(
    features: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_train_rows: int = 168,
) -> DataFrame:
    """Return each station's test errors under its own model and under the fleet model.

    A station with fewer than ``min_train_rows`` training rows gets no model. Each station is fitted
    in a single task and has at most 8,784 rows per year. Features that come directly from the
    window functions are already partitioned by station and are not shuffled again.
    """
    fleet_model = fit_ridge(features, settings)
    scored_df = (
        predict_load(fleet_model, features)
        if fleet_model
        else features.selectExpr("*", "NULL AS predicted")
    )
    hourly_df = scored_df.selectExpr(
        "customer_id",
        f"{is_training(settings)} AS trains",
        f"{INPUTS_AND_TARGET} AS values",
        "target - predicted AS fleet_error",
    )
    by_station = hourly_df.groupBy("customer_id")
    return by_station.applyInArrow(
        lambda table: own_errors(table, min_train_rows), _COMPARISON_SCHEMA
    )
