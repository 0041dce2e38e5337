"""Naive baseline predictions that any trained model should outperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from loadloom.functions.binning import demand_level, argmax
from loadloom.functions.literals import literal
from loadloom.models.scoring import PROBABILITY_COLUMNS, add_predicted_level
from loadloom.operators.hourly import to_epoch_hours, from_epoch_hours
from loadloom.operators.shaping import aggregate, with_columns
from loadloom.operators.splits import is_training, period_name_expr
from loadloom.schemas import KEY_COLUMNS
from loadloom.settings import DEFAULT_SETTINGS, Settings

NAIVE_FORECASTS = ("persistence", "station_hour_mean")


def add_naive_predictions(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add naive forecasts and demand levels to stored feature rows.

    ``persistence`` is the load 24 rows earlier. ``station_hour_mean`` and the class probabilities
    are the mean target and level frequencies of the training rows for the same station and hour of
    day, falling back to all training rows. ``majority_level`` is the most frequent training level.
    The result is empty if there are no training rows.
    """
    mean_exprs = {"station_hour_mean": "avg(target)"}
    mean_exprs |= {
        name: f"avg(int(demand_level = {level}))"
        for level, name in enumerate(PROBABILITY_COLUMNS)
    }
    # Derive the period before the join so unused timestamps can be pruned from the shuffle.
    derived_exprs = {
        "demand_level": demand_level("target"),
        "hour": "hour(timestamp_hour)",
        "period": period_name_expr(settings),
    }
    df = with_columns(
        features.selectExpr(*KEY_COLUMNS, "target", "load_lag_24h AS persistence"),
        derived_exprs,
    )
    train_df = df.filter(is_training(settings))
    global_means = aggregate(train_df, mean_exprs).first()
    if global_means.station_hour_mean is None:
        df = df.filter("false")
    station_hour_means = aggregate(train_df.groupBy("customer_id", "hour"), mean_exprs)
    # Use a shuffle hash join so the hourly rows are not sorted and cannot spill.
    joined_df = to_epoch_hours(df).join(
        station_hour_means.hint("shuffle_hash"), ["customer_id", "hour"], "left"
    )
    df = from_epoch_hours(joined_df).drop("hour")
    fallback = {name: literal(global_means[name] or 0.0) for name in mean_exprs}
    output_exprs = {
        "split_name": "period",
        "used_fallback": "station_hour_mean IS NULL",
        "majority_level": argmax([fallback[name] for name in PROBABILITY_COLUMNS]),
        **{name: f"coalesce({name}, {value})" for name, value in fallback.items()},
    }
    return add_predicted_level(with_columns(df, output_exprs).drop("period"))


def get_majority_level(
    labelled_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Return the most frequent ``demand_level`` in the training rows, or the lowest on ties."""
    train_df = labelled_df.filter(is_training(settings))
    return train_df.selectExpr("mode() WITHIN GROUP (ORDER BY demand_level)").scalar()


def select_forecast(
    predictions: DataFrame, forecast: str = "station_hour_mean"
) -> DataFrame:
    """Copy the given naive forecast to ``predicted``, the column that evaluations expect."""
    return with_columns(predictions, {"predicted": forecast})
