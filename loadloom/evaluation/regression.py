"""Regression metrics and error analysis for load forecasts.

A scored table has ``customer_id``, ``timestamp_hour``, ``target`` and ``predicted``. Reports use
all input rows, so filter to the test set first unless the report compares splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from loadloom.evaluation.scoreboards import overfit_verdict
from loadloom.functions.binning import bin_index
from loadloom.functions.clock import is_weekend
from loadloom.operators.ordering import RangePartitionedRows, get_top_n
from loadloom.operators.shaping import (
    ColumnExprs,
    aggregate,
    aggregate_cases,
    aggregate_by_hour_and_weekday,
    with_columns,
    fill_grid,
    stack,
)
from loadloom.operators.splits import sample_rows
from loadloom.operators.statistics import (
    BOX_PLOT_STATS,
    EDGE_TOLERANCE,
    QUARTILES,
    Distribution,
    histogram,
    summary_columns,
    has_variance,
)
from loadloom.schemas import KEY_COLUMNS
from loadloom.settings import DEFAULT_SETTINGS
from loadloom.sources.storage import materialize

# Positive when the model underpredicts.
RESIDUAL = "(target - predicted)"
# Bin edges for ``error_by_magnitude``, in kWh.
MAGNITUDE_EDGES = (0, 1, 5, 15, 30, 50, math.inf)

_COUNT_AND_MAE_AGGS = {"hours": "count(*)", "mae": f"avg(abs({RESIDUAL}))"}


def error_metrics(
    prediction_col: str = "predicted", among: str = "true"
) -> dict[str, str]:
    """Build SQL aggregates for MAE, RMSE, MAPE (positive targets) and R2; null if undefined."""
    target = f"if({among}, target, NULL)"
    error = f"({target} - {prediction_col})"
    mse = f"avg({error} * {error})"
    return {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mse})",
        "mape_pct": f"100 * avg(if(target > 0, abs({error}) / target, NULL))",
        "r2": f"if({has_variance(target)}, 1 - try_divide({mse}, var_pop({target})), NULL)",
    }


def forecast_scores(test_df: DataFrame, models: ColumnExprs) -> DataFrame:
    """Return one row of metrics per model. ``models`` maps model names to prediction columns."""
    model_aggs = {
        name: {"test_rows": "count(*)", **error_metrics(models[name])}
        for name in models
    }
    return aggregate_cases(test_df, "model", model_aggs)


def regression_overfit(scored: DataFrame, models: ColumnExprs) -> DataFrame:
    """Compare each model's train and test metrics, and assess overfitting from the R2 gap."""
    model_aggs = {
        model: {
            f"{split}_{metric}": error_metrics(column, f"split_name = '{split}'")[
                metric
            ]
            for metric in ("mae", "rmse", "r2")
            for split in ("train", "test")
        }
        for model, column in models.items()
    }
    r2_gap = "train_r2 - test_r2"
    metrics_df = aggregate_cases(scored, "model", model_aggs)
    return with_columns(
        metrics_df, {"r2_gap": r2_gap, "verdict": overfit_verdict(r2_gap)}
    )


def residual_distribution(scored: DataFrame) -> Distribution:
    """Build the residual distribution for reuse across reports."""
    return Distribution(scored, RESIDUAL)


def residual_summary(distribution: Distribution) -> DataFrame:
    """Return summary statistics and skewness of the residuals."""
    stats_df = distribution.describe()
    return stats_df.selectExpr("n AS hours", *summary_columns("residual"), "skewness")


def residual_box(distribution: Distribution) -> DataFrame:
    """Return the box plot quartiles and whiskers of the residuals."""
    return distribution.describe().select(*QUARTILES, *BOX_PLOT_STATS)


def residual_histogram(distribution: Distribution, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram of the residuals."""
    return distribution.histogram(bins)


def residual_bins(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Bin a materialized table's residuals per ``model``, with mean target and prediction."""
    aggs = {
        "mean_target": "avg(target)",
        "mean_predicted": "avg(predicted)",
        "squares": "sum(value * value)",
    }
    residuals_df = with_columns(scored, {"value": RESIDUAL, "weight": "1"})
    row_count = "sum(hours) OVER (PARTITION BY model)"
    return histogram(residuals_df, ["model"], str(bins), measures=aggs).selectExpr(
        "* EXCEPT (density, squares)",
        f"{row_count} AS test_rows",
        f"sqrt(sum(squares) OVER (PARTITION BY model) / {row_count}) AS rmse",
    )


def station_histograms(stats_df: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute histograms of per-station mean load (from ``station_stats``) and MAE."""
    errors_df = aggregate(scored.groupBy("customer_id"), _COUNT_AND_MAE_AGGS)
    metric_dfs = {
        "mean_kwh": stats_df.selectExpr("mean_kwh AS value", "60 AS bins"),
        "mae": errors_df.selectExpr("mae AS value", "40 AS bins"),
    }
    values_df = materialize(
        stack(metric_dfs, "histogram").selectExpr("*", "1 AS weight")
    )
    binned_df = histogram(values_df, ["histogram"], "bins", slack=EDGE_TOLERANCE)
    return binned_df.drop("density").withColumnRenamed("hours", "stations")


def error_by_time(scored: DataFrame) -> DataFrame:
    """Compute MAE and bias by hour of day and by day of week."""
    aggs = {**_COUNT_AND_MAE_AGGS, "mean_residual": f"avg({RESIDUAL})"}
    return aggregate_by_hour_and_weekday(scored, aggs)


def error_by_magnitude(scored: DataFrame) -> DataFrame:
    """Compute MAE per bin of actual load, excluding zero-load hours."""
    bins = pairwise(MAGNITUDE_EDGES)
    labels = [f"{low}+" if high == math.inf else f"{low}-{high}" for low, high in bins]
    by_bin = with_columns(
        scored, {"bin_no": bin_index("target", MAGNITUDE_EDGES)}
    ).groupBy("bin_no")
    schema = {"bin_no": "int", "load_bin": "string"}
    return fill_grid(
        aggregate(by_bin, _COUNT_AND_MAE_AGGS),
        list(enumerate(labels)),
        schema,
        ["hours"],
    )


def error_by_station(scored: DataFrame, top: int = 15) -> DataFrame:
    """Rank stations by descending MAE and include the median MAE across stations."""
    errors_df = aggregate(scored.groupBy("customer_id"), _COUNT_AND_MAE_AGGS)
    sorted_errors = RangePartitionedRows(
        errors_df, [F.round("mae", 9).desc(), "customer_id"]
    )
    median_mae = (
        Distribution(sorted_errors.rows, "mae").quantiles({"median": 0.5}).scalar()
    )
    return sorted_errors.ranked("hardness_rank").withColumns(
        {f"is_top{top}": col("hardness_rank") <= top, "median_station_mae": median_mae}
    )


def worst_predictions(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` station-hours with the largest absolute errors."""
    residuals_df = scored.selectExpr(
        *KEY_COLUMNS,
        "target",
        "predicted",
        f"{RESIDUAL} AS residual",
        "hour(timestamp_hour) AS hour",
        f"{is_weekend('timestamp_hour')} AS is_weekend",
    )
    return get_top_n(
        residuals_df, [F.abs("residual").desc(), *KEY_COLUMNS], n, "error_rank"
    )


def prediction_sample(
    scored: DataFrame, n: int = 50_000, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Return a reproducible sample of actual and predicted loads for plotting."""
    return sample_rows(scored.select(*KEY_COLUMNS, "target", "predicted"), n, seed)


def representative_traces(
    scored: DataFrame,
    hours: int = 14 * 24,
    shown: Sequence[str] = ("target", "predicted"),
) -> DataFrame:
    """Return the latest ``hours`` rows for the station at each quartile of mean load."""
    means_df = aggregate(
        scored.groupBy("customer_id"), {"station_mean_kwh": "avg(target)"}
    )
    quartile_stations_df = (
        RangePartitionedRows(means_df, ["station_mean_kwh", "customer_id"])
        .at({"low": "total div 4", "median": "total div 2", "high": "3 * total div 4"})
        .selectExpr("position AS usage_band", *means_df.columns)
    )
    recency_rank = (
        "row_number() OVER (PARTITION BY usage_band ORDER BY timestamp_hour DESC)"
    )
    return (
        scored.join(broadcast(quartile_stations_df), "customer_id")
        .selectExpr("*", f"{recency_rank} AS age")
        .filter(f"age <= {hours}")
        .select("usage_band", *KEY_COLUMNS, *shown, "station_mean_kwh")
    )
