"""Expanding-window backtest of monthly retraining, in two passes for any number of months."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from loadloom.evaluation.regression import RESIDUAL, error_metrics
from loadloom.models import moments
from loadloom.models.ridge import INPUTS_AND_TARGET
from loadloom.operators.shaping import unpivot_expr, aggregate_for_report
from loadloom.operators.splits import is_test
from loadloom.schemas import MODEL_INPUTS
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.tables import literal_table

_MONTH_INDEX = "(12 * year(timestamp_hour) + month(timestamp_hour) - 1)"
# Each model is stored as an array of coefficients followed by the intercept.
_MONTHLY_FIT_SCHEMA = {
    "month_no": "int",
    "earlier_rows": "bigint",
    "earlier_mean": "double",
    "refitted": "array<double>",
    "frozen_rows": "bigint",
    "frozen": "array<double>",
}


def monthly_backtest(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each month after the first, using models trained on all earlier months.

    The models are the two naive baselines and ridge regression. Months in the test period also
    include 'ridge_frozen', which is fitted once on the training period and never retrained.
    """
    monthly_fits = literal_table(
        features.sparkSession,
        _fit_monthly_models(features, settings),
        _MONTHLY_FIT_SCHEMA,
    )
    station_hour_mean = """avg(target) OVER (PARTITION BY customer_id, hour(timestamp_hour) ORDER BY month_no
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peers"""
    model_exprs = {
        "persistence": {"train_rows": "earlier_rows", "predicted": "load_lag_24h"},
        "station_hour_mean": {
            "train_rows": "earlier_rows",
            "predicted": "nvl(peers, earlier_mean)",
        },
        "ridge": {"train_rows": "earlier_rows", "predicted": "refitted"},
        "ridge_frozen": {"train_rows": "frozen_rows", "predicted": "frozen"},
    }
    # Broadcast the fits (one row per month). Predict first so the features can be pruned before
    # the window sort.
    forecasts = (
        features.selectExpr("*", f"{_MONTH_INDEX} AS month_no")
        .join(broadcast(monthly_fits), "month_no", "left")
        .withColumns(
            {
                name: expr(_linear_prediction_expr(name))
                for name in ("refitted", "frozen")
            }
        )
        .selectExpr(
            "*",
            station_hour_mean,
            "trunc(date(timestamp_hour), 'month') AS month_start",
        )
        .selectExpr("month_start", "target", unpivot_expr("model", model_exprs))
        .filter("train_rows > 0")
    )
    metrics = {
        "test_rows": "count(*)",
        **error_metrics(),
        "mean_residual": f"avg({RESIDUAL})",
    }
    return aggregate_for_report(
        forecasts, ["month_start", "model", "train_rows"], metrics
    ).drop("mape_pct")


def _fit_monthly_models(features: DataFrame, settings: Settings) -> list[tuple]:
    # The test period may start mid-month, so each month has separate train and test keys.
    key = f"2 * {_MONTH_INDEX} + int({is_test(settings)}) AS key"
    moment_rows = moments.by_key(
        features.selectExpr(key, f"{INPUTS_AND_TARGET} AS values")
    )
    cumulative_moments = accumulate(
        moments.Moments.from_row(row) for row in moment_rows
    )

    monthly_fits = []
    frozen_fit = (0, [0.0] * (len(MODEL_INPUTS) + 1))
    for history, current_row, next_row in zip(
        cumulative_moments, moment_rows, moment_rows[1:]
    ):
        coefficients, intercept = history.ridge()
        model = [*coefficients.tolist(), intercept]
        if next_row.key % 2 > current_row.key % 2:
            frozen_fit = history.rows, model
        if next_row.key // 2 > current_row.key // 2:
            monthly_fits.append(
                (
                    next_row.key // 2,
                    history.rows,
                    float(history.means[-1]),
                    model,
                    *frozen_fit,
                )
            )
    return monthly_fits


def _linear_prediction_expr(model_col: str) -> str:
    terms = (
        f"{model_col}[{index}] * double({name})"
        for index, name in enumerate([*MODEL_INPUTS, 1])
    )
    return f"greatest({' + '.join(terms)}, 0)"
