"""Tests for evaluation metrics and error reports, using examples with known results."""

from __future__ import annotations

import pytest
from pytest import approx

from loadloom.evaluation import regression
from loadloom.schemas import STATION_HOUR_KEY_SCHEMA
from loadloom.sources.tables import literal_table
from tests.builders import make_hourly_range
from tests.compare import to_sorted_tuples


def make_forecasts_df(spark, targets: list, predicted: list):
    hours = make_hourly_range("2022-07-01", len(targets))
    rows = [(1, *row) for row in zip(hours, targets, predicted, strict=True)]
    return literal_table(
        spark,
        rows,
        STATION_HOUR_KEY_SCHEMA | {"target": "double", "predicted": "double"},
    )


def make_levels_df(spark, actual: list, predicted: list):
    schema = {"demand_level": "int", "predicted_level": "int"}
    return literal_table(spark, zip(actual, predicted, strict=True), schema)


@pytest.mark.parametrize(
    ("targets", "predicted", "expected"),
    [
        (
            [0, 2, 4, 10],
            [1, 1, 5, 7],
            (4, 1.5, approx(3**0.5), approx(35), approx(11 / 14)),
        ),
        ([0, 0], [1, 1], (2, 1, 1, None, None)),
        ([], [], (0, None, None, None, None)),
    ],
)
def test_forecast_scores(spark, targets, predicted, expected):
    scores = regression.forecast_scores(
        make_forecasts_df(spark, targets, predicted), {"m": "predicted"}
    )
    assert to_sorted_tuples(scores) == [("m", *expected)]


def test_residual_adjusted_skewness_and_box_plot_statistics(spark):
    residuals = regression.residual_distribution(
        make_forecasts_df(spark, [2, 3, 4, 11], [1, 1, 1, 1])
    )
    assert regression.residual_summary(residuals).first().skewness == approx(1.763633)
    assert to_sorted_tuples(regression.residual_box(residuals)) == [
        (1.75, 2.5, 4.75, 1, 3, 1)
    ]


def test_error_by_magnitude_excludes_zero_load_hours(spark):
    report = regression.error_by_magnitude(
        make_forecasts_df(spark, [0, 1, 1.5, 99], [5, 0, 0, 0])
    )
    assert [row[1:] for row in to_sorted_tuples(report)] == [
        ("0-1", 1, 1),
        ("1-5", 1, 1.5),
        ("5-15", 0, None),
        ("15-30", 0, None),
        ("30-50", 0, None),
        ("50+", 1, 99),
    ]


def test_prediction_sample_is_deterministic_and_uniform(spark):
    forecasts_df = make_forecasts_df(spark, list(range(1000)), [0] * 1000)
    sample = to_sorted_tuples(regression.prediction_sample(forecasts_df, 200))
    assert sample == to_sorted_tuples(
        regression.prediction_sample(forecasts_df.repartition(7), 200)
    )
    assert len(set(sample)) == 200
    assert 70 < sum(target < 500 for _, _, target, _ in sample) < 130
