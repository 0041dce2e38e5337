"""Error analysis queries.

The ``analyse_`` queries use trained models. The individual reports evaluate the naive predictions
as a baseline for those models; ``loadloom.evaluation`` applies the reports to any scored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.evaluation import classification, regression
from loadloom.fleet import Fleet
from loadloom.jobs import classification as classification_jobs
from loadloom.jobs import regression as regression_jobs
from loadloom.jobs.workspace import Workspace
from loadloom.models import naive
from loadloom.operators.splits import is_test
from loadloom.operators.station_usage import station_stats


def analyse_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error reports for a saved regressor and return its hourly residuals."""
    return regression_jobs.analyse_regression_errors(Workspace(spark, data_dir))


def analyse_classifier_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error reports for a saved classifier and return its hourly predictions."""
    return classification_jobs.analyse_classifier_errors(Workspace(spark, data_dir))


def analyse_baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prediction samples for each trained baseline and return its binned residuals."""
    return regression_jobs.analyse_baseline_residuals(Workspace(spark, data_dir))


def naive_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive forecasts directly from the raw files, without persisting any stage."""
    forecasts = {name: name for name in naive.NAIVE_FORECASTS}
    return regression.forecast_scores(
        _build_test_predictions(spark, data_dir), forecasts
    )


def regression_overfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast's training and test metrics to detect overfitting."""
    forecasts = {name: name for name in naive.NAIVE_FORECASTS}
    return regression.regression_overfit(
        _build_naive_predictions(spark, data_dir), forecasts
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the residual reports and return the residuals' mean, spread and skewness."""
    return regression_jobs.report_residuals(
        Workspace(spark, data_dir), _build_test_predictions(spark, data_dir)
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 100-bin histogram of the residuals."""
    return regression.residual_histogram(
        regression.residual_distribution(_build_test_predictions(spark, data_dir))
    )


def error_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error and bias by hour of day and by day of week."""
    return regression.error_by_time(_build_test_predictions(spark, data_dir))


def error_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error by magnitude of the actual load."""
    return regression.error_by_magnitude(_build_test_predictions(spark, data_dir))


def error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by forecast error, highest first."""
    return regression.error_by_station(_build_test_predictions(spark, data_dir))


def station_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of per-station mean load and forecast error."""
    baseline_df, features_df = Fleet(spark, data_dir).baseline_and_feature_rows()
    predictions_df = naive.select_forecast(naive.add_naive_predictions(features_df))
    return regression.station_histograms(
        station_stats(baseline_df), predictions_df.filter(is_test())
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 hours with the largest forecast errors."""
    return regression.worst_predictions(_build_test_predictions(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample up to 50,000 pairs of actual and forecast load for a scatter plot."""
    return regression.prediction_sample(_build_test_predictions(spark, data_dir))


def representative_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of actual and forecast load for a low-, typical- and high-load station."""
    return regression.representative_traces(_build_test_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics for each demand level."""
    return classification.class_report(_build_test_predictions(spark, data_dir))


def classification_overfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test classification metrics to detect overfitting."""
    return classification.classification_overfit(
        _build_naive_predictions(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of actual and predicted demand levels."""
    return classification.confusion_matrix(_build_test_predictions(spark, data_dir))


def error_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many misclassifications fall in an adjacent demand level."""
    return classification.error_adjacency(_build_test_predictions(spark, data_dir))


def accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification accuracy by hour of day and by day of week."""
    return classification.accuracy_by_time(_build_test_predictions(spark, data_dir))


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write confidence reports and return mean confidence for correct and incorrect predictions."""
    workspace = Workspace(spark, data_dir)
    return classification_jobs.report_confidence(
        workspace, _build_test_predictions(spark, data_dir)
    )


def confidence_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin confidence histograms for correct and incorrect predictions."""
    return classification.confidence_histograms(
        _build_test_predictions(spark, data_dir)
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction confidence with observed accuracy."""
    return classification.calibration_curve(_build_test_predictions(spark, data_dir))


def regression_vs_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare direct classification with binning the load forecast into demand levels."""
    return classification.regression_vs_classifier(
        _build_test_predictions(spark, data_dir)
    )


def _build_naive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive.select_forecast(
        naive.add_naive_predictions(Fleet(spark, data_dir).feature_rows)
    )


def _build_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_naive_predictions(spark, data_dir).filter(is_test())
