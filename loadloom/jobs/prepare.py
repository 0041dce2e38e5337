"""Jobs that build the feature table from the stored hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.jobs.ingest import build_hourly
from loadloom.jobs.workspace import Workspace
from loadloom.operators import (
    audits,
    cleaning,
    features,
    history,
    profiling,
    splits,
    weather,
)
from loadloom.operators.hourly import repartition_by_station
from loadloom.schemas import ATTRIBUTES, BUILD_SUMMARY_SCHEMA
from loadloom.session import run_concurrently
from loadloom.sources.storage import materialize


def audit_raw_data(workspace: Workspace) -> DataFrame:
    """Write audit reports for the uncleaned hourly table and return its histograms."""
    settings, (hourly, summary) = workspace.settings, _load_or_build_hourly(workspace)
    stations = workspace.stage("stations")
    reports = {
        "raw_histograms": lambda: audits.raw_histograms(hourly, summary, settings),
        "hourly_column_profile": lambda: profiling.column_profile(hourly, stations),
        "raw_load_audit": lambda: audits.raw_load_audit(hourly),
        "quarter_shares": lambda: audits.quarter_shares(hourly),
        "station_completeness": lambda: audits.station_completeness(summary, settings),
        "station_counts": lambda: audits.station_counts(
            cleaning.compute_station_quality(summary, settings)
        ),
    }
    return workspace.deliver_all("raw_audit", reports)["raw_histograms"]


def clean_hourly(workspace: Workspace) -> DataFrame:
    """Write the cleaned table along with its cleaning and validation reports."""
    settings, (hourly, summary) = workspace.settings, _load_or_build_hourly(workspace)
    stations = workspace.stage("stations")
    holidays = workspace.fleet.raw.read("holidays")
    quality = cleaning.compute_station_quality(summary, settings)
    with_quality = cleaning.join_quality_flags(_by_station(hourly), quality)
    screened = cleaning.screen(
        cleaning.clean_loads(with_quality, settings), stations, settings
    )
    flagged = cleaning.flag_outliers(screened.filter("kept"), settings)
    cleaned = workspace.store(
        "cleaned", cleaning.build_cleaned_table(flagged, stations, holidays)
    )
    # Dropped rows are only counted, so Spark does not sort or repair them again.
    dropped = screened.filter("kept IS NOT TRUE").select(
        "customer_id", "admitted", "kept"
    )
    retained = cleaned.selectExpr("*", "true AS admitted", "true AS kept")
    audit_df = retained.unionByName(dropped, allowMissingColumns=True)
    reports = {
        "cleaning_report": lambda: audits.cleaning_report(audit_df),
        "short_histories": lambda: quality.filter("short_history"),
        "check_cleaned": lambda: audits.check_cleaned(cleaned),
    }
    workspace.deliver_all("cleaning", reports)
    return cleaned


def join_weather(workspace: Workspace) -> DataFrame:
    """Write hourly weather and its join to the cleaned table. Fail if rows or columns are lost."""
    settings = workspace.settings
    cleaned, hourly_weather = run_concurrently(
        workspace.spark,
        lambda: workspace.stage("cleaned"),
        lambda: workspace.store("weather", workspace.fleet.weather),
    )

    def validate_join(joined: DataFrame) -> None:
        reports = {
            "weather_summary": lambda: weather.summarise_weather(hourly_weather),
            "check_weather_join": lambda: weather.check_weather_join(
                cleaned, joined, settings
            ),
            "check_city_weather": lambda: weather.check_city_temperatures(
                joined, hourly_weather, settings
            ),
        }
        counts = workspace.deliver_all("weather", reports)["check_weather_join"]
        if mismatch := counts.filter("NOT rows_preserved").first():
            raise ValueError(
                f"Joining the weather changed the number of rows: {mismatch}"
            )

    joined = weather.join_weather(cleaned, hourly_weather, settings)
    return workspace.store("cleaned_with_weather", joined, validate_join)


def build_features(workspace: Workspace) -> DataFrame:
    """Write the feature table and report dropped rows, capped values, codes and period sizes."""
    settings = workspace.settings
    joined = workspace.stage("cleaned_with_weather")
    stations = features.modelled_stations(
        joined.filter(features.IS_MODELLED), settings=settings
    )
    stations = workspace.store("modelled_stations", stations)
    codes = materialize(features.category_codes(stations))
    encodings = workspace.store(
        "encodings", features.encode_station_attributes(stations, codes)
    )

    def apply_caps(hourly: DataFrame) -> DataFrame:
        return features.apply_stored_caps(_by_station(hourly), stations)

    modelled = apply_caps(joined).filter(features.IS_MODELLED)
    with_history = history.add_momentum_features(history.add_history_features(modelled))
    reports = {
        "feature_funnel": lambda: features.feature_funnel(joined, settings, apply_caps),
        "category_codes": lambda: codes,
    }
    feature_table, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(
            "features", features.build_feature_table(with_history, encodings, settings)
        ),
        lambda: workspace.deliver_all("features", reports),
    )
    workspace.deliver(
        "features", "period_sizes", splits.summarise_periods(feature_table, settings)
    )
    return feature_table


def _by_station(df: DataFrame) -> DataFrame:
    return repartition_by_station(df, df.count())


def _load_or_build_hourly(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the hourly table (without attributes) and build summary, building them if needed."""
    summary_key = ("build", "station_build_summary")
    if not (
        workspace.has("tables", "hourly") and workspace.has("reports", *summary_key)
    ):
        build_hourly(workspace)
    return workspace.stage("hourly").drop(*ATTRIBUTES), workspace.report(
        *summary_key, BUILD_SUMMARY_SCHEMA
    )
