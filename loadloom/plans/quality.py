"""Cleaning the hourly table, and auditing it before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.fleet import Fleet
from loadloom.jobs import prepare
from loadloom.jobs.workspace import Workspace
from loadloom.operators import audits, cleaning, profiling, readings
from loadloom.schemas import ATTRIBUTES, KEY_COLUMNS
from loadloom.settings import Settings


def clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the hourly table: keep usable stations, repair loads, add flags and calendar columns."""
    return prepare.clean_hourly(Workspace(spark, data_dir))


def station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station against the completeness threshold, from its first meter line to its last."""
    return cleaning.compute_station_quality(Fleet(spark, data_dir).build_summary)


def metered_period_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``station_quality``, but from first load to last, so a late opening is not an outage."""
    fleet = Fleet(spark, data_dir, Settings(trim_blank_ends=True))
    return cleaning.compute_station_quality(fleet.build_summary)


def repair_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short gaps and set negative hourly loads to 0 for usable commercial stations."""
    return Fleet(spark, data_dir).repaired.select(
        *KEY_COLUMNS,
        "load_kwh_clean",
        "load_kwh_hourly",
        "load_kwh_hourly_scaled",
        "observed_quarters",
        "partial_hour",
        "imputed_ffill",
        "load_flag_negative_corrected",
        "is_dr_event",
    )


def outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and quartiles used for each station's outlier bounds."""
    return cleaning.outlier_stats(Fleet(spark, data_dir).repaired)


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest loads flagged as outliers."""
    return audits.top_outliers(Fleet(spark, data_dir).cleaned)


def hourly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for each column of the hourly table."""
    fleet = Fleet(spark, data_dir)
    return profiling.column_profile(fleet.hourly.drop(*ATTRIBUTES), fleet.stations)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per hourly table column, for routine runs."""
    return profiling.approx_column_cardinality(Fleet(spark, data_dir).hourly)


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of hourly loads before cleaning."""
    return audits.raw_load_audit(Fleet(spark, data_dir).hourly)


def audit_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit before cleaning: histograms of the raw loads and of the missing ratios."""
    return prepare.audit_raw_data(Workspace(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings, missing ratios and events across stations to set the quality threshold."""
    return audits.station_completeness(Fleet(spark, data_dir).build_summary)


def correct_above_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly loads with each quarter hour clipped to the station's contracted power."""
    fleet = Fleet(spark, data_dir)
    quarter_loads_df = readings.aggregate_quarter_loads(fleet.lines, fleet.files)
    return cleaning.clip_to_contract_power(quarter_loads_df, fleet.stations)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by number of observed quarters and by station category."""
    fleet = Fleet(spark, data_dir)
    return audits.value_frequencies(fleet.screened, fleet.stations)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and rows affected by each cleaning step."""
    screened_df = Fleet(spark, data_dir).screened
    return audits.cleaning_report(
        cleaning.flag_outliers(screened_df, learn_from="kept")
    )


def check_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sanity checks on the cleaned table and return the results."""
    return audits.check_cleaned(Fleet(spark, data_dir).cleaned)


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each quality flag in the cleaned table."""
    return audits.quality_overview(Fleet(spark, data_dir).cleaned)
