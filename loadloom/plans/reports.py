"""Descriptive reports on usage, stations and demand response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.fleet import Fleet
from loadloom.jobs import usage_report as usage_job
from loadloom.jobs.workspace import Workspace
from loadloom.operators import demand_response, station_usage, usage
from loadloom.schemas import CALENDAR_SCHEMA, KEY_COLUMNS
from loadloom.sources.storage import materialize


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all usage reports and return one row of summary metrics."""
    return usage_job.usage_report(Workspace(spark, data_dir))


def baseline_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal-usage hours that the other reports are based on."""
    baseline_df = Fleet(spark, data_dir).baseline
    return baseline_df.select(
        *KEY_COLUMNS, usage.LOAD_COLUMN, "business_type", "city", *CALENDAR_SCHEMA
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's daily load curve, with its peak and trough."""
    return usage.hourly_profile(Fleet(spark, data_dir).baseline)


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean load per day of week and per season."""
    return usage.calendar_profile(Fleet(spark, data_dir).baseline)


def day_type_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load on weekends and holidays with other days."""
    return usage.day_type_contrast(Fleet(spark, data_dir).baseline)


def segmented_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load curve per day type, per season and per year."""
    return usage.segmented_profiles(Fleet(spark, data_dir).baseline)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean load per month."""
    return usage.monthly_trend(Fleet(spark, data_dir).baseline)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean load per year and its year-over-year growth."""
    return usage.year_over_year(Fleet(spark, data_dir).baseline)


def week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean load per day of week and hour, overall and per business type."""
    return usage.week_heatmap(Fleet(spark, data_dir).baseline)


def load_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of idle hours and exact load percentiles."""
    return usage.load_distribution(Fleet(spark, data_dir).baseline)


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate load percentiles, overall and per business type."""
    return usage.approx_load_percentiles(Fleet(spark, data_dir).baseline)


def load_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of all loads, small loads and non-zero loads."""
    return usage.load_histograms(Fleet(spark, data_dir).baseline)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among load, calendar columns and station capacities."""
    return usage.correlation_matrix(Fleet(spark, data_dir).baseline)


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's baseline load statistics and attributes."""
    return station_usage.station_stats(Fleet(spark, data_dir).baseline)


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten stations by mean load."""
    return station_usage.station_ranking(materialize(station_stats(spark, data_dir)))


def station_group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of station mean loads, overall, per business type and per city."""
    return station_usage.station_group_spread(station_stats(spark, data_dir))


def capacity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between station capacity and load."""
    return station_usage.capacity_correlation(station_stats(spark, data_dir))


def dr_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise demand-response participation by business type."""
    return demand_response.dr_participation(Fleet(spark, data_dir).cleaned)


def dr_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the load in event hours and in normal hours."""
    return demand_response.dr_load_summary(Fleet(spark, data_dir).cleaned)


def dr_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event hours per hour of day and per month."""
    return demand_response.dr_timing(Fleet(spark, data_dir).cleaned)


def dr_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load curve of participating stations for event and non-event hours."""
    return demand_response.dr_impact(Fleet(spark, data_dir).cleaned)


def dr_station_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's actual, typical and credited energy in its event hours."""
    return demand_response.dr_station_response(Fleet(spark, data_dir).cleaned)
