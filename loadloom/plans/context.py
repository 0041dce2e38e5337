"""Weather and location queries that provide context for station load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.fleet import Fleet
from loadloom.jobs import ingest, prepare
from loadloom.jobs.workspace import Workspace
from loadloom.operators import geocoding, weather
from loadloom.schemas import KEY_COLUMNS
from loadloom.sources.storage import materialize


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that joins each cleaned hourly row to its city's weather."""
    return prepare.join_weather(Workspace(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw weather API responses into one row per city and local hour."""
    return Fleet(spark, data_dir).weather


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, null counts and summary statistics per city and weather measure."""
    return weather.summarise_weather(Fleet(spark, data_dir).weather)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather means per city, including days with no data."""
    return weather.aggregate_daily_weather(Fleet(spark, data_dir).weather)


def weather_monthly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation per city and month."""
    return weather.aggregate_monthly_rain(Fleet(spark, data_dir).weather)


def city_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean temperature difference (first weather city minus second)."""
    return weather.compute_city_temperature_gap(Fleet(spark, data_dir).weather)


def weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather for both weather cities in wide format, one row per hour."""
    return weather.pivot_weather_by_city(Fleet(spark, data_dir).weather)


def check_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the weather join preserves row counts, and count rows with missing weather."""
    fleet = Fleet(spark, data_dir)
    hourly_df = materialize(fleet.cleaned.select("city", "timestamp_hour"))
    return weather.check_weather_join(
        hourly_df, weather.join_weather(hourly_df, fleet.weather)
    )


def check_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each city's hourly temperatures match those of its assigned weather city."""
    fleet = Fleet(spark, data_dir)
    joined_df = materialize(
        fleet.cleaned_with_weather.select(*KEY_COLUMNS, "city", "temperature_c")
    )
    return weather.check_city_temperatures(joined_df, fleet.weather)


def geocode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that geocodes each station by address, falling back to its city."""
    return ingest.geocode_stations(Workspace(spark, data_dir))


def geocode_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by geocoding status: address match, city fallback or unresolved."""
    return geocoding.count_by_status(Fleet(spark, data_dir).coordinates)


def stations_outside_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations outside the service area's bounding box, which suggests a geocoding error."""
    return geocoding.find_stations_outside_bbox(Fleet(spark, data_dir).coordinates)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station map points, with each station's island and mean load."""
    fleet = Fleet(spark, data_dir)
    return geocoding.station_map(fleet.cleaned, fleet.coordinates)
