"""Ingest meter files, station sheets and settlement records into the unified hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.fleet import Fleet
from loadloom.jobs import ingest
from loadloom.jobs.workspace import Workspace
from loadloom.operators import hourly, readings
from loadloom.sources import workbooks
from loadloom.sources.meter_csv import read_meter_folder


def build_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly build: one row per registered station and hour, with events and attributes."""
    return ingest.build_hourly(Workspace(spark, data_dir))


def quarter_hour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse meter lines into one reading per cell, timestamped using the source file's header."""
    fleet = Fleet(spark, data_dir)
    return readings.parse_quarter_hour_readings(fleet.lines, fleet.files)


def meter_file_accounts(spark: SparkSession, meter_dir: str) -> DataFrame:
    """Summarise each meter CSV file. ``file_id`` is the numeric name of the file's folder."""
    return readings.summarise_files(*read_meter_folder(spark, meter_dir)).select(
        col("delivery_id").alias("file_id"),
        "customer_id",
        "day_lines",
        "readings",
        "timed_readings",
        "observed_readings",
        "total_kwh",
        "first_ts",
        "last_ts",
    )


def ingest_station_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded participant and location workbooks into typed applicant rows."""
    return ingest.ingest_station_workbooks(Workspace(spark, data_dir))


def ingest_dr_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all sheets of uploaded demand-response workbooks into typed settlement rows."""
    return ingest.ingest_dr_workbooks(Workspace(spark, data_dir))


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable workbooks that must be re-uploaded, with the reason for each."""
    uploads_df = Fleet(spark, data_dir).workbooks
    sheets_df = workbooks.extract_station_sheets(uploads_df).unionByName(
        workbooks.extract_settlement_sheets(uploads_df)
    )
    return workbooks.unreadable_workbooks(sheets_df)


def station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed attributes and location of every participating station."""
    return Fleet(spark, data_dir).stations


def dr_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credited performance and record count per station and event hour."""
    return Fleet(spark, data_dir).annotations


def station_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings, gaps, event hours and time span of each registered station."""
    return Fleet(spark, data_dir).build_summary


def skipped_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose meter lines are skipped because they are not registered."""
    fleet = Fleet(spark, data_dir)
    return hourly.find_unregistered_stations(fleet.lines, fleet.stations)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the meter lines partly or fully rejected during the build, with reasons."""
    fleet = Fleet(spark, data_dir)
    return readings.summarise_rejects(fleet.lines, fleet.files, fleet.stations)


def upsert_load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries month by month and return the latest version of each meter day."""
    return ingest.upsert_load_deliveries(Workspace(spark, data_dir))
