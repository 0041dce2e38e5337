"""The live tables, backfilled by replaying the stored inputs in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.fleet import Fleet
from loadloom.operators.cleaning import outlier_stats
from loadloom.sources.raw import RawInputs
from loadloom.sources.storage import materialize, create_temp_folder
from loadloom.streaming import live_tables
from loadloom.streaming.sources import replay_as_stream


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's hourly load from streamed meter lines, including all late data."""
    raw = RawInputs(spark, data_dir)
    table = live_tables.HourlyLoad(create_temp_folder(spark), raw)
    return table.catch_up(replay_as_stream(raw, "load_days"))


def stream_station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each registered station's completeness from streamed meter lines."""
    raw = RawInputs(spark, data_dir)
    table = live_tables.StationQuality(create_temp_folder(spark), raw)
    return table.catch_up(replay_as_stream(raw, "load_days"))


def stream_dr_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join settled event hours to their metered load as both streams arrive."""
    raw = RawInputs(spark, data_dir)
    table = live_tables.EventLoad(create_temp_folder(spark), raw)
    meter_stream = replay_as_stream(raw, "load_days")
    dr_stream = replay_as_stream(raw, "dr_records")
    return table.catch_up(table.interleave(meter_stream, dr_stream))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for negative or extreme hourly loads in streamed meter lines."""
    fleet = Fleet(spark, data_dir)
    stats_df = materialize(outlier_stats(fleet.repaired))
    table = live_tables.OutlierAlerts(create_temp_folder(spark), fleet.raw, stats_df)
    return table.catch_up(replay_as_stream(fleet.raw, "load_days"))


def stream_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's latest lags and rolling statistics from streamed meter lines."""
    raw = RawInputs(spark, data_dir)
    table = live_tables.RecentHistory(create_temp_folder(spark), raw)
    return table.catch_up(replay_as_stream(raw, "load_days"))
