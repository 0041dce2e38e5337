"""Tables updated incrementally from streams of meter lines and settlement records.

Meter data can arrive months late and must still be counted, so no watermark can safely expire
state. The stored table serves as the state instead: each micro-batch is reduced to
order-independent changes, which are merged into the table.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.binning import clip
from loadloom.operators import cleaning, history, readings
from loadloom.operators.hourly import aggregate_dr_records
from loadloom.operators.shaping import aggregate, with_columns
from loadloom.operators.statistics import sample_std_expr
from loadloom.schemas import (
    HISTORY_SCHEMA,
    KEY_COLUMNS,
    RAW_INPUT_SCHEMAS,
    STATION_KEY_SCHEMA,
    STATION_HOUR_KEY_SCHEMA,
    Schema,
)
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources import storage, tables
from loadloom.sources.merged_table import MergedTable
from loadloom.sources.raw import RawInputs


class LiveTable(ABC):
    """A streaming sink table, stored in one folder together with its checkpoint.

    On restart, Spark replays the last micro-batch with the same batch ID, and the table skips it
    if already committed, which gives exactly-once processing. Lines that arrive before their
    file's header are buffered and processed in the first batch after the header arrives.
    """

    schema: Schema
    # For tables at station-hour grain: the key columns to repartition by during a merge.
    spread_by: tuple[str, ...] = ()

    def __init__(
        self, folder: str, raw: RawInputs, settings: Settings = DEFAULT_SETTINGS
    ):
        """``raw`` provides the static inputs, which are reloaded for every batch."""
        self.raw = raw
        self.settings = settings
        self._checkpoint = posixpath.join(folder, "checkpoint")
        self._waiting = posixpath.join(folder, "waiting")
        self.table = MergedTable(
            raw.spark,
            posixpath.join(folder, "table"),
            self.schema,
            self._combine,
            self.spread_by,
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.merge_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self._checkpoint)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table."""
        if self.table.has_merged(str(batch_id)):
            return
        if (buffered_df := self._left_waiting(batch_id - 1)) is not None:
            batch_df = batch_df.unionByName(buffered_df, allowMissingColumns=True)
        all_headers_df = self.raw.read("load_files").select("file_id", "header_text")
        file_ids_df = batch_df.select("file_id").dropna().distinct().persist()
        # Headers compress so well that Spark would broadcast them all. These joins build on IDs only.
        headers_df = all_headers_df.join(file_ids_df, "file_id", "left_semi")
        unmatched_ids_df = file_ids_df.join(all_headers_df, "file_id", "left_anti")
        try:
            path = f"{self._waiting}/{batch_id}"
            if not unmatched_ids_df.isEmpty() or storage.exists(self.raw.spark, path):
                unmatched_lines_df = batch_df.join(
                    unmatched_ids_df, "file_id", "left_semi"
                )
                tables.write_table(
                    unmatched_lines_df.select(*RAW_INPUT_SCHEMAS["load_days"]), path
                )
            estimated_rows = (
                readings.estimate_max_hours(batch_df) if self.spread_by else 0
            )
            self.table.merge(
                str(batch_id), self._changes(batch_df, headers_df), estimated_rows
            )
        finally:
            file_ids_df.unpersist()

    def waiting_lines(self) -> DataFrame | None:
        """Return the buffered lines still missing a header as of the last batch, if any."""
        batch_ids = self.table.merged_batches()
        return self._left_waiting(int(batch_ids[-1])) if batch_ids else None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the view of the table for downstream consumers."""

    @abstractmethod
    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Compute the changes to merge from a micro-batch and its file headers."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce stored rows and changes to one row per key."""

    def _left_waiting(self, batch_id: int) -> DataFrame | None:
        spark = self.raw.spark
        path = f"{self._waiting}/{batch_id}"
        if not storage.exists(spark, path):
            return None
        return tables.read_table(spark, path, RAW_INPUT_SCHEMAS["load_days"])


class HourlyLoad(LiveTable):
    """Hourly load per station, including unregistered stations."""

    schema = {
        **STATION_HOUR_KEY_SCHEMA,
        "load_kwh_hourly": "double",
        "observed_quarters": "bigint",
    }
    spread_by = ("customer_id",)

    def result(self) -> DataFrame:
        """Return one row per station and hour with a reading."""
        return with_columns(self.table.read(), readings.QUARTER_COUNT_EXPRS)

    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        return _aggregate_hourly_readings(batch_df, headers_df)

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            name: f"sum({name})" for name in self.schema if name not in KEY_COLUMNS
        }
        return aggregate(df.groupBy(*KEY_COLUMNS), agg_exprs)


class EventLoad(HourlyLoad):
    """Demand-response settlements matched with metered load, regardless of arrival order.

    Both streams are aggregated into the same row, which avoids a stream-stream join.
    """

    schema = {
        **HourlyLoad.schema,
        "dr_record_count": "bigint",
        "dr_performance_kwh_hourly": "double",
    }

    @staticmethod
    def interleave(lines_df: DataFrame, dr_records_df: DataFrame) -> DataFrame:
        """Union the meter line and settlement streams into this table's input stream."""
        return lines_df.unionByName(dr_records_df, allowMissingColumns=True)

    def result(self) -> DataFrame:
        """Return one row per station and hour with a settlement."""
        settled_df = self.table.read().filter("dr_record_count IS NOT NULL")
        return settled_df.selectExpr(
            *KEY_COLUMNS,
            "dr_record_count",
            "dr_performance_kwh_hourly",
            "load_kwh_hourly",
            "int(coalesce(observed_quarters, 0)) AS observed_quarters",
        )

    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        loads_df = _aggregate_hourly_readings(
            batch_df.filter("line_text IS NOT NULL"), headers_df
        )
        events_df = aggregate_dr_records(batch_df.filter("line_text IS NULL"))
        return loads_df.unionByName(events_df, allowMissingColumns=True)


class StationQuality(LiveTable):
    """Data completeness and usability metrics per station."""

    schema = {
        **STATION_KEY_SCHEMA,
        "rows_total": "bigint",
        "missing_rows": "bigint",
        "start_timestamp": "timestamp_ntz",
        "end_timestamp": "timestamp_ntz",
    }

    def result(self) -> DataFrame:
        """Return one row per registered station, including its history from before registration."""
        participants_df = self.raw.read("participants")
        registered_df = self.table.read().join(
            participants_df, "customer_id", "left_semi"
        )
        return with_columns(registered_df, cleaning.quality_exprs(self.settings)).drop(
            "short_history"
        )

    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        by_station = readings.preaggregate_line_hours(batch_df, headers_df).groupBy(
            "customer_id"
        )
        return aggregate(by_station, readings.READING_TOTAL_EXPRS)

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            "rows_total": "sum(rows_total)",
            "missing_rows": "sum(missing_rows)",
            "start_timestamp": "min(start_timestamp)",
            "end_timestamp": "max(end_timestamp)",
        }
        return aggregate(df.groupBy("customer_id"), agg_exprs)


class RecentHistory(LiveTable):
    """Lag and rolling-window features for each station's next forecast.

    Only the latest 168 hours with a non-null load are retained. A load never reverts to null, so
    an evicted hour cannot re-enter the window and the result remains exact.
    """

    schema = {
        **STATION_KEY_SCHEMA,
        "last_hour": "timestamp_ntz",
        **HISTORY_SCHEMA,
        "hours": "array<struct<timestamp_hour: timestamp_ntz, load_kwh_hourly: double>>",
    }
    _HOUR = "struct(timestamp_hour, load_kwh_hourly)"

    def result(self) -> DataFrame:
        """Return one row per station with load data."""
        return self.table.read().drop("hours")

    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        metered_df = _aggregate_hourly_readings(batch_df, headers_df).dropna(
            subset="load_kwh_hourly"
        )
        latest_df = history.get_latest_hours(metered_df)
        return latest_df.selectExpr("customer_id", f"array({self._HOUR}) AS hours")

    def _combine(self, df: DataFrame) -> DataFrame:
        by_station_hour = df.selectExpr("customer_id", "inline(hours)").groupBy(
            *KEY_COLUMNS
        )
        hourly_df = aggregate(
            by_station_hour, {"load_kwh_hourly": "sum(load_kwh_hourly)"}
        )
        clipped_load = clip("load_kwh_hourly", low=0)
        agg_exprs = {
            "last_hour": "max(timestamp_hour)",
            "hours": f"collect_list({self._HOUR})",
        }
        for lag in history.LAGS:
            agg_exprs[f"load_lag_{lag}h"] = (
                f"max({clipped_load}) FILTER (WHERE age = {lag})"
            )
        for name, window_size in history.WINDOWS.items():
            window_load = f"if(age <= {window_size}, {clipped_load}, NULL)"
            agg_exprs[f"load_roll_mean_{name}"] = f"avg({window_load})"
            agg_exprs[f"load_roll_std_{name}"] = sample_std_expr(window_load)
        return aggregate(
            history.get_latest_hours(hourly_df).groupBy("customer_id"), agg_exprs
        )


class OutlierAlerts(LiveTable):
    """Alerts for each line and hour whose load is negative or a z-score outlier for its station."""

    schema = {
        **dict.fromkeys(readings.LINE_KEY, "bigint"),
        "timestamp_hour": "timestamp_ntz",
        "load_kwh": "double",
        "reason": "string",
    }

    def __init__(
        self,
        folder: str,
        raw: RawInputs,
        outlier_stats: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        """``outlier_stats`` is joined to every batch, so it should be materialized."""
        super().__init__(folder, raw, settings)
        self.outlier_stats = outlier_stats

    def result(self) -> DataFrame:
        """Return one row per line and hour that raised an alert."""
        return self.table.read()

    def _changes(self, batch_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        is_outlier = cleaning.is_zscore_outlier("load_kwh", self.settings)
        reason = f"CASE WHEN load_kwh < 0 THEN 'negative' WHEN {is_outlier} THEN 'zscore' END"
        return (
            readings.extract_line_loads(batch_df, headers_df)
            .join(self.outlier_stats, "customer_id", "left")
            .selectExpr(
                *readings.LINE_KEY, "timestamp_hour", "load_kwh", f"{reason} AS reason"
            )
            .filter("reason IS NOT NULL")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df


def _aggregate_hourly_readings(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    hourly_df = readings.aggregate_hourly_readings(lines_df, headers_df).filter(
        readings.HAS_TIMESTAMP
    )
    return hourly_df.select(*KEY_COLUMNS, "load_kwh_hourly", "observed_quarters")
