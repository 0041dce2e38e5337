"""Build the unified hourly table and its per-station summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.functions.clock import (
    time_diff,
    event_timestamp,
    floor_hour,
    from_epoch,
    timestamp_literal,
)
from loadloom.functions.parsing import parse_number
from loadloom.operators.readings import (
    HAS_TIMESTAMP,
    QUARTER_COUNT_EXPRS,
    READING_TOTAL_EXPRS,
)
from loadloom.operators.shaping import aggregate, select_columns, with_columns
from loadloom.schemas import BUILD_SUMMARY_SCHEMA, HOURLY_SCHEMA, KEY_COLUMNS
from loadloom.sources.tables import repartition_by_size

# Per-station windows ordered by time: one for lags, one for whole-partition aggregates.
STATION_ORDERED_WINDOW = "OVER (PARTITION BY customer_id ORDER BY timestamp_hour)"
STATION_UNBOUNDED_WINDOW = """OVER (PARTITION BY customer_id ORDER BY timestamp_hour
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def to_epoch_hours(df: DataFrame) -> DataFrame:
    """Convert ``timestamp_hour`` to hours since the Unix epoch, so shuffle data compresses better.

    Consecutive hours differ in five bytes as timestamps, but usually in only one as epoch hours.
    """
    epoch_hour_expr = time_diff(
        timestamp_literal("1970-01-01"), "timestamp_hour", "hour"
    )
    return with_columns(df, {"timestamp_hour": epoch_hour_expr})


def from_epoch_hours(df: DataFrame) -> DataFrame:
    """Convert ``timestamp_hour`` back to a timestamp; the inverse of ``to_epoch_hours``."""
    return with_columns(df, {"timestamp_hour": from_epoch("timestamp_hour", "hour")})


def repartition_by_station(hourly: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition by station into bounded-size partitions, leaving small inputs unchanged.

    ``estimated_rows`` is an upper bound on the input row count.
    """
    encoded = to_epoch_hours(hourly)
    partitioned = repartition_by_size(encoded, estimated_rows, "customer_id")
    return hourly if partitioned is encoded else from_epoch_hours(partitioned)


def aggregate_dr_records(records: DataFrame) -> DataFrame:
    """Aggregate demand-response records by station and event hour.

    Records with no station or an unparseable timestamp are dropped. Performance defaults to 0 for
    events with none credited.
    """
    # The generator blocks predicate pushdown, which would re-parse the timestamp in every filter.
    hour_expr = f"explode(array({event_timestamp('event_date', 'event_time')}))"
    valid_records = records.selectExpr("*", f"{hour_expr} AS timestamp_hour").dropna(
        subset=KEY_COLUMNS
    )
    agg_exprs = {
        "dr_performance_kwh_hourly": f"coalesce(sum({parse_number('performance_kwh')}), 0)",
        "dr_record_count": "count(*)",
    }
    return aggregate(valid_records.groupBy(*KEY_COLUMNS), agg_exprs)


def flag_dr_events(hourly_totals: DataFrame, dr_events: DataFrame) -> DataFrame:
    """Flag DR event hours. On large inputs, joining by day reuses the hourly aggregation's shuffle."""
    join_keys = ["customer_id", "day_no"]
    dated_events = with_columns(
        dr_events, {"day_no": "bigint(unix_date(date(timestamp_hour)))"}
    )
    event_map_expr = "map_from_entries(collect_list(struct(timestamp_hour, dr_performance_kwh_hourly)))"
    return hourly_totals.join(
        aggregate(dated_events.groupBy(*join_keys), {"events": event_map_expr}),
        join_keys,
        "left",
    ).selectExpr(
        *hourly_totals.drop("day_no").columns,
        "events[timestamp_hour] IS NOT NULL AS is_dr_event",
        "events[timestamp_hour] AS dr_performance_kwh_hourly",
    )


def trim_blank_ends(hourly_totals: DataFrame) -> DataFrame:
    """Drop each station's leading and trailing hours with no load, e.g. before it opened.

    A station with no load at all has no active period. Its rows are kept with null time columns.
    """
    observed_hour = "if(observed_quarters > 0, timestamp_hour, NULL)"
    in_active_period = f"timestamp_hour BETWEEN min({observed_hour}) {STATION_UNBOUNDED_WINDOW} AND max({observed_hour}) {STATION_UNBOUNDED_WINDOW}"
    trimmed = hourly_totals.selectExpr("*", f"{in_active_period} AS inside").filter(
        "inside IS NOT FALSE"
    )
    time_exprs = {
        name: f"if(inside, {name}, NULL)"
        for name in ("timestamp_hour", "first_minute", "last_minute")
    }
    return select_columns(
        trimmed,
        hourly_totals.columns,
        time_exprs | {"is_dr_event": "inside IS TRUE AND is_dr_event"},
    )


def build_hourly_table(flagged_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per registered station and metered hour, with the station's attributes."""
    registered = flagged_totals.filter(HAS_TIMESTAMP).join(stations, "customer_id")
    return select_columns(registered, HOURLY_SCHEMA, QUARTER_COUNT_EXPRS)


def build_summary(flagged_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise total and missing readings, DR events and time range per registered station."""
    event_exprs = {
        "dr_event_quarter_rows": "sum(if(is_dr_event, readings, 0))",
        "dr_event_hour_count": "count_if(is_dr_event)",
    }
    totals = aggregate(
        flagged_totals.groupBy("customer_id"), READING_TOTAL_EXPRS | event_exprs
    )
    derived = {
        "non_null_rows": "rows_total - missing_rows",
        "missing_ratio": "missing_rows / rows_total",
    }
    return select_columns(
        totals.join(stations, "customer_id"), BUILD_SUMMARY_SCHEMA, derived
    )


def find_summary_mismatches(hourly: DataFrame, summary: DataFrame) -> DataFrame:
    """Return stations whose hourly time range, event count or load count contradicts the summary."""
    agg_exprs = {
        "first_hour": "min(timestamp_hour)",
        "last_hour": "max(timestamp_hour)",
        "events": "count_if(is_dr_event)",
        "observed": "sum(observed_quarters)",
    }
    actual = aggregate(hourly.groupBy("customer_id"), agg_exprs)
    return summary.join(actual, "customer_id", "full").filter(
        f"""NOT (first_hour <=> {floor_hour("start_timestamp")}
             AND last_hour <=> {floor_hour("end_timestamp")}
             AND coalesce(events, 0) <=> dr_event_hour_count
             AND coalesce(observed, 0) <= non_null_rows)"""
    )


def find_unregistered_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Return unregistered stations found in the meter data, with their file and line counts."""
    count_exprs = {"files": "count(DISTINCT file_id)", "day_lines": "count(*)"}
    return aggregate(lines.groupBy("customer_id"), count_exprs).join(
        stations, "customer_id", "left_anti"
    )
