"""Version and deduplicate meter days, for fleets where a resent day supersedes the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.operators.readings import HAS_TIMESTAMP, LINE_KEY, preaggregate_line_hours
from loadloom.operators.shaping import aggregate

METER_DAYS_SCHEMA = {
    "customer_id": "bigint",
    "meter_no": "bigint",
    "load_date": "date",
    "file_id": "bigint",
    "line_no": "bigint",
    "received_at": "timestamp_ntz",
    "observed_quarters": "int",
    "load_kwh": "double",
}


def build_meter_day_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the meter day, arrival time and energy of each line with a timestamped reading."""
    daily_exprs = {
        "load_date": "date(min(timestamp_hour))",
        "observed_quarters": "int(sum(observed_quarters))",
        "load_kwh": "sum(load_kwh_hourly)",
    }
    daily_df = aggregate(
        preaggregate_line_hours(lines, files).filter(HAS_TIMESTAMP).groupBy(*LINE_KEY),
        daily_exprs,
    )
    file_metadata = files.select("file_id", "meter_no", "received_at")
    return daily_df.join(file_metadata, "file_id").select(*METER_DAYS_SCHEMA)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the last received version of each meter day, breaking ties by highest file and line.

    Spark keeps only the latest version within each task before the shuffle, so resends cause no
    skew.
    """
    version_rank = """row_number() OVER (PARTITION BY customer_id, meter_no, load_date
                                ORDER BY received_at DESC, file_id DESC, line_no DESC)"""
    return (
        versions.selectExpr("*", f"{version_rank} AS age").filter("age = 1").drop("age")
    )
