"""Salted joins that handle skewed keys regardless of Spark's own thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_salt(rows: DataFrame, spread_by: str, per_partition: int = 1) -> DataFrame:
    """Add the salt column ``_lane`` by hashing the comma-separated expressions in ``spread_by``."""
    num_buckets = per_partition * get_shuffle_partitions(rows)
    return rows.withColumn("_lane", expr(f"pmod(xxhash64({spread_by}), {num_buckets})"))


def lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, per_partition: int = 1
) -> DataFrame:
    """Left join ``rows`` to a lookup table using a salted key. ``table`` must be unique on ``key``.

    Each key's rows are spread across salt buckets, and its lookup row is replicated only to the
    non-empty ones. More buckets ``per_partition`` spread a key more evenly. The join keys in
    ``rows`` are scanned twice.
    """
    salted_rows = add_salt(rows, spread_by, per_partition)
    salted_table = salted_rows.select(key, "_lane").distinct().join(table, key)
    return salted_rows.join(salted_table, [key, "_lane"], "left").drop("_lane")
