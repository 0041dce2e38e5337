"""Skew-resistant group aggregates and cumulative sums.

Each key is salted into as many buckets as there are shuffle partitions. Only one partial aggregate
per key and bucket is shuffled by key, and nothing is replicated to empty buckets.
The input is scanned twice, so it should be materialized. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from loadloom.operators.lanes import add_salt, get_shuffle_partitions


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row. Each pairs ``min``, ``max`` or ``sum`` with its input."""
    salted = add_salt(df, spread_by)
    group_window = Window.partitionBy(*keys)
    partial_aggs = salted.groupBy(*keys, "_lane").agg(
        *(F.expr(f"{func}({expr})").alias(name) for name, (func, expr) in aggs.items())
    )
    group_aggs = partial_aggs.withColumns(
        {
            name: F.expr(f"{func}({name})").over(group_window)
            for name, (func, _) in aggs.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_lane"]).drop("_lane")


def with_exclusive_cumsum(
    df: DataFrame, key: str, hash_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Add a ``before`` column: the sum of ``value_col`` over preceding rows with the same key.

    Rows are ordered by ``hash_col``, a 64-bit hash, then ``tiebreak_col``. Buckets are hash ranges.
    """
    bucket = floor(col(hash_col) / 2.0**64 * get_shuffle_partitions(df))
    bucketed = df.withColumn("_lane", bucket)
    bucket_offset = F.sum("_sum").over(Window.partitionBy(key).orderBy("_lane")) - col(
        "_sum"
    )
    offsets = bucketed.groupBy(key, "_lane").agg(F.sum(value_col).alias("_sum"))
    offsets = offsets.select(key, "_lane", bucket_offset.alias("_start"))
    bucket_window = Window.partitionBy(key, "_lane").orderBy(hash_col, tiebreak_col)
    running_sum = F.sum(value_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, [key, "_lane"])
        .withColumn("before", col("_start") + running_sum - col(value_col))
        .drop("_lane", "_start")
    )
