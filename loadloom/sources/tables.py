"""Helpers for Parquet stage tables, CSV reports and small literal tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.schemas import Schema, to_ddl

# Target station hours per task, sized so that an aggregation or sort fits in a few hundred MB.
TASK_HOURS = 750_000

# RFC 4180 quoting. Leading and trailing whitespace and embedded line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields always read as null. A custom nullValue keeps "" as an empty string.
_NULL_SENTINEL = "\uffff"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def repartition_by_size(rows: DataFrame, hours: int, *keys: str) -> DataFrame:
    """Repartition by key, deriving the partition count from the number of station ``hours``.

    Spark sizes tasks by compressed bytes, and hourly data compresses so well that tasks would run
    out of memory. Inputs small enough for one task per core are returned unchanged.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(hours / TASK_HOURS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return rows
    # Having fewer partitions than the other side of a downstream join would cause another shuffle.
    return rows.repartition(max(num_partitions, shuffle_partitions), *keys)


def write_table(rows: DataFrame, path: str, *, single_precision: bool = False) -> None:
    """Write Snappy Parquet, overwriting existing output. Optionally downcast doubles to floats."""
    if single_precision:
        double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
        rows = rows.withColumns(
            {name: col(name).cast("float") for name in double_columns}
        )
    rows.write.parquet(path, mode="overwrite", compression="snappy")


def read_csv(spark: SparkSession, path: str | list[str], schema: Schema) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(to_ddl(schema)).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers. Small results produce a single file."""
    rows.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def require_schema(rows: DataFrame, schema: Schema, name: str) -> None:
    """Raise ``ValueError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'absent')}"
        for column, dtype in schema.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(f"{name} does not match its schema: {'; '.join(mismatches)}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, such as the bins of a report."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema)).coalesce(1)
