"""Read a folder of meter CSV files into the two input tables of the hourly build.

Each file is named ``<station id>.csv`` and has an ID line, its own header, then one line per day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loadloom.functions.clock import to_local_time
from loadloom.settings import DEFAULT_SETTINGS
from loadloom.sources.storage import materialize

_HEADER_LINE = 2


class MeterFiles(NamedTuple):
    """Data lines in the ``load_days`` schema and file metadata in the ``load_files`` schema.

    Each file also has a ``customer_id``, and a ``delivery_id`` if its folder name is numeric.
    """

    lines: DataFrame
    files: DataFrame


def read_meter_folder(
    spark: SparkSession, folder: str, time_zone: str = DEFAULT_SETTINGS.time_zone
) -> MeterFiles:
    """Recursively read all .csv files in a folder in a single scan.

    The station ID comes from the file name because line 1 is sometimes wrong. Large files are
    split across tasks like any other text input.
    """
    path_col = "_metadata.file_path"
    raw_lines_df = materialize(
        _read_text(spark, folder).selectExpr(
            f"xxhash64({path_col}) AS file_id",
            f"{_extract_number_expr(path_col, '/(-?[0-9]+)/[^/]+$')} AS delivery_id",
            f"{_extract_number_expr(path_col, '/(-?[0-9]+)[.]csv$')} AS customer_id",
            "unix_seconds(_metadata.file_modification_time) AS modified",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS scan_order",
            "value AS line_text",
        )
    )
    return MeterFiles(
        _extract_data_lines(raw_lines_df), materialize(_files(raw_lines_df, time_zone))
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files as lines, capping listing parallelism to avoid one task per subfolder."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key, min(int(original_value), 2 * spark.sparkContext.defaultParallelism)
    )
    try:
        reader = spark.read.schema("value string")
        return reader.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    finally:
        spark.conf.set(conf_key, original_value)


def _extract_number_expr(path_col: str, pattern: str) -> str:
    return f"try_cast(nullif(regexp_extract({path_col}, '{pattern}', 1), '') AS bigint)"


def _extract_data_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Return the lines after the header, numbering them without a sort.

    ``scan_order`` is consecutive within a block, so adding a per-block offset gives the line number.
    """
    blocks_df = raw_lines_df.groupBy("file_id", "block").agg(
        F.min("scan_order").alias("first"), count("*").alias("lines")
    )
    lines_before = "sum(lines) OVER (PARTITION BY file_id ORDER BY block) - lines"
    offsets_df = blocks_df.selectExpr(
        "file_id", "block", f"{lines_before} + 1 - first AS shift"
    )
    return (
        raw_lines_df.join(offsets_df.hint("shuffle_hash"), ["file_id", "block"])
        .selectExpr(
            "customer_id", "file_id", "scan_order + shift AS line_no", "line_text"
        )
        .filter(f"line_no > {_HEADER_LINE}")
    )


def _files(raw_lines_df: DataFrame, time_zone: str) -> DataFrame:
    """Build one row per file from its first two lines. The rest are dropped before the shuffle."""
    line_no = "row_number() OVER (PARTITION BY file_id ORDER BY block, scan_order)"
    headers_df = raw_lines_df.selectExpr("*", f"{line_no} AS line_no").filter(
        f"line_no <= {_HEADER_LINE}"
    )
    return headers_df.groupBy("file_id", "delivery_id", "customer_id").agg(
        expr("1L AS meter_no"),
        expr(f"{to_local_time('max(modified)', time_zone)} AS received_at"),
        expr("max(line_text) FILTER (WHERE line_no = 1) AS first_line"),
        expr(f"max(line_text) FILTER (WHERE line_no = {_HEADER_LINE}) AS header_text"),
    )
