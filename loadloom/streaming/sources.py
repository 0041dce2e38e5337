"""Streaming sources for the raw inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from loadloom.schemas import RAW_INPUT_SCHEMAS, to_ddl
from loadloom.sources.raw import RawInputs
from loadloom.sources.storage import create_temp_folder


def read_landing_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the input ``name`` from the Parquet files in a landing folder."""
    reader = spark.readStream.schema(to_ddl(RAW_INPUT_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(raw: RawInputs, name: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored input in about ``num_batches`` micro-batches to backfill a live table.

    The file source reads whole files, so the rows are first staged, unchanged, in enough files for
    every batch to use all cores.
    """
    spark = raw.spark
    df = raw.read(name)
    folder = create_temp_folder(raw.spark)
    target_file_count = num_batches * spark.sparkContext.defaultParallelism
    rows_per_file = max(math.ceil(df.count() / target_file_count), 1)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
    file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_landing_stream(spark, folder, name, math.ceil(file_count / num_batches))
