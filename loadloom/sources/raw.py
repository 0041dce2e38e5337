"""Readers for the raw input folder.

Each input is read from the Parquet table ``<name>.parquet``, falling back to the landed source
files listed in ``LANDING_FOLDERS``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.schemas import RAW_INPUT_SCHEMAS, to_ddl
from loadloom.settings import DEFAULT_SETTINGS
from loadloom.sources import storage, workbooks
from loadloom.sources.meter_csv import MeterFiles, read_meter_folder
from loadloom.sources.tables import read_table, require_schema, ensure_min_partitions

# Landing path of each input, used when it has no Parquet table.
LANDING_FOLDERS = {
    "load_days": "meters",
    "load_files": "meters",
    "participants": "participants",
    "station_locations": "locations",
    "dr_records": "performance",
    "weather_payloads": "weather",
    "gazetteer": "gazetteer.csv",
    "holidays": "holidays.csv",
}

_WORKBOOK_TABLES = ("participants", "station_locations", "dr_records")


class RawInputs:
    """Reads the inputs in one folder, always with their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_zone: str = DEFAULT_SETTINGS.time_zone,
    ):
        self.spark = spark
        self.folder = folder
        self.time_zone = time_zone

    def read(self, name: str, *, costly: bool = False) -> DataFrame:
        """Read an input from its Parquet table or landed files.

        Set ``costly`` to repartition a Parquet scan with few splits before expensive per-row work.
        """
        schema = RAW_INPUT_SCHEMAS[name]
        if self._is_landed(name):
            landed_df = self._read_landed(name)
            return landed_df.select(
                *[col(column).cast(dtype) for column, dtype in schema.items()]
            )
        df = read_table(self.spark, self._table_path(name), schema)
        return ensure_min_partitions(df) if costly else df

    def check(self, names: Iterable[str]) -> None:
        """Fail fast if an input is missing or its Parquet table does not match the schema."""
        for name in names:
            path = self._table_path(name)
            if storage.exists(self.spark, path):
                require_schema(
                    self.spark.read.parquet(path), RAW_INPUT_SCHEMAS[name], name
                )
            elif not self._is_landed(name):
                raise FileNotFoundError(
                    f"The input {name} is missing from {self.folder}"
                )

    def has(self, name: str) -> bool:
        """Return whether the input exists as a Parquet table or as landed files."""
        return storage.exists(self.spark, self._table_path(name)) or self._is_landed(
            name
        )

    def version(self) -> str:
        """Return a fingerprint of input file counts and sizes, which changes as new files land."""
        paths = {
            *map(self._table_path, RAW_INPUT_SCHEMAS),
            *map(self._landed_path, LANDING_FOLDERS),
        }
        return str(
            [storage.get_content_summary(self.spark, path) for path in sorted(paths)]
        )

    @cached_property
    def landed_sheets(self) -> dict[str, DataFrame]:
        """Materialized sheet rows for each input landed as a folder of workbooks."""
        sheets = {}
        for name in filter(self._is_landed, _WORKBOOK_TABLES):
            files_df = self._workbook_folder(name)
            sheet_rows_df = workbooks.extract_sheet_rows(
                files_df, every_sheet=name == "dr_records"
            )
            sheets[name] = storage.materialize(sheet_rows_df)
        return sheets

    def _table_path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def _landed_path(self, name: str) -> str:
        return posixpath.join(self.folder, LANDING_FOLDERS[name])

    def _is_landed(self, name: str) -> bool:
        if storage.exists(self.spark, self._table_path(name)):
            return False
        return any(
            map(self._folder_holds, _WORKBOOK_TABLES if name == "workbooks" else [name])
        )

    def _read_landed(self, name: str) -> DataFrame:
        if name == "load_days":
            return self._meters.lines
        if name == "load_files":
            return self._meters.files
        if name == "workbooks":
            workbook_dfs = map(
                self._workbook_folder, filter(self._folder_holds, _WORKBOOK_TABLES)
            )
            return reduce(DataFrame.unionByName, workbook_dfs)
        if name == "dr_records":
            return workbooks.parse_settlement_rows(self.landed_sheets[name])
        if name in ("participants", "station_locations"):
            return workbooks.parse_station_rows(self.landed_sheets[name])
        if name == "weather_payloads":
            return read_weather_folder(self.spark, self._landed_path(name))
        reader = self.spark.read.schema(to_ddl(RAW_INPUT_SCHEMAS[name]))
        return reader.csv(
            self._landed_path(name), header=True, escape='"', enforceSchema=False
        )

    @cached_property
    def _meters(self) -> MeterFiles:
        return read_meter_folder(
            self.spark, self._landed_path("load_days"), self.time_zone
        )

    def _workbook_folder(self, name: str) -> DataFrame:
        return workbooks.read_workbook_folder(
            self.spark, self._landed_path(name), LANDING_FOLDERS[name]
        )

    def _folder_holds(self, name: str) -> bool:
        return storage.exists(self.spark, self._landed_path(name))


def read_weather_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed weather responses from JSON files with one payload per line."""
    reader = spark.read.schema(to_ddl(RAW_INPUT_SCHEMAS["weather_payloads"]))
    return reader.json(folder, recursiveFileLookup=True, mode="FAILFAST")
