"""Output directory management for job stages, reports and models."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loadloom import schemas
from loadloom.fleet import Fleet
from loadloom.session import map_concurrently
from loadloom.settings import DEFAULT_SETTINGS, TRAINING_BUDGET_FIELDS, Settings
from loadloom.sources import storage, tables

# Schemas of the stage tables shared between jobs. Each key matches an attribute of ``Fleet``.
STAGES = {
    "stations": schemas.STATIONS_SCHEMA,
    "hourly": schemas.HOURLY_SCHEMA,
    "cleaned": schemas.CLEANED_SCHEMA,
    "weather": schemas.WEATHER_SCHEMA,
    "cleaned_with_weather": schemas.CLEANED_WITH_WEATHER_SCHEMA,
    "modelled_stations": schemas.MODELLED_STATIONS_SCHEMA,
    "encodings": schemas.STATION_KEY_SCHEMA | schemas.ENCODINGS_SCHEMA,
    "features": schemas.FEATURES_SCHEMA,
}

# Maps each report name to the function that computes it.
Reports = Mapping[str, Callable[[], DataFrame]]

_SUCCESS_MARKER = "_FINISHED"


class SavedModel(NamedTuple):
    """A model loaded from the workspace, with the station table used to build its features."""

    name: str
    pipeline: PipelineModel
    stations: DataFrame


class Workspace:
    """Manages job outputs under ``tables/``, ``reports/``, ``coordinates/`` and ``models/``.

    An output's success marker is cleared before an overwrite and written on completion, so partial
    output is never read. The marker records the inputs and settings; if they no longer match, the
    output is treated as missing. Without ``output_dir``, outputs go to a new temporary directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.fleet = Fleet(spark, data_dir, settings)
        self.folder = output_dir or storage.create_temp_folder(spark)
        self._is_kept = bool(output_dir)
        settings_dict = asdict(settings)
        self.origin = {
            "folder": data_dir.rstrip("/"),
            "inputs": self.fleet.raw.version(),
            "effort": str(
                {name: settings_dict.pop(name) for name in TRAINING_BUDGET_FIELDS}
            ),
            "settings": str(settings_dict),
        }

    def path(self, *parts: str) -> str:
        """Return a path within the workspace."""
        return posixpath.join(self.folder, *parts)

    def has(self, *parts: str) -> bool:
        """Return whether the output at this path is complete and up to date.

        A change in training budget invalidates only reports, where scores are compared.
        """
        ignored_keys = () if parts[0] == "reports" else ("effort",)
        return bool(self._current_name(self.path(*parts), ignored_keys))

    def stage(self, name: str) -> DataFrame:
        """Read a stage table, first building it from the raw inputs if it is missing or stale."""
        if not self.has("tables", name):
            return self.store(name, getattr(self.fleet, name))
        return tables.read_table(self.spark, self.path("tables", name), STAGES[name])

    def stage_or_plan(self, name: str) -> DataFrame:
        """Return a stage for one pass, storing it for later runs only if ``output_dir`` was set."""
        if self._is_kept or self.has("tables", name):
            return self.stage(name)
        return getattr(self.fleet, name)

    def store(
        self,
        name: str,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write a Parquet table, overwriting any existing output, and read it back.

        ``validate`` runs before the success marker is written and can raise to reject the table.
        """
        schema = STAGES.get(name, dict(df.dtypes))
        path = self.path("tables", name)
        tables.require_schema(df, schema, name)

        def write() -> None:
            tables.write_table(df, path)
            if validate:
                validate(tables.read_table(self.spark, path, schema))

        self._replace(path, write, name)
        return tables.read_table(self.spark, path, schema)

    def deliver(self, topic: str, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV, overwriting any existing output, and read it back."""
        path = self.path("reports", topic, name)
        self._replace(path, lambda: tables.write_csv(df, path), name)
        return self.report(topic, name, dict(df.dtypes))

    def deliver_all(self, topic: str, reports: Reports) -> dict[str, DataFrame]:
        """Compute and write independent reports concurrently."""
        report_dfs = map_concurrently(
            self.spark, lambda name: self.deliver(topic, name, reports[name]()), reports
        )
        return dict(zip(reports, report_dfs, strict=True))

    def report(self, topic: str, name: str, schema: schemas.Schema) -> DataFrame:
        """Read a previously written report."""
        return tables.read_csv(self.spark, self.path("reports", topic, name), schema)

    def append_csv(self, name: str, df: DataFrame) -> None:
        """Atomically append rows to a CSV table as a new part."""
        path = self.path(name, f"{len(self._finished_parts(name)):06d}")
        self._replace(path, lambda: tables.write_csv(df, path), name)

    def appended_csv(self, name: str, schema: schemas.Schema) -> DataFrame | None:
        """Read all committed parts of an append-only CSV table, or return None if it has none."""
        parts = self._finished_parts(name)
        return tables.read_csv(self.spark, parts, schema) if parts else None

    def save_model(self, role: str, name: str, model: PipelineModel) -> None:
        """Save a model as the 'regressor' or 'classifier' used by downstream jobs."""
        path = self.path("models", role)
        stations = self.stage("modelled_stations")

        def write() -> None:
            model.write().overwrite().save(path)
            tables.write_table(stations, posixpath.join(path, "stations"))

        self._replace(path, write, name)

    def load_model(self, role: str, older_inputs: bool = False) -> SavedModel | None:
        """Load the 'regressor' or 'classifier' saved for these inputs and settings, if any."""
        path = self.path("models", role)
        name = self._current_name(
            path, ("effort", "inputs") if older_inputs else ("effort",)
        )
        if not name:
            return None
        stations_args = (
            posixpath.join(path, "stations"),
            schemas.MODELLED_STATIONS_SCHEMA,
        )
        return SavedModel(
            name,
            PipelineModel.load(path),
            tables.read_table(self.spark, *stations_args),
        )

    def _current_name(self, path: str, ignored_keys: tuple[str, ...]) -> str | None:
        name, _, origin_json = self._mark_of(path).partition("\n")
        origin = json.loads(origin_json or "{}")
        matches = (
            origin.get(key) == value
            for key, value in self.origin.items()
            if key not in ignored_keys
        )
        return name if all(matches) else None

    def _finished_parts(self, name: str) -> list[str]:
        parts = (
            self.path(name, part)
            for part in storage.list_names(self.spark, self.path(name))
        )
        return list(filter(self._mark_of, parts))

    def _mark_of(self, path: str) -> str:
        return storage.read_text_file(self.spark, posixpath.join(path, _SUCCESS_MARKER))

    def _replace(self, path: str, write: Callable[[], None], name: str) -> None:
        if self._mark_of(path):
            storage.write_text_file(
                self.spark, posixpath.join(path, _SUCCESS_MARKER), ""
            )
        write()
        marker_text = f"{name}\n{json.dumps(self.origin)}"
        storage.write_text_file(
            self.spark, posixpath.join(path, _SUCCESS_MARKER), marker_text
        )
