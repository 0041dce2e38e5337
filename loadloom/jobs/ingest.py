"""Jobs that ingest raw files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from loadloom.functions.clock import year_month
from loadloom.jobs.workspace import Workspace
from loadloom.operators import deliveries, geocoding, hourly
from loadloom.operators.shaping import aggregate, with_columns
from loadloom.operators.stations import prepare_station_lookup
from loadloom.schemas import COORDINATES_SCHEMA, KEY_COLUMNS
from loadloom.session import run_concurrently
from loadloom.sources import storage, workbooks
from loadloom.sources.merged_table import MergedTable
from loadloom.sources.tables import literal_table

log = logging.getLogger(__name__)


def build_hourly(workspace: Workspace) -> DataFrame:
    """Write the station metadata, the unified hourly table and the build summary.

    Meter lines are parsed once into materialized hourly aggregates that feed both the table and the
    summary. Each file is sorted by station and time so that repeated attributes compress well.
    Unregistered stations are reported. The table and summary are read back and reconciled.
    """
    fleet = workspace.fleet
    for name, sheets_df in fleet.raw.landed_sheets.items():
        _report_unreadable(workspace, name, sheets_df)
    stations_df = workspace.store("stations", fleet.stations)
    agg_df = storage.materialize(fleet.tallies.sortWithinPartitions(*KEY_COLUMNS))
    reports = {
        "station_build_summary": lambda: hourly.build_summary(agg_df, stations_df),
        "skipped_stations": lambda: hourly.find_unregistered_stations(
            fleet.lines, stations_df
        ),
    }
    hourly_df, report_dfs = run_concurrently(
        workspace.spark,
        lambda: workspace.store(
            "hourly",
            hourly.build_hourly_table(agg_df, prepare_station_lookup(stations_df)),
        ),
        lambda: workspace.deliver_all("build", reports),
    )
    mismatch = hourly.find_summary_mismatches(
        hourly_df, report_dfs["station_build_summary"]
    ).first()
    if mismatch:
        raise ValueError(
            f"The stored hourly table disagrees with its summary: {mismatch}"
        )
    return hourly_df


def ingest_station_workbooks(workspace: Workspace) -> DataFrame:
    """Parse participant and location workbooks into typed rows and report unreadable files."""
    sheets_df = storage.materialize(
        workbooks.extract_station_sheets(workspace.fleet.workbooks)
    )
    _report_unreadable(workspace, "stations", sheets_df)
    return workbooks.parse_station_rows(sheets_df)


def ingest_dr_workbooks(workspace: Workspace) -> DataFrame:
    """Parse all demand-response workbook sheets into typed rows and report unreadable files."""
    sheets_df = storage.materialize(
        workbooks.extract_settlement_sheets(workspace.fleet.workbooks)
    )
    _report_unreadable(workspace, "dr_records", sheets_df)
    return workbooks.parse_settlement_rows(sheets_df)


def geocode_stations(workspace: Workspace) -> DataFrame:
    """Geocode new stations, append them to the coordinates CSV and report on all stations.

    Stations that failed in earlier runs are not retried. The job is resumable and idempotent:
    every station appears in the file exactly once.
    """
    raw = workspace.fleet.raw
    settings = workspace.settings
    pending_df = raw.read("station_locations")
    if (existing_df := load_coordinates(workspace)) is not None:
        pending_df = pending_df.join(existing_df, "customer_id", "left_anti")
    workspace.append_csv(
        "coordinates", geocoding.geocode(pending_df, raw.read("gazetteer"), settings)
    )
    coordinates_df = load_coordinates(workspace)
    reports = {
        "status_counts": lambda: geocoding.count_by_status(coordinates_df),
        "stations_outside_box": lambda: geocoding.find_stations_outside_bbox(
            coordinates_df, settings
        ),
    }
    workspace.deliver_all("geocoding", reports)
    return coordinates_df


def load_coordinates(workspace: Workspace) -> DataFrame | None:
    """Load the output of previous geocoding runs, or return None if there is none."""
    return workspace.appended_csv("coordinates", COORDINATES_SCHEMA)


def upsert_load_deliveries(workspace: Workspace) -> DataFrame:
    """Upsert deliveries in monthly batches, keeping the latest version of each meter day.

    Each batch ID combines the month and a content hash, so reruns skip unchanged batches.
    The merge itself is also idempotent.
    """
    fleet = workspace.fleet
    table = _get_meter_days_table(workspace)
    versions_df = deliveries.build_meter_day_versions(fleet.lines, fleet.files)
    staged_df = storage.materialize(
        with_columns(versions_df, {"month": year_month("received_at")}),
        partition_by="month",
    )
    batches_df = aggregate(
        staged_df.groupBy("month"), {"digest": "hex(bit_xor(xxhash64(*)))"}
    )
    for month, digest in sorted(batches_df.collect()):
        table.merge(
            f"{month}-{digest}", staged_df.filter(f"month = {month}").drop("month")
        )
    return table.read()


def compact_load_deliveries(workspace: Workspace) -> DataFrame:
    """Compact the meter-days table into one part and report the folders that can be deleted."""
    table = _get_meter_days_table(workspace)
    table.compact()
    folders_df = literal_table(
        workspace.spark, zip(table.superseded_folders()), {"folder": "string"}
    )
    return workspace.deliver("retention", "meter_days", folders_df)


def _get_meter_days_table(workspace: Workspace) -> MergedTable:
    path = workspace.path("tables", "meter_days")
    return MergedTable(
        workspace.spark, path, deliveries.METER_DAYS_SCHEMA, deliveries.newest_versions
    )


def _report_unreadable(workspace: Workspace, name: str, sheets_df: DataFrame) -> None:
    unreadable_df = workspace.deliver(
        "unreadable_workbooks", name, workbooks.unreadable_workbooks(sheets_df)
    )
    if not unreadable_df.isEmpty():
        log.warning(
            "Skipped the workbooks listed in reports/unreadable_workbooks/%s", name
        )
