"""Job that builds descriptive usage reports from the cleaned table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from loadloom.jobs.ingest import geocode_stations, load_coordinates
from loadloom.jobs.workspace import Workspace
from loadloom.operators import audits, demand_response, geocoding, station_usage, usage
from loadloom.operators.hourly import repartition_by_station
from loadloom.session import run_concurrently
from loadloom.sources.storage import materialize

# Reports grouped by input table. Each report is written under its function's name.
_CLEANED_REPORTS = (
    demand_response.dr_load_summary,
    demand_response.dr_timing,
    demand_response.dr_impact,
    audits.quality_overview,
)
_BASELINE_REPORTS = (
    usage.load_distribution,
    usage.load_histograms,
    usage.correlation_matrix,
    usage.hourly_profile,
    usage.calendar_profile,
    usage.day_type_contrast,
    usage.segmented_profiles,
    usage.week_heatmap,
    usage.monthly_trend,
    usage.year_over_year,
)
_STATION_STATS_REPORTS = (
    station_usage.station_group_spread,
    station_usage.station_ranking,
    station_usage.capacity_correlation,
)


def usage_report(workspace: Workspace) -> DataFrame:
    """Write all usage reports and return their headline metrics as a single row.

    The station map is skipped if neither coordinates nor a gazetteer are available.
    """
    cleaned, coordinates = run_concurrently(
        workspace.spark,
        lambda: workspace.stage("cleaned"),
        lambda: _get_coordinates(workspace),
    )
    baseline = usage.filter_baseline_hours(cleaned)
    # Repartition first: medians force a per-task sort, and one file split holds millions of rows.
    stats = materialize(
        station_usage.station_stats(repartition_by_station(baseline, cleaned.count()))
    )
    inputs = [
        (_STATION_STATS_REPORTS, stats),
        (_CLEANED_REPORTS, cleaned),
        (_BASELINE_REPORTS, baseline),
    ]
    reports = {
        report.__name__: partial(report, df) for group, df in inputs for report in group
    }
    reports["station_stats"] = lambda: stats
    if coordinates is not None:
        build_station_map = partial(
            geocoding.station_map, cleaned, coordinates, workspace.settings
        )
        reports = {"station_map": build_station_map, **reports}
    report_dfs = workspace.deliver_all("usage", reports)
    return workspace.deliver(
        "usage", "headline", _build_headline_metrics(cleaned, report_dfs)
    )


def _get_coordinates(workspace: Workspace) -> DataFrame | None:
    coordinates = load_coordinates(workspace)
    if coordinates is None and workspace.fleet.raw.has("gazetteer"):
        return geocode_stations(workspace)
    return coordinates


def _build_headline_metrics(
    cleaned: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    """Build the headline row, reusing metrics from the written reports to keep them consistent."""
    profile = reports["hourly_profile"]
    contrast = reports["day_type_contrast"]
    stats = reports["station_stats"]
    geocoded = reports.get("station_map", stats.filter("false"))
    report_metrics = {
        "baseline_rows": profile.selectExpr("coalesce(sum(hours), 0)"),
        "baseline_stations": stats.selectExpr("count(*)"),
        "mean_kwh": profile.selectExpr("sum(hours * mean_kwh) / sum(hours)"),
        "peak_hour": profile.filter("is_peak").select("hour"),
        "trough_hour": profile.filter("is_trough").select("hour"),
        "weekend_ratio": contrast.filter("day_type = 'weekend'").select("ratio"),
        "holiday_ratio": contrast.filter("day_type = 'holiday'").select("ratio"),
        "low_use_stations": stats.selectExpr("count_if(low_use)"),
        "low_use_share": stats.selectExpr("avg(int(low_use))"),
        "located_stations": geocoded.selectExpr("count(*)"),
    }
    totals = cleaned.selectExpr(
        "count(DISTINCT customer_id) AS stations",
        "count(*) AS cleaned_rows",
        "min(timestamp_hour) AS first_hour",
        "max(timestamp_hour) AS last_hour",
        f"count_if({demand_response.IS_METERED_EVENT}) AS dr_hours",
    )
    return totals.withColumns(
        {name: metric.scalar() for name, metric in report_metrics.items()}
    )
