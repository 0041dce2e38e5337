"""Fleet-wide charging usage reports, all computed from the cleaned table's baseline hours."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from loadloom.functions.clock import SEASONS, WEEKDAYS
from loadloom.functions.literals import literal
from loadloom.operators.cleaning import IS_BASELINE
from loadloom.operators.shaping import (
    FLEET_SEGMENT,
    aggregate,
    aggregate_cases,
    explode_segments,
    fill_grid,
    rollup_segments_expr,
    unpivot_expr,
    aggregate_for_report,
)
from loadloom.operators.statistics import (
    Distribution,
    count_values,
    histogram,
    compute_pairwise_correlations,
)
from loadloom.sources.storage import materialize
from loadloom.sources.tables import literal_table

LOAD_COLUMN = "load_kwh_clean"
PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

_COUNT_AND_MEAN_EXPRS = {"hours": "count(*)", "mean_kwh": f"avg({LOAD_COLUMN})"}
_CORRELATED_HOUR_COLUMNS = (
    LOAD_COLUMN,
    "hour",
    "day_of_week",
    "is_weekend",
    "month",
    "is_holiday",
)
_CORRELATED_CAPACITIES = (
    "contract_power_kw",
    "total_quantity",
    "charger_7kw",
    "charger_8kw",
    "charger_50kw",
    "other_slow_charger",
    "other_fast_charger",
)


def filter_baseline_hours(cleaned_df: DataFrame) -> DataFrame:
    """Filter to normal usage: measured hours that are neither events nor outliers."""
    return cleaned_df.filter(IS_BASELINE)


def hourly_profile(baseline: DataFrame) -> DataFrame:
    """Compute mean load by hour of day and flag the peak and trough (earliest hour on ties)."""
    return aggregate_for_report(baseline, ["hour"], _COUNT_AND_MEAN_EXPRS).selectExpr(
        "*",
        "hour = min_by(hour, struct(-mean_kwh, hour)) OVER () AS is_peak",
        "hour = min_by(hour, struct(mean_kwh, hour)) OVER () AS is_trough",
    )


def calendar_profile(baseline: DataFrame) -> DataFrame:
    """Compute mean load by day of week and by season, with a calendar ``sort_order``."""
    labels = {"day_of_week": WEEKDAYS, "season": SEASONS}
    weekday_expr = f"array({', '.join(map(literal, WEEKDAYS))})[day_of_week]"
    segmented_df = explode_segments(
        baseline, {"day_of_week": weekday_expr, "season": "season"}
    )
    return fill_grid(
        aggregate(segmented_df.groupBy("dimension", "segment"), _COUNT_AND_MEAN_EXPRS),
        [
            (dimension, label, i)
            for dimension in labels
            for i, label in enumerate(labels[dimension])
        ],
        {"dimension": "string", "segment": "string", "sort_order": "int"},
        ["hours"],
    )


def day_type_contrast(baseline: DataFrame) -> DataFrame:
    """Compare mean load on weekends with weekdays, and on holidays with non-holidays."""
    cases = {}
    for day_type in ("weekend", "holiday"):
        flagged_load = f"if(is_{day_type}, {LOAD_COLUMN}, NULL)"
        other_load = f"if(is_{day_type}, NULL, {LOAD_COLUMN})"
        cases[day_type] = {
            "flagged_hours": f"count({flagged_load})",
            "flagged_mean_kwh": f"avg({flagged_load})",
            "other_hours": f"count({other_load})",
            "other_mean_kwh": f"avg({other_load})",
            "ratio": f"try_divide(avg({flagged_load}), avg({other_load}))",
        }
    return aggregate_cases(baseline, "day_type", cases)


def segmented_profiles(baseline: DataFrame) -> DataFrame:
    """Compute hourly load profiles by day type (weekday or weekend), by season and by year."""
    segment_exprs = {
        "day_type": "if(is_weekend, 'weekend', 'weekday')",
        "season": "season",
        "year": "string(year)",
    }
    segmented_df = explode_segments(baseline, segment_exprs)
    return aggregate_for_report(
        segmented_df, ["dimension", "segment", "hour"], _COUNT_AND_MEAN_EXPRS
    )


def monthly_trend(baseline: DataFrame) -> DataFrame:
    """Compute mean load for each month that has data."""
    monthly_df = aggregate_for_report(
        baseline, ["year", "month"], _COUNT_AND_MEAN_EXPRS
    )
    return monthly_df.selectExpr(
        "make_date(year, month, 1) AS month_start", *_COUNT_AND_MEAN_EXPRS
    )


def year_over_year(baseline: DataFrame) -> DataFrame:
    """Compute mean load per year and its percentage change from the previous calendar year."""
    prev_year_mean = (
        "max(mean_kwh) OVER (ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    pct_change = f"try_divide(100 * (mean_kwh - {prev_year_mean}), {prev_year_mean})"
    yearly_df = aggregate_for_report(baseline, ["year"], _COUNT_AND_MEAN_EXPRS)
    return yearly_df.selectExpr("*", f"{pct_change} AS change_pct")


def week_heatmap(baseline: DataFrame) -> DataFrame:
    """Compute mean load for all 168 hours of the week, fleet-wide and by business type."""
    hourly_df = baseline.selectExpr(
        rollup_segments_expr("business_type"),
        "day_of_week * 24 + hour AS slot",
        LOAD_COLUMN,
    )
    map_entry_expr = (
        f"struct(slot, struct(count(*) AS hours, avg({LOAD_COLUMN}) AS mean_kwh))"
    )
    cells = aggregate(hourly_df.groupBy("segment", "slot"), {"entry": map_entry_expr})
    fleet_placeholder = literal_table(
        baseline.sparkSession, [(FLEET_SEGMENT,)], {"segment": "string"}
    )
    by_segment = cells.unionByName(fleet_placeholder, allowMissingColumns=True).groupBy(
        "segment"
    )
    return (
        aggregate(by_segment, {"week": "map_from_entries(collect_list(entry))"})
        .selectExpr("*", "explode(sequence(0, 7 * 24 - 1)) AS slot")
        .selectExpr(
            "segment",
            "int(slot / 24) AS day_of_week",
            "slot % 24 AS hour",
            *[
                f"coalesce(week[slot].{name}, 0) AS {name}"
                for name in _COUNT_AND_MEAN_EXPRS
            ],
        )
    )


def load_distribution(baseline: DataFrame) -> DataFrame:
    """Compute the share of zero-load hours and exact load percentiles."""
    percentiles = {f"p{pct}": pct / 100 for pct in PERCENTILES}
    summary = Distribution(baseline, LOAD_COLUMN).describe(percentiles)
    return summary.selectExpr(
        "n AS hours",
        "zeros AS zero_hours",
        "try_divide(zeros, n) AS zero_share",
        *percentiles,
    )


def approx_load_percentiles(
    baseline: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate load percentiles fleet-wide and by business type in one pass with mergeable sketches."""
    probabilities = ", ".join(literal(pct / 100) for pct in PERCENTILES)
    percentiles_expr = f"percentile_approx({LOAD_COLUMN}, array({probabilities}), {round(1 / rank_error)})"
    by_segment = baseline.selectExpr(
        rollup_segments_expr("business_type"), LOAD_COLUMN
    ).groupBy("segment")
    cases = {
        pct: {"hours": "hours", "load_kwh": f"estimates[{i}]"}
        for i, pct in enumerate(PERCENTILES)
    }
    estimates = aggregate(
        by_segment, {"hours": "count(*)", "estimates": percentiles_expr}
    )
    return estimates.selectExpr("segment", unpivot_expr("pct", cases))


def load_histograms(baseline: DataFrame) -> DataFrame:
    """Compute histograms of all loads, loads up to 20 kWh, and positive loads up to 50 kWh."""
    histogram_specs = {
        "all": {"bins": "200", "shown": "true"},
        "up_to_20": {"bins": "100", "shown": "value <= 20"},
        "positive_to_50": {"bins": "100", "shown": "value > 0 AND value <= 50"},
    }
    counts = materialize(count_values(baseline, LOAD_COLUMN))
    filtered_counts = counts.selectExpr(
        "*", unpivot_expr("histogram", histogram_specs)
    ).filter("shown")
    return histogram(filtered_counts, ["histogram"], "bins")


def correlation_matrix(baseline: DataFrame) -> DataFrame:
    """Correlate the 13 load, calendar and capacity columns, and rank the correlations with load."""
    columns = (*_CORRELATED_HOUR_COLUMNS, *_CORRELATED_CAPACITIES)
    correlations = compute_pairwise_correlations(
        baseline, _CORRELATED_HOUR_COLUMNS, "customer_id", _CORRELATED_CAPACITIES
    )
    schema = {"column_a": "string", "column_b": "string"}
    matrix = fill_grid(
        correlations, list(product(columns, columns)), schema, ["pair_rows"]
    )
    is_ranked = f"column_a = '{LOAD_COLUMN}' AND column_b != '{LOAD_COLUMN}' AND pearson_r IS NOT NULL"
    rank_expr = f"row_number() OVER (PARTITION BY {is_ranked} ORDER BY round(pearson_r, 9) DESC, column_b)"
    return matrix.selectExpr("*", f"if({is_ranked}, {rank_expr}, NULL) AS load_rank")
