"""Per-station usage statistics and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from loadloom.functions.literals import literal
from loadloom.operators.ordering import get_top_n
from loadloom.operators.shaping import (
    FLEET_SEGMENT,
    aggregate,
    aggregate_cases,
    explode_segments,
    stack,
)
from loadloom.operators.statistics import (
    BOX_PLOT_STATS,
    Distribution,
    pearson_expr,
    sample_std_expr,
    summary_columns,
)

REPORT_ATTRIBUTES = (
    "business_type",
    "public_private",
    "city",
    "contract_power_kw",
    "total_quantity",
    "charger_50kw",
)


def station_stats(baseline: DataFrame, low_use_threshold_kwh: float = 1.0) -> DataFrame:
    """Return baseline load statistics and attributes per station, flagging low-use stations."""
    agg_exprs = {
        "obs_hours": "count(*)",
        "mean_kwh": "avg(load_kwh_clean)",
        "median_kwh": "median(load_kwh_clean)",
        "std_kwh": sample_std_expr("load_kwh_clean"),
        "max_kwh": "max(load_kwh_clean)",
        "low_use": f"avg(load_kwh_clean) < {literal(low_use_threshold_kwh)}",
    }
    stats = aggregate(baseline.groupBy("customer_id", *REPORT_ATTRIBUTES), agg_exprs)
    return stats.selectExpr("customer_id", *agg_exprs, *REPORT_ATTRIBUTES)


def station_ranking(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom ``n`` stations by mean load.

    ``stats`` is read twice, so it should be materialized.
    """
    report_df = stats.select(
        "customer_id",
        "mean_kwh",
        "median_kwh",
        "max_kwh",
        "obs_hours",
        "business_type",
        "city",
        "contract_power_kw",
    )
    sort_orders = {"top": desc("mean_kwh"), "bottom": asc("mean_kwh")}
    rankings = {
        side: get_top_n(report_df, [sort_order, "customer_id"], n, "station_rank")
        for side, sort_order in sort_orders.items()
    }
    return stack(rankings, "side")


def station_group_spread(stats: DataFrame) -> DataFrame:
    """Summarise the distribution of station mean loads fleet-wide, by business type and by city."""
    segment_exprs = {
        FLEET_SEGMENT: literal(FLEET_SEGMENT),
        "business_type": "business_type",
        "city": "city",
    }
    segmented_df = explode_segments(stats, segment_exprs).dropna(subset="segment")
    summary = Distribution(
        segmented_df, "mean_kwh", ["dimension", "segment"]
    ).describe()
    return summary.selectExpr(
        "dimension",
        "segment",
        "n AS stations",
        *summary_columns("kwh"),
        *BOX_PLOT_STATS,
    )


def capacity_correlation(stats: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of station mean load with contract power and charger count."""
    cases = {
        name: {
            "stations": f"count({name})",
            "pearson_r": pearson_expr(name, "mean_kwh"),
        }
        for name in ("contract_power_kw", "total_quantity")
    }
    return aggregate_cases(stats, "attribute", cases)
