"""Build the cleaned table from hourly meter readings.

The steps are window functions partitioned by station, so they share one shuffle and one sort, and
scan their input once. A station has at most 8,784 hourly rows per year, regardless of meter count.
To keep rows narrow, attributes are cleaned once per station and joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.binning import clip, null_as_false
from loadloom.functions.clock import calendar_parts, time_diff
from loadloom.functions.literals import is_in, literal
from loadloom.operators.hourly import STATION_ORDERED_WINDOW, STATION_UNBOUNDED_WINDOW
from loadloom.operators.readings import (
    HAS_TIMESTAMP,
    QUARTER_COUNT_EXPRS,
    QUARTERS_PER_HOUR,
    READING_TOTAL_EXPRS,
)
from loadloom.operators.shaping import (
    ColumnExprs,
    aggregate,
    select_columns,
    with_columns,
    named,
)
from loadloom.operators.stations import (
    IS_RESIDENTIAL,
    join_stations,
    standardise_categories,
)
from loadloom.schemas import CLEANED_SCHEMA
from loadloom.settings import DEFAULT_SETTINGS, Settings

# Normal hours were measured outside demand response events. Baseline hours also exclude outliers.
IS_NORMAL = "(load_kwh_clean IS NOT NULL AND NOT is_dr_event AND NOT imputed_ffill)"
IS_BASELINE = f"({IS_NORMAL} AND NOT load_flag_outlier)"

_IS_IN_PERIOD = "timestamp_hour >= start_timestamp"

# Derived from a station's ``_outlier_agg_exprs``. The min/max check stops rounding errors from
# flagging a constant load as an outlier.
_OUTLIER_STAT_EXPRS = {
    "station_mean": "if(_ranked[0] < _ranked[3], _mean, _ranked[0])",
    "station_std": "_std * int(_ranked[0] < _ranked[3])",
    "station_q25": "_ranked[1]",
    "station_q75": "_ranked[2]",
    "station_iqr": "_ranked[2] - _ranked[1]",
}


def quality_exprs(settings: Settings = DEFAULT_SETTINGS) -> ColumnExprs:
    """Build station quality expressions over the ``READING_TOTAL_EXPRS`` columns.

    Days that were never delivered do not count as missing.
    """
    active_days = f"({time_diff('start_timestamp', 'end_timestamp', 'day')} + 1)"
    missing_ratio = f"missing_rows / ({24 * QUARTERS_PER_HOUR} * {active_days})"
    return {
        "active_days": active_days,
        "in_period_missing_ratio": clip(missing_ratio, high=1),
        "usable": null_as_false(
            f"{missing_ratio} < {literal(settings.max_missing_ratio)}"
        ),
        "short_history": null_as_false(
            f"{active_days} < {literal(settings.min_active_days)}"
        ),
    }


def compute_station_quality(
    summary: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag which stations in the build summary have enough readings in their active period."""
    columns = [
        "customer_id",
        "missing_ratio",
        "in_period_missing_ratio",
        "start_timestamp",
        "end_timestamp",
        "active_days",
        "usable",
        "short_history",
    ]
    return select_columns(summary, columns, quality_exprs(settings))


def join_quality_flags(hourly_df: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Add ``usable`` and ``in_period`` by joining the output of ``compute_station_quality``.

    ``in_period`` is false for hours that start before the station's first reading.
    """
    in_period = f"{_IS_IN_PERIOD} AS in_period"
    return join_stations(hourly_df, quality_df).selectExpr(
        *hourly_df.columns, "usable", in_period
    )


def compute_quality_flags(
    aggregates_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``join_quality_flags``, but uses the reading aggregates when no summary is stored."""
    totals_df = with_columns(
        aggregates_df,
        {
            name: f"{expr} {STATION_UNBOUNDED_WINDOW}"
            for name, expr in READING_TOTAL_EXPRS.items()
        },
    )
    usable = quality_exprs(settings)["usable"]
    flags = {"usable": usable, "in_period": _IS_IN_PERIOD, **QUARTER_COUNT_EXPRS}
    return select_columns(totals_df, [*aggregates_df.columns, *flags], flags)


def clean_loads(
    hourly_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``load_kwh_clean``: forward-fill up to ``fill_limit`` rows and clip negatives to 0.

    Partial hours are scaled up only in a separate column, since charging is too bursty to
    extrapolate reliably.
    """
    load = "load_kwh_hourly"
    fill_candidates = [
        load,
        *(
            f"lag({load}, {n + 1}) {STATION_ORDERED_WINDOW}"
            for n in range(settings.fill_limit)
        ),
    ]
    is_partial = f"observed_quarters > 0 AND observed_quarters < {QUARTERS_PER_HOUR}"
    scaled_load = f"{load} * {QUARTERS_PER_HOUR} / observed_quarters"
    return hourly_df.selectExpr(
        "*", f"coalesce({', '.join(fill_candidates)}) AS filled"
    ).selectExpr(
        *hourly_df.columns,
        f"{clip('filled', low=0)} AS load_kwh_clean",
        f"if({is_partial}, {scaled_load}, {load}) AS load_kwh_hourly_scaled",
        f"{is_partial} AS partial_hour",
        f"{load} IS NULL AND filled IS NOT NULL AS imputed_ffill",
        f"{null_as_false('filled < 0')} AS load_flag_negative_corrected",
    )


def clip_to_contract_power(quarter_loads: DataFrame, stations: DataFrame) -> DataFrame:
    """Subtract quarter-hour load above the contracted power from registered stations' hourly loads.

    The cap applies per quarter-hour because a partial hour's total could hide an excessive reading.
    Stations whose contracted power is null or not positive are not capped.
    """
    cap = f"if(contract_power_kw > 0, contract_power_kw / {QUARTERS_PER_HOUR}, NULL)"
    excesses = [f"(quarters[{index}] - {cap})" for index in range(QUARTERS_PER_HOUR)]
    excess_exprs = {
        "quarters_above": " + ".join(
            f"if({excess} > 1e-9, 1, 0)" for excess in excesses
        ),
        "excess_kwh": " + ".join(
            f"if({excess} > 1e-9, {excess}, 0)" for excess in excesses
        ),
    }
    hourly_df = quarter_loads.join(
        stations.select("customer_id", "contract_power_kw"), "customer_id"
    )
    return with_columns(hourly_df, excess_exprs).selectExpr(
        "* EXCEPT (quarters)",
        "quarters_above > 0 AS load_flag_above_contract_cap",
        "load_kwh_hourly - excess_kwh AS load_kwh_corrected",
    )


def screen(
    hourly_df: DataFrame, stations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add eligibility flags to registered stations' hours. Requires ``usable`` and ``in_period``.

    ``admitted`` means the station is eligible for cleaning; ``kept`` means the hour is as well.
    """
    is_excluded = is_in("customer_id", settings.excluded_stations)
    if not settings.keep_residential:
        is_excluded += f" OR {IS_RESIDENTIAL}"
    station_flags = stations.selectExpr("customer_id", f"NOT ({is_excluded}) AS wanted")
    return join_stations(hourly_df.filter(HAS_TIMESTAMP), station_flags).selectExpr(
        *hourly_df.columns,
        "wanted AND usable AS admitted",
        "wanted AND usable AND in_period AS kept",
    )


def outlier_stats(cleaned_df: DataFrame) -> DataFrame:
    """Compute per-station load statistics, excluding demand response events and imputed hours."""
    by_station = cleaned_df.filter(IS_NORMAL).groupBy("customer_id")
    stats_df = aggregate(
        by_station, {"hours": "count(*)", **_outlier_agg_exprs("load_kwh_clean")}
    )
    return stats_df.selectExpr("customer_id", "hours", *named(_OUTLIER_STAT_EXPRS))


def flag_outliers(
    cleaned_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    learn_from: str = "true",
) -> DataFrame:
    """Flag per-station load outliers by z-score or upper IQR fence. No rows are removed.

    The thresholds come from the ``outlier_stats`` of the rows that match ``learn_from``.
    """
    normal_load = f"if({IS_NORMAL} AND ({learn_from}), load_kwh_clean, NULL)"
    window_exprs = {
        name: f"{expr} {STATION_UNBOUNDED_WINDOW}"
        for name, expr in _outlier_agg_exprs(normal_load).items()
    }
    zscore_flag = is_zscore_outlier("load_kwh_clean", settings)
    iqr_flag = null_as_false(
        f"load_kwh_clean > station_q75 + {literal(settings.outlier_iqrs)} * station_iqr"
    )
    return with_columns(
        with_columns(cleaned_df, window_exprs), _OUTLIER_STAT_EXPRS
    ).selectExpr(
        *cleaned_df.columns,
        f"{zscore_flag} OR {iqr_flag} AS load_flag_outlier",
        f"{zscore_flag} AS load_flag_outlier_zscore",
        f"{iqr_flag} AS load_flag_outlier_iqr",
    )


def is_zscore_outlier(load: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL predicate for loads outside the station's z-score threshold; false on nulls."""
    threshold = f"{literal(settings.outlier_deviations)} * station_std"
    return null_as_false(f"abs({load} - station_mean) > {threshold}")


def add_calendar_features(hourly_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add calendar features and a public holiday flag to each hour."""
    holiday_dates = holidays.groupBy("holiday_date").count().drop("count")
    joined_df = hourly_df.join(
        holiday_dates, F.expr("date(timestamp_hour) = holiday_date"), "left"
    )
    calendar_exprs = calendar_parts("timestamp_hour") | {
        "is_holiday": "holiday_date IS NOT NULL"
    }
    return joined_df.selectExpr(*hourly_df.columns, *named(calendar_exprs))


def build_cleaned_table(
    flagged_df: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add station attributes and calendar features to the filtered, cleaned and flagged hours."""
    enriched_df = join_stations(flagged_df, standardise_categories(stations), "left")
    aliases = {
        "partial_hour_scaled": "partial_hour",
        "exclude_from_baseline": "is_dr_event",
    }
    return select_columns(
        add_calendar_features(enriched_df, holidays), CLEANED_SCHEMA, aliases
    )


def _outlier_agg_exprs(load: str) -> ColumnExprs:
    return {
        "_mean": f"avg({load})",
        "_std": f"stddev_samp({load})",
        "_ranked": f"percentile({load}, array(0, 0.25, 0.75, 1))",
    }
