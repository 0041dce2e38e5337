"""Hourly weather per city: parsing, reports and the join to hourly station data.

The weather tables scale with the number of cities and the date range, not with fleet size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadloom.functions.binning import null_as_false
from loadloom.functions.clock import to_local_time
from loadloom.functions.literals import is_in, literal
from loadloom.functions.parsing import finite_or_null
from loadloom.operators.shaping import (
    aggregate,
    select_columns,
    with_columns,
    fill_grid,
)
from loadloom.operators.statistics import QUARTILES, sample_std_expr
from loadloom.schemas import WEATHER_SCHEMA, WEATHER_COLUMNS, WEATHER_MEASURES
from loadloom.settings import DEFAULT_SETTINGS, Settings

_RAIN_FLAG_EXPRS = {"is_raining": null_as_false("precipitation_mm > 0")}
_WEATHER_DATE_EXPRS = {"weather_date": "date(timestamp_hour)"}


def parse_hourly_weather(
    payloads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode payloads into one row per city and local time.

    Overlaps are deduplicated by keeping the entire row from the latest payload.
    """
    epochs_expr = "sequence(start_epoch, end_epoch - 1, bigint(step_seconds))"
    recency_rank = """row_number() OVER (PARTITION BY city, timestamp_hour
                                ORDER BY payload_id DESC, step DESC)"""
    latest_df = (
        payloads.filter("step_seconds > 0 AND start_epoch < end_epoch")
        .selectExpr("*", f"posexplode({epochs_expr}) AS (step, epoch)")
        .selectExpr(
            "payload_id",
            "step",
            "city",
            f"{to_local_time('epoch', settings.time_zone)} AS timestamp_hour",
            *[
                f"{finite_or_null(f'get({name}, step)')} AS {name}"
                for name in WEATHER_MEASURES
            ],
        )
        .selectExpr("*", f"{recency_rank} AS age")
        .filter("age = 1")
    )
    return select_columns(latest_df, WEATHER_SCHEMA, _RAIN_FLAG_EXPRS)


def get_weather_as_of(weather: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the weather for each city and hour in ``lookup_keys``, forward-filling each measure."""
    requests = lookup_keys.selectExpr(
        "city", "timestamp_hour", "true AS requested"
    ).distinct()
    timeline = weather.unionByName(requests, allowMissingColumns=True)
    ffill_exprs = {
        name: f"last({name}) IGNORE NULLS OVER (PARTITION BY city ORDER BY timestamp_hour)"
        for name in WEATHER_MEASURES
    }
    return select_columns(
        with_columns(timeline, ffill_exprs).filter("requested"),
        WEATHER_SCHEMA,
        _RAIN_FLAG_EXPRS,
    )


def weather_city_expr(settings: Settings = DEFAULT_SETTINGS) -> str:
    """Return a SQL expression mapping a cleaned ``city`` to a weather city, defaulting to the first."""
    cities = settings.weather_cities
    return f"if({is_in('city', cities)}, city, {literal(cities[0])})"


def join_weather(
    hourly_df: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left-join weather on weather city and hour, leaving nulls for unmatched rows."""
    keyed_df = hourly_df.selectExpr(
        "*", f"{weather_city_expr(settings)} AS weather_city"
    )
    city_weather = weather.filter(is_in("city", settings.weather_cities))
    joined_df = keyed_df.join(
        city_weather.withColumnRenamed("city", "weather_city"),
        ["weather_city", "timestamp_hour"],
        "left",
    )
    return joined_df.selectExpr(*hourly_df.columns, *WEATHER_COLUMNS)


def check_weather_join(
    before_df: DataFrame, after_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare row counts before and after the join, and count missing weather, per weather city."""
    columns = {"rows_without_weather": "is_raining"} | {
        f"null_{m}": m for m in WEATHER_MEASURES
    }
    null_count_exprs = {
        name: f"count_if({column} IS NULL)" for name, column in columns.items()
    }
    city_key = {"weather_city": weather_city_expr(settings)}
    before_counts = aggregate(
        with_columns(before_df, city_key).groupBy(*city_key),
        {"rows_before": "count(*)"},
    )
    after_counts = aggregate(
        with_columns(after_df, city_key).groupBy(*city_key),
        {"rows_after": "count(*)", **null_count_exprs},
    )
    counts = fill_grid(
        before_counts.join(after_counts, "weather_city", "full"),
        [(name,) for name in settings.weather_cities],
        {"weather_city": "string"},
        ["rows_before", "rows_after", *null_count_exprs],
    )
    rows_preserved_expr = "rows_before = rows_after AS rows_preserved"
    return counts.selectExpr(
        "weather_city",
        "rows_before",
        "rows_after",
        rows_preserved_expr,
        *null_count_exprs,
    )


def check_city_temperatures(
    joined_df: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each city's temperatures in the materialized ``joined_df`` against ``weather``.

    ``hours_unlike_default`` shows that a city with its own weather data did not fall back to the
    default city.
    """
    cities = settings.weather_cities
    map_entries = (
        f"{name}, max(temperature_c) FILTER (WHERE city = {name})"
        for name in map(literal, cities)
    )
    expected_df = aggregate(
        weather.groupBy("timestamp_hour"), {"by_city": f"map({', '.join(map_entries)})"}
    )
    first_hour = joined_df.selectExpr(
        "min(struct(customer_id, timestamp_hour)).timestamp_hour"
    )
    actual_df = joined_df.selectExpr(
        *("customer_id", "timestamp_hour", "temperature_c"),
        f"{weather_city_expr(settings)} AS weather_city",
        "nvl(city, 'unknown') AS city",
    ).withColumn("sample_hour", first_hour.scalar())
    mismatch_count = "count_if(NOT temperature_c <=> by_city[weather_city])"
    agg_exprs = {
        "hours": "count(*)",
        "mean_temperature_c": "avg(temperature_c)",
        "wrong_hours": mismatch_count,
        "hours_unlike_default": f"count_if(NOT temperature_c <=> by_city[{literal(cities[0])}])",
        "status": f"if({mismatch_count} = 0, 'pass', 'fail')",
        "sample_hour": "max(sample_hour)",
        "sample_temperature_c": """min_by(temperature_c, customer_id)
            FILTER (WHERE timestamp_hour = sample_hour AND temperature_c IS NOT NULL)""",
    }
    comparison_df = actual_df.join(expected_df, "timestamp_hour", "left")
    return aggregate(comparison_df.groupBy("city", "weather_city"), agg_exprs)


def summarise_weather(weather: DataFrame) -> DataFrame:
    """Compute row counts, null counts and summary statistics per city and measure."""
    agg_exprs = {
        "hours": "count(*)",
        "null_hours": "count_if(value IS NULL)",
        "mean_value": "avg(value)",
        "std_value": sample_std_expr("value"),
        "min_value": "min(value)",
        **{f"{name}_value": f"percentile(value, {p})" for name, p in QUARTILES.items()},
        "max_value": "max(value)",
    }
    long_df = weather.unpivot("city", list(WEATHER_MEASURES), "measure", "value")
    return aggregate(long_df.groupBy("city", "measure"), agg_exprs)


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Compute daily means per city, including missing days within each city's date range."""
    mean_exprs = {
        f"mean_{m}": f"avg({m})" for m in WEATHER_MEASURES if m != "precipitation_mm"
    }
    daily_df = aggregate(
        with_columns(weather, _WEATHER_DATE_EXPRS).groupBy(
            "city", *_WEATHER_DATE_EXPRS
        ),
        {"hours": "count(*)", **mean_exprs},
    )
    return _fill_missing_periods(daily_df, "weather_date", "1 DAY").fillna(0, ["hours"])


def aggregate_monthly_rain(weather: DataFrame) -> DataFrame:
    """Sum monthly precipitation per city, including missing months within each city's date range."""
    agg_exprs = {
        "measured_hours": "count(precipitation_mm)",
        "precipitation_mm": "sum(precipitation_mm)",
    }
    hourly_df = with_columns(weather, {"month": "trunc(date(timestamp_hour), 'month')"})
    monthly_df = aggregate(hourly_df.groupBy("city", "month"), agg_exprs)
    filled_df = _fill_missing_periods(monthly_df, "month", "1 MONTH").fillna(
        0, [*agg_exprs]
    )
    return filled_df.selectExpr("city", "last_day(month) AS month_end", *agg_exprs)


def compute_city_temperature_gap(
    weather: DataFrame, cities: Sequence[str] = DEFAULT_SETTINGS.weather_cities
) -> DataFrame:
    """Compute the daily mean temperature difference (first city minus second) and its overall mean."""
    mean_exprs = {
        f"{_strip_city_suffix(city)}_c": f"avg(temperature_c) FILTER (WHERE city = {literal(city)})"
        for city in cities
    }
    first_column, second_column = mean_exprs
    daily_df = aggregate(
        with_columns(weather, _WEATHER_DATE_EXPRS).groupBy(*_WEATHER_DATE_EXPRS),
        mean_exprs,
    ).dropna()
    diff_df = daily_df.withColumn(
        "difference_c", daily_df[first_column] - daily_df[second_column]
    )
    return diff_df.withColumn(
        "mean_difference_c", diff_df.selectExpr("avg(difference_c)").scalar()
    )


def pivot_weather_by_city(
    weather: DataFrame, cities: Sequence[str] = DEFAULT_SETTINGS.weather_cities
) -> DataFrame:
    """Pivot hourly weather to one column per city and measure, with the rain flag as 1 or 0."""
    pivot_exprs = {
        f"{_strip_city_suffix(city)}_{name}": f"max(double({name})) FILTER (WHERE city = {literal(city)})"
        for city in cities
        for name in WEATHER_COLUMNS
    }
    return aggregate(
        weather.filter(is_in("city", cities)).groupBy("timestamp_hour"), pivot_exprs
    )


def _fill_missing_periods(
    df: DataFrame, period_column: str, interval: str
) -> DataFrame:
    sequence_expr = (
        f"sequence(min({period_column}), max({period_column}), INTERVAL {interval})"
    )
    date_ranges = aggregate(df.groupBy("city"), {"span": sequence_expr})
    date_spine = date_ranges.selectExpr("city", f"explode(span) AS {period_column}")
    return date_spine.join(df, ["city", period_column], "left")


def _strip_city_suffix(city: str) -> str:
    """Strip a city's administrative suffix and normalise the name for use in column names."""
    return re.sub(r"\W", "_", city.partition("-")[0].lower())
