"""The model-ready table: a capped target and inputs from history, calendar, weather and station."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from loadloom.functions.clock import encode_cyclical
from loadloom.functions.literals import literal
from loadloom.operators.history import LAGS
from loadloom.operators.hourly import STATION_ORDERED_WINDOW, STATION_UNBOUNDED_WINDOW
from loadloom.operators.ordering import RangePartitionedRows
from loadloom.operators.shaping import aggregate, select_columns, with_columns, named
from loadloom.operators.splits import is_training
from loadloom.operators.stations import join_stations
from loadloom.schemas import FEATURES_SCHEMA, WEATHER_MEASURES
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.storage import materialize

CATEGORICAL_COLUMNS = ("city", "public_private", "business_type")
SCALED_COLUMNS = ("contract_power_kw", "total_quantity")

# The cleaned hours to learn from. Filled hours and outliers are among them; events are not.
IS_MODELLED = "(load_kwh_clean IS NOT NULL AND NOT is_dr_event)"

_TARGET_EXPR = "least(load_kwh_clean, load_cap) AS target"
_CYCLICAL_FEATURES = {
    "hour": ("hour", 24),
    "dow": ("day_of_week", 7),
    "month": ("month", 12),
}


def cap_load(modelled: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``target``: the load, cut off at a high quantile of its station's, ``load_cap``."""
    cap = f"{_load_cap_expr('load_kwh_clean', settings)} {STATION_UNBOUNDED_WINDOW} AS load_cap"
    return modelled.selectExpr("*", cap).selectExpr("*", _TARGET_EXPR)


def apply_stored_caps(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Like ``cap_load``, with the caps of the ``modelled_stations``. Others keep their own."""
    own = "load_cap" if "load_cap" in hours.columns else "NULL"
    caps = stations.selectExpr("customer_id", "struct(load_cap) AS known")
    capped = with_columns(
        join_stations(hours, caps, "left"),
        {"load_cap": f"nvl2(known, known.load_cap, {own})"},
    )
    return capped.drop("known", "target").selectExpr("*", _TARGET_EXPR)


def modelled_stations(
    modelled: DataFrame,
    stations: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """A stored table of the stations with modelled hours: their cap, and if they are ``fitted_on``.

    Their cleaned attributes come from ``stations`` or, without that, from the hours themselves.
    """
    columns = ["customer_id", *CATEGORICAL_COLUMNS, *SCALED_COLUMNS]
    cap = (
        "max(load_cap)"
        if "load_cap" in modelled.columns
        else _load_cap_expr("load_kwh_clean", settings)
    )
    learned = {"fitted_on": f"bool_or({_fit_condition(settings)})", "load_cap": cap}
    if stations is None:
        return materialize(aggregate(modelled.groupBy(*columns), learned))
    seen = aggregate(modelled.groupBy("customer_id"), learned)
    return materialize(stations.selectExpr(*columns).join(seen, "customer_id"))


def category_codes(stations: DataFrame) -> DataFrame:
    """The ``code`` of each category of the ``modelled_stations``: its place in code point order."""
    values = stations.filter("fitted_on").unpivot(
        [], list(CATEGORICAL_COLUMNS), "attribute", "category"
    )
    ranked = RangePartitionedRows(
        values.dropna().distinct(), ["category"], by=["attribute"]
    ).ranked("rank")
    return ranked.selectExpr("attribute", "category", "int(rank - 1) AS code")


def encode_station_attributes(stations: DataFrame, codes: DataFrame) -> DataFrame:
    """The categories of the ``modelled_stations`` as codes, and their capacities from 0 to 1.

    An unknown category is -1. A capacity that is the same everywhere is 0.
    """
    encoded = {
        f"{name}_code": f"coalesce(max(code) FILTER (WHERE attribute = '{name}'), -1)"
        for name in CATEGORICAL_COLUMNS
    }
    bounds = {name: f"array(min({name}), max({name}))" for name in SCALED_COLUMNS}
    for name, found in (
        aggregate(stations.filter("fitted_on"), bounds).first().asDict().items()
    ):
        low, high = (float(bound or 0) for bound in found)
        encoded[f"{name}_norm"] = (
            f"(max({name}) - {literal(low)}) / {literal(high - low or 1.0)}"
        )
    categories = stations.unpivot(
        ["customer_id", *SCALED_COLUMNS],
        list(CATEGORICAL_COLUMNS),
        "attribute",
        "category",
    )
    coded = categories.join(codes, ["attribute", "category"], "left")
    return aggregate(coded.groupBy("customer_id"), encoded)


def is_complete() -> str:
    """Whether an hour has every model input.

    Only the inputs that can be missing are tested, so a reader of a few columns does not pay for
    the others.
    """
    return _all_not_null([f"load_lag_{max(LAGS)}h", *WEATHER_MEASURES, *SCALED_COLUMNS])


def filter_complete_rows(described: DataFrame) -> DataFrame:
    """The hours that have every model input."""
    return described.filter(is_complete())


def build_feature_table(
    described: DataFrame, encodings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Finish hours that have their history, momentum, calendar, weather and capacities."""
    waves = {}
    for name, (column, period) in _CYCLICAL_FEATURES.items():
        waves[f"{name}_sin"], waves[f"{name}_cos"] = encode_cyclical(column, period)
    derived = {
        "hour_x_weekend": "if(is_weekend, hour_sin, 0)",
        "is_cold": f"temperature_c < {literal(settings.cold_below_c)}",
    }
    encoded = join_stations(filter_complete_rows(described), encodings)
    return select_columns(with_columns(encoded, waves), FEATURES_SCHEMA, derived)


def feature_funnel(
    joined: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    place: Callable[[DataFrame], DataFrame] = lambda hours: hours,
) -> DataFrame:
    """One row that follows the weather-joined hours to the feature table, step by step.

    ``place`` partitions the hours once their weather and capacities are reduced to flags. It may
    add a ``load_cap`` that is already known.
    """
    known = {
        "has_weather": _all_not_null(WEATHER_MEASURES),
        "has_capacity": _all_not_null(SCALED_COLUMNS),
    }
    placed = place(with_columns(joined, known))
    cap = f"{_load_cap_expr(f'if({IS_MODELLED}, load_kwh_clean, NULL)', settings)} {STATION_UNBOUNDED_WINDOW} AS load_cap"
    hours = placed.selectExpr(
        "load_kwh_clean",
        "is_dr_event",
        *known,
        f"sum(int({IS_MODELLED})) {STATION_ORDERED_WINDOW} > {max(LAGS)} AS has_history",
        "load_cap" if "load_cap" in placed.columns else cap,
    )
    steps = {
        "without_load": "load_kwh_clean IS NOT NULL",
        "in_event": "NOT is_dr_event",
        "without_history": "has_history",
        "without_weather": "has_weather",
        "without_capacity": "has_capacity",
    }
    counts, passed = {"rows_in": "count(*)"}, "true"
    for name, requirement in steps.items():
        counts[f"dropped_{name}"] = f"count_if({passed} AND NOT ({requirement}))"
        passed += f" AND {requirement}"
    counts["rows_out"] = f"count_if({passed})"
    counts["values_capped"] = f"count_if({IS_MODELLED} AND load_kwh_clean > load_cap)"
    return hours.selectExpr(*named(counts))


def _load_cap_expr(load: str, settings: Settings) -> str:
    fitted = f"if({_fit_condition(settings)}, {load}, NULL)"
    return f"percentile({fitted}, {literal(settings.cap_quantile)})"


def _all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _fit_condition(settings: Settings) -> str:
    return is_training(settings) if settings.fit_on_training_only else "true"
