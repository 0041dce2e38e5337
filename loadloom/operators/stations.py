"""Station metadata: one typed row per station, built from the participant and location sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.functions.binning import null_as_false
from loadloom.functions.parsing import parse_as_type
from loadloom.functions.text import strip_space, title_case
from loadloom.operators.shaping import aggregate, with_columns
from loadloom.schemas import LOCATION_ATTRIBUTES, PARTICIPANT_ATTRIBUTES, Schema

CATEGORY_COLUMNS = (
    "public_private",
    "business_type",
    "contract_type",
    "detailed_type",
    "province",
    "city",
)

# Above this station count, the full metadata table is never broadcast.
BROADCAST_STATIONS = 100_000

# Match the prefix only: a tariff with "residential" later in its name is not residential.
IS_RESIDENTIAL = null_as_false(
    f"{strip_space('contract_type')} RLIKE '(?i)^residential'"
)


def build_station_metadata(participants: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join participants to their locations, leaving text values unchanged.

    Evaluating the result fails if either sheet has a duplicate station or a row without a numeric
    id, since these would silently duplicate or drop that station's hourly rows.
    """
    return _require_unique_stations(
        participants, PARTICIPANT_ATTRIBUTES, "participant"
    ).join(
        _require_unique_stations(locations, LOCATION_ATTRIBUTES, "location"),
        "customer_id",
        "left",
    )


def standardise_categories(stations: DataFrame) -> DataFrame:
    """Trim and title-case the categorical columns so that variants of the same value match."""
    return with_columns(
        stations, {name: title_case(strip_space(name)) for name in CATEGORY_COLUMNS}
    )


def join_stations(
    hours: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row per station to hourly data that must be partitioned by station for a window.

    With a shuffle hash join, each task looks up only its own stations. This avoids broadcasting a
    table that grows with the fleet and, unlike a sort-merge join, preserves the time ordering for
    the next window.
    """
    return hours.join(stations.hint("shuffle_hash"), "customer_id", how)


def prepare_station_lookup(stations: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to materialized station metadata if it is too large to broadcast.

    Intended for joins to materialized hourly data, which Spark would otherwise sort in tasks sized
    from the data's much smaller compressed size.
    """
    return (
        stations.hint("shuffle_hash")
        if stations.count() > BROADCAST_STATIONS
        else stations
    )


def _require_unique_stations(
    sheet: DataFrame, attributes: Schema, name: str
) -> DataFrame:
    missing_id_error = (
        f"raise_error('The {name} sheet has a row without a numeric station id')"
    )
    duplicate_id_error = (
        f"raise_error('The {name} sheet repeats station ' || customer_id)"
    )
    validated_df = sheet.selectExpr(
        f"coalesce(customer_id, {missing_id_error}) AS customer_id", *attributes
    )
    attribute_exprs = {
        column: f"max({parse_as_type(column, dtype)})"
        for column, dtype in attributes.items()
    }
    stations = aggregate(
        validated_df.groupBy("customer_id"), {"copies": "count(*)", **attribute_exprs}
    )
    return stations.filter(f"if(copies = 1, true, {duplicate_id_error})").drop("copies")
