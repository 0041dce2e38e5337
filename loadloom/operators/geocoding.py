"""Geocode stations against a gazetteer of ingested geocoder responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loadloom.functions.geo import island, web_mercator
from loadloom.functions.literals import literal
from loadloom.operators.cleaning import IS_BASELINE
from loadloom.operators.lanes import lookup
from loadloom.operators.shaping import (
    aggregate,
    aggregate_cases,
    select_columns,
    with_columns,
)
from loadloom.operators.statistics import Distribution
from loadloom.schemas import COORDINATES_SCHEMA
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.storage import materialize

GEOCODE_STATUSES = ("ok", "fallback_city", "failed")


def geocode(
    locations: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Geocode each station by exact address, falling back to its city.

    Both joins are salted because the keys are skewed: most stations are in a few cities, and many
    have a shared or missing address. Only unmatched stations are looked up by city.
    """
    places = gazetteer.dropna(subset=["lat", "lon"]).selectExpr(
        "place_query", "struct(lat, lon)"
    )
    city_query = f"city || ', ' || province || ', ' || {literal(settings.country)}"
    salted_lookup = partial(lookup, spread_by="customer_id", per_partition=8)
    stations = materialize(
        salted_lookup(locations, places.toDF("address", "at_address"), "address")
    )
    unmatched = with_columns(
        stations.filter("at_address IS NULL"), {"city_query": city_query}
    )
    by_city = salted_lookup(
        unmatched, places.toDF("city_query", "at_city"), "city_query"
    )
    by_address = stations.filter("at_address IS NOT NULL")
    geocoded = by_city.unionByName(by_address, allowMissingColumns=True)
    derived = {
        "lat": "coalesce(at_address, at_city).lat",
        "lon": "coalesce(at_address, at_city).lon",
        "geocode_status": "nvl2(at_address, 'ok', nvl2(at_city, 'fallback_city', 'failed'))",
    }
    return select_columns(geocoded, COORDINATES_SCHEMA, derived)


def count_by_status(coordinates: DataFrame) -> DataFrame:
    """Count stations per geocode status: address match, city fallback or failed."""
    cases = {
        status: {"stations": f"count_if(geocode_status = '{status}')"}
        for status in GEOCODE_STATUSES
    }
    return aggregate_cases(coordinates, "geocode_status", cases)


def find_stations_outside_bbox(
    coordinates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return geocoded stations outside the service area's bounding box. Edges count as inside."""
    lat, lon = col("lat"), col("lon")
    in_bbox = lat.between(*settings.service_lat) & lon.between(*settings.service_lon)
    return coordinates.filter(~in_bbox).select(
        "customer_id", "address", lat, lon, "geocode_status"
    )


def station_map(
    cleaned: DataFrame, coordinates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region, map coordinates and mean baseline load of each geocoded station.

    ``main_p95_kwh`` is the upper limit for the map's colour scale, so outliers do not compress it.
    """
    agg_exprs = {"mean_kwh": f"avg(load_kwh_clean) FILTER (WHERE {IS_BASELINE})"}
    points = coordinates.selectExpr(
        "customer_id", "lat", "lon", f"{island('lat', 'lon', settings)} AS island"
    )
    mean_loads = aggregate(cleaned.groupBy("customer_id"), agg_exprs)
    stations = materialize(mean_loads.join(points.dropna(), "customer_id"))
    island_counts = aggregate(
        stations.groupBy("island"), {"island_stations": "count(*)"}
    )
    main_distribution = Distribution(stations.filter("island = 'main'"), "mean_kwh")
    x, y = web_mercator("lat", "lon")
    return (
        stations.join(broadcast(island_counts), "island")
        .selectExpr(
            *points.columns, "island_stations", f"{x} AS x_m", f"{y} AS y_m", "mean_kwh"
        )
        .withColumn("main_p95_kwh", main_distribution.quantiles({"p95": 0.95}).scalar())
    )
