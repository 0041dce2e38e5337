"""Tests for parsing and cleaning raw meter data. All readings are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from loadloom import Settings
from loadloom.fleet import Fleet
from loadloom.operators import cleaning, readings, stations
from loadloom.schemas import BUILD_SUMMARY_SCHEMA, STATION_HOUR_KEY_SCHEMA
from loadloom.sources.tables import literal_table
from loadloom.plans import quality
from tests.builders import make_hourly_range, make_input_df
from tests.compare import assert_same_rows, to_sorted_tuples


def repaired(spark, *series: list):
    """Run ``clean_loads`` on one hourly load series per station."""
    rows = [
        (station, hour, load, 0 if load is None else 4, False)
        for station, loads in enumerate(series)
        for hour, load in zip(
            make_hourly_range("2022-01-01", len(loads)), loads, strict=True
        )
    ]
    load_schema = {
        "load_kwh_hourly": "double",
        "observed_quarters": "int",
        "is_dr_event": "boolean",
    }
    return cleaning.clean_loads(
        literal_table(spark, rows, STATION_HOUR_KEY_SCHEMA | load_schema)
    )


def values(hourly_df, column: str) -> list:
    return [
        row[-1] for row in to_sorted_tuples(hourly_df, *STATION_HOUR_KEY_SCHEMA, column)
    ]


def test_hourly_aggregation_preserves_total_energy_and_reading_counts(
    spark, odd_dir, like_a_cluster
):
    fleet = Fleet(spark, odd_dir)
    readings_df = readings.parse_quarter_hour_readings(fleet.lines, fleet.files)
    timestamped_energy_expr = "sum(load_kwh) FILTER (WHERE reading_ts IS NOT NULL)"
    assert to_sorted_tuples(
        fleet.tallies, "sum(readings)", "sum(observed_quarters)", "sum(load_kwh_hourly)"
    ) == to_sorted_tuples(
        readings_df, "count(*)", "count(load_kwh)", timestamped_energy_expr
    )


@pytest.mark.parametrize("limit", ["_BROADCAST_HEADERS", "_BROADCAST_HEADER_LENGTH"])
def test_hourly_aggregates_are_unchanged_when_headers_exceed_broadcast_limits(
    spark, odd_dir, monkeypatch, limit
):
    expected = Fleet(spark, odd_dir).tallies
    monkeypatch.setattr(readings, limit, 4)
    assert_same_rows(Fleet(spark, odd_dir).tallies, expected)


@pytest.mark.parametrize(
    ("participants", "locations", "message"),
    [
        ([(1,), (1,)], [], "participant sheet repeats station 1"),
        ([(1,)], [(2,), (2,)], "location sheet repeats station 2"),
        ([(None,)], [], "participant sheet has a row without"),
        ([(1,)], [(None,)], "location sheet has a row without"),
    ],
)
def test_duplicate_or_null_station_ids_raise(spark, participants, locations, message):
    metadata_df = stations.build_station_metadata(
        make_input_df(spark, "participants", participants),
        make_input_df(spark, "station_locations", locations),
    )
    with pytest.raises(Exception, match=message):
        metadata_df.collect()


def test_limit_stations_selects_in_file_name_order(spark):
    lines = make_input_df(
        spark, "load_days", [(station, 1, 3, "") for station in (2, 10, 1, 1, 30)]
    )
    assert to_sorted_tuples(readings.limit_stations(lines, 2), "customer_id") == [
        (1,),
        (1,),
        (10,),
    ]


def test_seventy_percent_missing_is_unusable(spark):
    start = datetime(2022, 3, 10)
    end = datetime(2022, 3, 19, 23, 45)
    rows = [
        (missing, 960, 0, missing, 0.0, 0, 0, start, end)
        for missing in (671, 672, 5000)
    ]
    summary = literal_table(
        spark, [*rows, (9999, 1, 0, 1, 1.0, 0, 0, None, None)], BUILD_SUMMARY_SCHEMA
    )
    quality_df = cleaning.compute_station_quality(summary)
    assert to_sorted_tuples(
        quality_df, "customer_id", "active_days", "in_period_missing_ratio", "usable"
    ) == [
        (671, 10, 671 / 960, True),
        (672, 10, 0.7, False),
        (5000, 10, 1.0, False),
        (9999, None, None, False),
    ]


def test_forward_fill_respects_limit_and_station_boundaries(spark):
    cleaned_df = repaired(spark, [1.0, None, None, None, None, 2.0], [None, 3.0])
    assert values(cleaned_df, "load_kwh_clean") == [1, 1, 1, 1, None, 2, None, 3]
    assert values(cleaned_df, "int(imputed_ffill)") == [0, 1, 1, 1, 0, 0, 0, 0]


def test_forward_filled_negative_loads_are_clipped_to_zero(spark):
    cleaned_df = repaired(spark, [None, -2.0, None])
    assert values(cleaned_df, "load_kwh_clean") == [None, 0, 0]
    assert values(cleaned_df, "load_flag_negative_corrected") == [False, True, True]


def test_outlier_flags(spark):
    cleaned_df = repaired(
        spark, [1.0, 2, 3, 10], [0.0] * 19 + [100], [5.0], [0.1] * 30, [None]
    )
    flagged_df = cleaning.flag_outliers(cleaned_df).filter(
        "NOT (load_flag_outlier <=> false)"
    )
    flag_columns = ["load_flag_outlier_zscore", "load_flag_outlier_iqr"]
    assert to_sorted_tuples(flagged_df, "load_kwh_clean", *flag_columns) == [
        (10, False, True),
        (100, True, True),
    ]


def test_settings_control_station_filtering(spark, odd_dir):
    def get_station_ids(**settings) -> set[int]:
        cleaned_df = Fleet(spark, odd_dir, Settings(**settings)).repaired
        return {
            row.customer_id
            for row in cleaned_df.select("customer_id").distinct().collect()
        }

    residential_id, default_ids = 3, get_station_ids()
    assert residential_id not in default_ids
    assert get_station_ids(
        keep_residential=True, excluded_stations=(0, 5)
    ) == default_ids - {0, 5} | {residential_id}


def test_station_without_load_is_reported_with_null_metered_period(spark, odd_dir):
    quality_df = quality.metered_period_quality(spark, odd_dir)
    assert to_sorted_tuples(quality_df, "customer_id") == to_sorted_tuples(
        quality.station_quality(spark, odd_dir), "customer_id"
    )
    assert to_sorted_tuples(quality_df.filter("customer_id = 10")) == [
        (10, 1.0, None, None, None, None, False, False)
    ]
