"""Check reports on small synthetic datasets against hand-calculated values."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pytest import approx

from loadloom.evaluation import regression
from loadloom.functions.clock import calendar_parts
from loadloom.operators import (
    cleaning,
    features,
    hourly,
    readings,
    splits,
    station_usage,
    usage,
    weather,
)
from loadloom.operators.shaping import with_columns
from loadloom.schemas import STATION_HOUR_KEY_SCHEMA
from loadloom.sources.tables import literal_table
from tests.builders import make_hourly_range, make_meter_file_row, make_input_df
from tests.compare import to_sorted_tuples

FRIDAY_9, FRIDAY_10 = make_hourly_range("2021-12-31 09:00", 2)
SATURDAY_9, SATURDAY_10 = make_hourly_range("2022-01-01 09:00", 2)
MONDAY_9AM = datetime(2022, 6, 6, 9)


def make_station_hours_df(spark, rows: list[tuple], **column_types: str):
    return literal_table(spark, rows, STATION_HOUR_KEY_SCHEMA | column_types)


@pytest.fixture(scope="module")
def cleaned(spark):
    """Return cleaned hourly loads for two stations.

    Station 1 has two metered DR events and one unmetered event. Station 2 has an outlier.
    """
    rows = [
        (1, FRIDAY_9, 2.0, None),
        (1, SATURDAY_9, 4.0, None),
        (1, MONDAY_9AM, 9.0, 5.0),
        (1, FRIDAY_10, 1.0, 2.0),
        (1, SATURDAY_10, None, 7.0),
        (2, FRIDAY_9, 0.0, None),
        (2, MONDAY_9AM, 1.0, None),
        (2, SATURDAY_9, 99.0, None),
    ]
    hourly_df = make_station_hours_df(
        spark, rows, load_kwh_clean="double", dr_performance_kwh_hourly="double"
    )
    derived_columns = {
        "is_dr_event": "dr_performance_kwh_hourly IS NOT NULL",
        "imputed_ffill": "false",
        "load_flag_outlier": "load_kwh_clean <=> 99",
        "is_holiday": "false",
        "business_type": "if(customer_id = 1, 'Depot', NULL)",
        "public_private": "'Public'",
        "city": "'Town'",
        "contract_power_kw": "if(customer_id = 1, 50d, 7d)",
        "total_quantity": "1",
        "charger_50kw": "0",
    }
    return with_columns(hourly_df, derived_columns | calendar_parts("timestamp_hour"))


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, FRIDAY_9, 4.0, 1.0),
        (1, SATURDAY_9, 0.0, 1.0),
        (2, FRIDAY_10, 6.0, 9.0),
    ]
    rows += [(2, SATURDAY_9, 8.0, 7.0), (3, FRIDAY_9, 1.0, 1.0)]
    return make_station_hours_df(spark, rows, target="double", predicted="double")


@pytest.fixture(scope="module")
def landed_weather(spark):
    """Return parsed hourly weather for two cities.

    Harun-Si has three hours spanning local midnight, one of them revised by a later payload,
    and an isolated reading after a one-day gap. Morae-Si has a single reading.
    """

    def make_payload(
        payload_id: int, city: str, hour: int, temperatures: list, precipitation: list
    ) -> dict:
        start_epoch = int(datetime(2022, 1, 31, tzinfo=UTC).timestamp()) + 3600 * (
            hour - 9
        )
        period = {
            "start_epoch": start_epoch,
            "end_epoch": start_epoch + 3600 * len(temperatures),
        }
        values = {
            "temperature_c": temperatures,
            "precipitation_mm": precipitation,
            "step_seconds": 3600,
        }
        return {"payload_id": payload_id, "city": city, **period, **values}

    payloads = [
        make_payload(1, "Harun-Si", 22, [1.0, 2.0, math.nan], [0.5, 4.0, 0.0]),
        make_payload(2, "Harun-Si", 23, [5.0], []),
        make_payload(3, "Harun-Si", 72, [7.0], [2.0]),
        make_payload(4, "Morae-Si", 22, [10.0], [0.0]),
    ]
    return weather.parse_hourly_weather(
        make_input_df(spark, "weather_payloads", payloads)
    )


def test_dr_records_are_aggregated_by_hour(spark):
    records = [
        (1, "20220101", "9", "1.5"),
        (1, "20220101.0", "9.9", "-0.5"),
        (1, "20211231", "24", "pending"),
        (1, "20220230", "9", "1"),
        (None, "20220101", "9", "1"),
    ]
    hourly_df = hourly.aggregate_dr_records(make_input_df(spark, "dr_records", records))
    assert to_sorted_tuples(hourly_df) == [
        (1, datetime(2022, 1, 1), 0, 1),
        (1, SATURDAY_9, 1, 2),
    ]


def test_rejects_list_first_reason_for_dropped_lines_and_all_for_partially_invalid_lines(
    spark,
):
    files_df = make_input_df(
        spark,
        "load_files",
        [make_meter_file_row(1, "d,0:00,24:00"), make_meter_file_row(2, None)],
    )
    lines = [
        (1, 1, 3, "20220101,x,,7,8"),
        (1, 1, 4, "20220101"),
        (1, 1, 5, "20220230,x"),
    ]
    lines += [(1, 2, 6, "junk"), (9, 2, 7, "junk")]
    participants_df = make_input_df(spark, "participants", [(1,)])
    rejects_df = readings.summarise_rejects(
        make_input_df(spark, "load_days", lines), files_df, participants_df
    )
    assert to_sorted_tuples(rejects_df, "line_no", "reason", "cells") == [
        *[(3, "bad_label", 1), (3, "bad_value", 1), (3, "surplus_fields", 2)],
        *[(4, "bad_label", 1), (4, "short_line", 2)],
        *[(5, "bad_date", None), (6, "no_header", None), (7, "no_metadata", None)],
    ]


def test_loads_are_clipped_to_contract_power_per_quarter_hour(spark):
    files_df = make_input_df(
        spark, "load_files", [make_meter_file_row(1, "d,0:00,0:15,1:00,1:10,2:00")]
    )
    lines_df = make_input_df(
        spark, "load_days", [(n, 1, n, "20220101,3,1,1.5,1.5,") for n in (1, 2, 3)]
    )
    contract_power_df = spark.createDataFrame(
        [(1, 8.0), (2, 0.0)], "customer_id long, contract_power_kw double"
    )
    clipped_df = cleaning.clip_to_contract_power(
        readings.aggregate_quarter_loads(lines_df, files_df), contract_power_df
    )
    assert [row[:1] + row[2:] for row in to_sorted_tuples(clipped_df)] == [
        *[
            (1, 4, 8, 1, 1, True, 3),
            (1, 3, 8, 1, 1, True, 2),
            (1, None, 8, 0, 0, False, None),
        ],
        *[
            (2, 4, 0, 0, 0, False, 4),
            (2, 3, 0, 0, 0, False, 3),
            (2, None, 0, 0, 0, False, None),
        ],
    ]


def test_calendar_reports_include_empty_segments(cleaned):
    baseline_df = usage.filter_baseline_hours(cleaned)
    profile = {
        row.segment: (row.hours, row.mean_kwh)
        for row in usage.calendar_profile(baseline_df).collect()
    }
    assert profile == dict.fromkeys(
        "Tue Wed Thu Sun spring fall".split(), (0, None)
    ) | {
        **{"Mon": (1, 1), "Fri": (2, 1), "Sat": (1, 4)},
        **{"winter": (3, 2), "summer": (1, 1)},
    }
    assert to_sorted_tuples(usage.day_type_contrast(baseline_df)) == [
        ("holiday", 0, None, 4, 1.75, None),
        ("weekend", 1, 4, 3, 1, 4),
    ]
    assert to_sorted_tuples(
        usage.segmented_profiles(baseline_df), "segment", "hour", "mean_kwh"
    ) == [
        *[("2021", 9, 1), ("2022", 9, 2.5), ("summer", 9, 1)],
        *[("weekday", 9, 1), ("weekend", 9, 4), ("winter", 9, 2)],
    ]
    expected_trend = [
        (date(2021, 12, 1), 2, 1),
        (date(2022, 1, 1), 1, 4),
        (date(2022, 6, 1), 1, 1),
    ]
    assert to_sorted_tuples(usage.monthly_trend(baseline_df)) == expected_trend
    assert to_sorted_tuples(usage.year_over_year(baseline_df)) == [
        (2021, 2, 1, None),
        (2022, 2, 2.5, 150),
    ]


def test_station_reports(cleaned):
    stats_df = station_usage.station_stats(usage.filter_baseline_hours(cleaned))
    assert [row[:7] for row in to_sorted_tuples(stats_df)] == [
        (1, 2, 3, 3, approx(2**0.5), 4, False),
        (2, 2, 0.5, 0.5, approx(0.5**0.5), 1, True),
    ]
    ranking_df = station_usage.station_ranking(stats_df, n=1)
    assert to_sorted_tuples(ranking_df, "side", "customer_id") == [
        ("bottom", 2),
        ("top", 1),
    ]
    spread = to_sorted_tuples(
        station_usage.station_group_spread(stats_df),
        "segment",
        "stations",
        "median_kwh",
    )
    assert spread == [("Depot", 1, 3), ("Town", 2, 1.75), ("all", 2, 1.75)]
    assert to_sorted_tuples(station_usage.capacity_correlation(stats_df)) == [
        ("contract_power_kw", 2, approx(1)),
        ("total_quantity", 2, None),
    ]


def test_weather_reports_use_latest_record_per_hour_and_include_missing_days(
    landed_weather,
):
    harun_df = landed_weather.filter("city = 'Harun-Si'")
    assert [
        row[1:]
        for row in to_sorted_tuples(
            harun_df, "timestamp_hour", "temperature_c", "is_raining"
        )
    ] == [*[(1, True), (5, False), (None, False), (7, True)]]
    daily_rows = to_sorted_tuples(
        weather.aggregate_daily_weather(harun_df),
        "weather_date",
        "hours",
        "mean_temperature_c",
    )
    assert [row[1:] for row in daily_rows] == [(2, 3), (1, None), (0, None), (1, 7)]
    assert [
        row[1:] for row in to_sorted_tuples(weather.aggregate_monthly_rain(harun_df))
    ] == [
        (date(2022, 1, 31), 1, 0.5),
        (date(2022, 2, 28), 2, 2),
    ]
    assert to_sorted_tuples(weather.compute_city_temperature_gap(landed_weather)) == [
        (date(2022, 1, 31), 3, 10, -7, -7)
    ]
    pivoted_df = weather.pivot_weather_by_city(landed_weather).filter(
        "hour(timestamp_hour) >= 22"
    )
    assert to_sorted_tuples(pivoted_df, "harun_temperature_c", "morae_is_raining") == [
        (1, 0),
        (5, None),
    ]


def test_temperature_check_fails_for_city_wrongly_joined_to_default_weather(
    spark, landed_weather
):
    matched_ts = datetime(2022, 1, 31, 22)
    unmatched_ts = datetime(2030, 1, 1)
    rows = [
        (1, matched_ts, None, 1.0),
        (1, unmatched_ts, None, None),
        (2, matched_ts, "Morae-Si", 1.0),
    ]
    rows += [(3, matched_ts, "Morae-Si", 10.0), (4, matched_ts, "Morae-Si", None)]
    joined_df = make_station_hours_df(
        spark, rows, city="string", temperature_c="double"
    )
    assert to_sorted_tuples(
        weather.check_city_temperatures(joined_df, landed_weather)
    ) == [
        ("Morae-Si", "Morae-Si", 3, 5.5, 2, 2, "fail", matched_ts, 1),
        ("unknown", "Harun-Si", 2, 1, 0, 0, "pass", matched_ts, 1),
    ]


def test_load_cap_uses_interpolated_quantile(spark):
    rows = [
        (1, *reading)
        for reading in zip(make_hourly_range("2022-01-01", 4), (1.0, 2.0, 3.0, 10.0))
    ]
    capped_df = features.cap_load(
        make_station_hours_df(spark, rows, load_kwh_clean="double")
    )
    assert [target for (target,) in to_sorted_tuples(capped_df, "target")] == approx(
        [1, 2, 3, 9.895]
    )


def test_class_weights_are_computed_from_fit_split(spark):
    rows = [("fit", level) for level in (0, 0, 0, 1, 1, 2, 2, 3)] + [("test", 3)] * 5
    balance_df = splits.class_balance(
        spark.createDataFrame(rows, "split_name string, demand_level int")
    )
    columns = ("demand_level", "hours", "share", "class_weight")
    assert to_sorted_tuples(balance_df.filter("split_name = 'test'"), *columns) == [
        *[(0, 0, 0, approx(2 / 3)), (1, 0, 0, 1), (2, 0, 0, 1), (3, 5, 1, 2)]
    ]
    assert (
        to_sorted_tuples(balance_df.filter("split_name = 'validation'"), "share")
        == [(None,)] * 4
    )


def test_error_reports_break_ties_by_station(scored):
    assert to_sorted_tuples(regression.error_by_time(scored)) == [
        *[("day_of_week", 4, 3, 2, 0), ("day_of_week", 5, 2, 1, 0)],
        *[("hour", 9, 4, 1.25, 0.75), ("hour", 10, 1, 3, -3)],
    ]
    assert to_sorted_tuples(regression.error_by_station(scored, top=1)) == [
        *[(1, 2, 2, 1, True, 2), (2, 2, 2, 2, False, 2), (3, 1, 0, 3, False, 2)]
    ]
    worst_df = regression.worst_predictions(scored, n=3)
    assert to_sorted_tuples(
        worst_df, "error_rank", "customer_id", "residual", "is_weekend"
    ) == [*[(1, 1, 3, False), (2, 2, -3, False), (3, 1, -1, True)]]
    traces_df = regression.representative_traces(scored, hours=1)
    assert to_sorted_tuples(
        traces_df, "usage_band", "customer_id", "timestamp_hour", "station_mean_kwh"
    ) == [
        *[
            ("high", 2, SATURDAY_9, 7),
            ("low", 3, FRIDAY_9, 1),
            ("median", 1, SATURDAY_9, 2),
        ]
    ]
