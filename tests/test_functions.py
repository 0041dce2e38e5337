"""Tests for scalar SQL expressions. The malformed values are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from loadloom.functions import binning, clock, parsing, text
from loadloom.functions.literals import is_in, literal
from loadloom.sources.tables import literal_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts an expression's result for each value of column x."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(
        expression: str, cases: dict, data_type: str = "string"
    ) -> None:
        df = literal_table(spark, [(value,) for value in cases], {"x": data_type})
        assert dict(df.selectExpr("x", expression).collect()) == cases

    return assert_expression


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        " 1.5 ": 1.5,
        "+0.75": 0.75,
        ".5": 0.5,
        "2.": 2.0,
        "1.25e0": 1.25,
        "-3": -3.0,
    }
    invalid = [
        "",
        "-",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1.5kWh",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "１",
        None,
    ]
    check(parsing.parse_number("x"), valid | dict.fromkeys(invalid))


def test_parse_integer_requires_whole_number_in_type_range(check):
    cases = {
        "3.0": 3,
        "1e2": 100,
        "2.5": None,
        "32767": 32767,
        "32768": None,
        "2+1": None,
    }
    check(parsing.parse_integer("x", "smallint"), cases)


def test_parse_integer_preserves_precision_of_long_ids(check):
    cases = {
        "9007199254740993": 9007199254740993,
        "5.000003246E9": 5000003246,
        "1e19": None,
    }
    check(parsing.parse_integer("x"), cases)


def test_parse_compact_date_accepts_only_valid_dates(check):
    invalid = [
        "20210230",
        "20211301",
        "00000000",
        "00000101",
        "2021-01-01",
        "2021011",
        "20210101\n",
    ]
    check(
        parsing.parse_compact_date("x"),
        {" 20240229 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_time_labels_are_normalized_and_converted_to_minutes(check):
    label = parsing.normalize_time_label("x")
    check(
        label,
        {" `0:0 ": "00:00", "7:5:00": "07:05", "24:00": "24:00", "total": "total"},
    )
    minutes = {
        "`23:45": 1425,
        "1:5:x:y": 65,
        "24:00": None,
        "1:60": None,
        "001:00": None,
        "": None,
    }
    check(parsing.minute_of_day(label), minutes)


def test_title_case_matches_python(check):
    raw_values = [
        "24h hire-a-van",
        "\u3000MORAE-SI\t",
        "7kw o'neil",
        " café (b) ii",
        "가a나 😀x",
        " ",
    ]
    cases = {value: value.strip().title() for value in raw_values}
    check(text.title_case(text.strip_space("x")), cases | {None: None})


def test_event_hours_are_truncated_toward_zero(check):
    cases = {
        "13.75": datetime(2021, 3, 14, 13),
        "2": datetime(2021, 3, 14, 2),
        "24": datetime(2021, 3, 15),
        "-0.5": datetime(2021, 3, 14),
        "-1": datetime(2021, 3, 13, 23),
        "13:00": None,
        "32768": None,
    }
    check(clock.event_timestamp("'20210314.0'", "x"), cases)


def test_local_time_and_floor_hour(check):
    local_time = clock.to_local_time("x", "Asia/Seoul")
    check(local_time, {1609426800: datetime(2021, 1, 1)}, "bigint")
    check(
        clock.floor_hour(local_time), {1615656600: datetime(2021, 3, 14, 2)}, "bigint"
    )


def test_calendar_parts(check):
    parts = f"struct({', '.join(clock.calendar_parts('x').values())})"
    cases = {
        datetime(2022, 1, 1, 5): (5, 5, True, 1, "winter", 2022),
        datetime(2021, 11, 29, 23): (23, 0, False, 11, "fall", 2021),
        datetime(2021, 12, 1): (0, 2, False, 12, "winter", 2021),
    }
    check(parts, cases, "timestamp_ntz")


def test_cyclical_encoding_round_trips_and_has_exact_zeros(check):
    sine, cosine = clock.encode_cyclical("x", 24)
    check(
        clock.decode_cyclical(sine, cosine, 24),
        {hour: hour for hour in range(24)},
        "int",
    )
    check(sine, {0: 0.0, 6: 1.0, 12: 0.0}, "int")


def test_binning_boundary_values(check):
    check(
        binning.demand_level("x"),
        {0.0: 0, 0.1: 1, 5.0: 2, 20.0: 3, None: None},
        "double",
    )
    check(
        binning.bin_index("x", [0, 1, math.inf]),
        {0.0: None, 1.0: 0, 1.5: 1, None: None},
        "double",
    )
    check(
        binning.clip("x", 0, 10),
        {-1.0: 0.0, 3.0: 3.0, 11.0: 10.0, None: None},
        "double",
    )
    check(binning.argmax(["1", "x", "2"]), {0: 2, 2: 1, 3: 1}, "int")


def test_literals_handle_special_characters_and_empty_lists(check):
    special_chars = "it's a \\ and a \\'"
    check(f"x = {literal(special_chars)}", {special_chars: True, "other": False})
    check(is_in("x", []), {"anything": False})
