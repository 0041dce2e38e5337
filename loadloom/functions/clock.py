"""Local timestamp arithmetic and calendar expressions.

All timestamps are ``timestamp_ntz``, and no expression here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from loadloom.functions.literals import literal
from loadloom.functions.parsing import parse_compact_date, parse_number, parse_integer

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SEASONS = ("winter", "spring", "summer", "fall")


def timestamp_literal(timestamp: str | datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal from a value such as '2022-07-01 00:00'."""
    return f"TIMESTAMP_NTZ {literal(str(timestamp))}"


def start_of_day(date: str) -> str:
    """Cast a date to a timestamp at midnight."""
    return f"cast({date} AS timestamp_ntz)"


def add_interval(timestamp: str, amount: str, unit: str) -> str:
    """Add a whole number of units ('hour', 'minute' or 'second') to a timestamp."""
    return f"({timestamp} + cast({amount} AS interval {unit}))"


def time_diff(start: str, end: str, unit: str) -> str:
    """Return the number of whole units ('hour' or 'day') from ``start`` to ``end``."""
    return f"int(cast({end} - {start} AS interval {unit}))"


def floor_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return add_interval(
        start_of_day(f"date({timestamp})"), f"hour({timestamp})", "hour"
    )


def year_month(timestamp: str) -> str:
    """Return the year and month of a date or timestamp as a yyyymm integer."""
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def from_epoch(amount: str, unit: str) -> str:
    """Convert a whole number of units since the Unix epoch to a timestamp."""
    return add_interval(timestamp_literal("1970-01-01"), amount, unit)


def to_local_time(epoch_seconds: str, time_zone: str) -> str:
    """Convert Unix epoch seconds to a local timestamp in the given time zone."""
    return f"convert_timezone('UTC', {literal(time_zone)}, {from_epoch(epoch_seconds, 'second')})"


def event_timestamp(date_text: str, hour_text: str) -> str:
    """Combine a yyyymmdd date and an hour offset into a timestamp.

    The offset is truncated toward zero: 13.75 is 13:00, and 24 is midnight of the next day.
    """
    date = parse_compact_date(f"string({parse_integer(date_text, 'int')})")
    return add_interval(
        start_of_day(date), f"try_cast({parse_number(hour_text)} AS smallint)", "hour"
    )


def is_weekend(timestamp: str) -> str:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return f"(weekday({timestamp}) >= {WEEKDAYS.index('Sat')})"


def season(month: str) -> str:
    """Map a month to its season name. Seasons last three months, and winter starts in December."""
    return f"array({', '.join(map(literal, SEASONS))})[({month}) % 12 div 3]"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Build named expressions for hour, weekday (Monday is 0), weekend flag, month, season, year."""
    return {
        "hour": f"hour({timestamp})",
        "day_of_week": f"weekday({timestamp})",
        "is_weekend": is_weekend(timestamp),
        "month": f"month({timestamp})",
        "season": season(f"month({timestamp})"),
        "year": f"year({timestamp})",
    }


def encode_cyclical(value: str, period: int) -> tuple[str, str]:
    """Encode a cyclical value as sine and cosine, so that hour 23 is adjacent to hour 0.

    Near-zero results are set to zero so that standardisation does not amplify floating-point error.
    """
    exprs = (f"{func}(2 * pi() * ({value}) / {period})" for func in ("sin", "cos"))
    sine, cosine = (f"if(abs({expr}) <= 1e-9, 0, {expr})" for expr in exprs)
    return sine, cosine


def decode_cyclical(sine: str, cosine: str, period: int) -> str:
    """Decode a sine and cosine pair to an integer from 0 to ``period - 1``."""
    return f"pmod(int(rint(atan2({sine}, {cosine}) * {period} / (2 * pi()))), {period})"
