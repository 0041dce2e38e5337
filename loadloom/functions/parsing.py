"""Strict parsers for string fields. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from loadloom.functions.literals import literal

# Spark's own cast is more lenient: it also accepts 'NaN', 'inf', '1d' and hexadecimal floats.
_DECIMAL = literal(
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_PLAIN_CELLS = literal(r"\A[0-9.,-]*+\z")
_EIGHT_DIGIT_DATE = literal(r"\A *+((?!0000)[0-9]{8}) *+\z")
_LOOSE_TIME = literal(r"\A([0-9]{1,2}):([0-9]{1,2})(?::|\z)")
_CLOCK_TIME = literal(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z")
_LARGEST_EXACT_DOUBLE = 2**53


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating the input once.
    return f"nanvl(({value}) % double('inf'), NULL)"


def is_decimal(text: str) -> str:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return f"regexp_like({text}, {_DECIMAL})"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double."""
    return finite_or_null(f"if({is_decimal(text)}, try_cast({text} AS double), NULL)")


def has_plain_cells(line: str) -> str:
    """Check whether a CSV line's fields contain only digits, decimal points and minus signs."""
    return f"regexp_like({line}, {_PLAIN_CELLS})"


def parse_plain_number(text: str) -> str:
    """Parse a field from a line that passes ``has_plain_cells``.

    Equivalent to ``parse_number`` for these fields, where Spark's cast accepts only valid decimals.
    """
    return finite_or_null(f"try_cast({text} AS double)")


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse a whole number that fits the integer ``data_type``: '3.0' gives 3, '2.5' gives null."""
    as_double = f"try_cast({text} AS double)"
    as_integer = f"try_cast({as_double} AS {data_type})"
    if data_type == "bigint":
        via_decimal = f"try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)"
        as_integer = f"if(abs({as_double}) < {_LARGEST_EXACT_DOUBLE}, {as_integer}, {via_decimal})"
    return f"if({parse_number(text)} % 1 = 0, {as_integer}, NULL)"


def parse_as_type(text: str, data_type: str) -> str:
    """Parse a field as 'string', 'double' or an integer type."""
    if data_type == "string":
        return text
    return (
        parse_number(text) if data_type == "double" else parse_integer(text, data_type)
    )


def parse_compact_date(text: str) -> str:
    """Parse an eight-digit yyyymmdd string as a date, returning null for invalid dates."""
    digits = f"regexp_extract({text}, {_EIGHT_DIGIT_DATE}, 1)"
    return f"try_cast(regexp_replace({digits}, '(....)(..)(..)', '$1-$2-$3') AS date)"


def normalize_time_label(label: str) -> str:
    """Remove backticks and outer spaces, then format times as HH:MM. Other text passes through."""
    stripped = f"trim(replace({label}, '`', ''))"
    hour, minute = (
        f"lpad(regexp_extract({stripped}, {_LOOSE_TIME}, {n}), 2, '0')" for n in (1, 2)
    )
    return f"if(regexp_like({stripped}, {_LOOSE_TIME}), concat({hour}, ':', {minute}), {stripped})"


def minute_of_day(label: str) -> str:
    """Convert HH:MM to minutes since midnight; null for invalid labels like '24:00' or 'total'."""
    minutes = (
        f"try_cast(left({label}, 2) AS int) * 60 + try_cast(right({label}, 2) AS int)"
    )
    return f"if(regexp_like({label}, {_CLOCK_TIME}), {minutes}, NULL)"
