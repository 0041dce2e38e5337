"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, regexp_extract_all, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``. Also works inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def characters(text: Column) -> Column:
    """Split text into an array with one string per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def total(numbers: Column) -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
