"""Clipping and binning expressions. Nulls propagate so that outages are not treated as idle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from loadloom.functions.literals import literal

# Demand level names and the thresholds between them, in hourly kWh.
LEVEL_NAMES = ("idle", "low", "medium", "high")
LEVEL_EDGES = (0.1, 5.0, 20.0)
LEVELS = range(len(LEVEL_NAMES))


def clip(value: str, low: float | None = None, high: float | None = None) -> str:
    """Clip a value to a lower bound, an upper bound or both."""
    cases = [
        f"WHEN {value} {operator} {literal(bound)} THEN {literal(bound)}"
        for operator, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return f"CASE {' '.join(cases)} ELSE {value} END"


def null_as_false(condition: str) -> str:
    """Coalesce a nullable condition to false."""
    return f"coalesce({condition}, false)"


def demand_level(load: str, edges: Sequence[float] = LEVEL_EDGES) -> str:
    """Map a load to its zero-based demand level. A load on a bin edge gets the higher level."""
    return "(" + " + ".join(f"int({load} >= {literal(edge)})" for edge in edges) + ")"


def bin_index(value: str, edges: Sequence[float]) -> str:
    """Return the zero-based index of the value's right-closed bin, or null if out of range."""
    cases = [
        f"WHEN {value} > {literal(low)} AND {value} <= {literal(high)} THEN {index}"
        for index, (low, high) in enumerate(pairwise(edges))
    ]
    return f"CASE {' '.join(cases)} END"


def argmax(values: Sequence[str]) -> str:
    """Return the zero-based index of the maximum value, choosing the first on ties."""
    values_sql = ", ".join(values)
    return f"int(array_position(array({values_sql}), greatest({values_sql})) - 1)"
