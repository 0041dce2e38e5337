"""Helpers for rendering Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def literal(value: str | float) -> str:
    """Render a string, integer or double literal. Floats are cast, as a bare 0.1 is a decimal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value!r}')" if isinstance(value, float) else str(int(value))


def is_in(expression: str, values: Iterable[str | float]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"({expression} IN ({values_sql}))" if values_sql else "false"
