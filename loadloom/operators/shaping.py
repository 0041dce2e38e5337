"""Helpers for aliasing column expressions and building fixed-shape reports that keep empty groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr

from loadloom.functions.literals import literal
from loadloom.schemas import Schema
from loadloom.sources.tables import literal_table

FLEET_SEGMENT = "all"

# SQL expressions keyed by column name.
ColumnExprs = Mapping[str, str]
# Column expressions for each report row, keyed by row label.
CaseExprs = Mapping[str | int, ColumnExprs]


def named(exprs: ColumnExprs) -> list[str]:
    """Alias each expression with its column name, for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in exprs.items()]


def with_columns(df: DataFrame, exprs: ColumnExprs) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return df.withColumns(
        {name: expr(expression) for name, expression in exprs.items()}
    )


def select_columns(
    df: DataFrame, columns: Iterable[str], derived: ColumnExprs
) -> DataFrame:
    """Select ``columns`` in order, computing those in ``derived`` and passing the rest through."""
    return df.selectExpr(*named({name: derived.get(name, name) for name in columns}))


def stack(tables: Mapping[str | int, DataFrame], label: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in the ``label`` column."""
    labelled = [
        table.selectExpr(f"{literal(name)} AS {label}", "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def aggregate(data: DataFrame | GroupedData, agg_exprs: ColumnExprs) -> DataFrame:
    """Apply named aggregate expressions to a DataFrame or grouped data."""
    return data.agg(*map(expr, named(agg_exprs)))


def aggregate_for_report(
    df: DataFrame, keys: Sequence[str], agg_exprs: ColumnExprs
) -> DataFrame:
    """Aggregate by ``keys`` and sort within partitions, so single-partition reports are fully sorted."""
    return aggregate(df.groupBy(*keys), agg_exprs).sortWithinPartitions(*keys)


def unpivot_expr(label: str, cases: CaseExprs) -> str:
    """Build a SQL generator that emits one row per case, with its key in ``label`` and its columns."""
    return f"inline({_cases_array_expr(label, cases)})"


def aggregate_cases(df: DataFrame, label: str, cases: CaseExprs) -> DataFrame:
    """Compute one row of aggregates per case in a single pass, even if the input is empty."""
    return df.selectExpr(f"{_cases_array_expr(label, cases)} AS cases").selectExpr(
        "inline(cases)"
    )


def explode_segments(
    df: DataFrame, segments: ColumnExprs, segment_col: str = "segment"
) -> DataFrame:
    """Explode each row into one row per ``dimension``, with its segment in that dimension."""
    cases = {
        dimension: {segment_col: segment} for dimension, segment in segments.items()
    }
    return df.selectExpr("*", unpivot_expr("dimension", cases))


def aggregate_by_hour_and_weekday(
    hourly: DataFrame, agg_exprs: ColumnExprs
) -> DataFrame:
    """Aggregate separately by hour of day and by day of week, keyed by ``dimension`` and ``slot``."""
    slot_exprs = {
        "hour": "hour(timestamp_hour)",
        "day_of_week": "weekday(timestamp_hour)",
    }
    return aggregate_for_report(
        explode_segments(hourly, slot_exprs, "slot"), ["dimension", "slot"], agg_exprs
    )


def rollup_segments_expr(category: str) -> str:
    """Build a SQL generator that emits the 'all' segment and, if non-null, the row's category."""
    segments_expr = f"array('{FLEET_SEGMENT}', {category})"
    return f"explode(slice({segments_expr}, 1, nvl2({category}, 2, 1))) AS segment"


def fill_grid(
    aggregated: DataFrame,
    grid: Sequence[Sequence],
    schema: Schema,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per grid cell. Unmatched cells get 0 in ``zero_fill_cols`` and null elsewhere.

    ``aggregated`` must be grouped by the grid's keys, which keeps it small enough to broadcast.
    """
    join_keys = [name for name in schema if name in aggregated.columns]
    joined = literal_table(aggregated.sparkSession, grid, schema).join(
        broadcast(aggregated), join_keys, "left"
    )
    fill_exprs = {name: f"coalesce({name}, 0)" for name in zero_fill_cols}
    return select_columns(joined, [*schema, *aggregated.columns], fill_exprs)


def _cases_array_expr(label: str, cases: CaseExprs) -> str:
    struct_fields = (
        ", ".join(named({label: literal(case), **exprs}))
        for case, exprs in cases.items()
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in struct_fields) + ")"
