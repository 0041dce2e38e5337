"""Global ranking and positional lookups that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from loadloom.operators.shaping import ColumnExprs, aggregate, unpivot_expr
from loadloom.sources.storage import materialize

# Up to this row count (checked up front), a single-task sort is faster than a distributed one.
ONE_TASK_ROWS = 100_000


class RangePartitionedRows:
    """Rows range-partitioned by a sort order, for ranking within each group.

    Only the range sizes are combined in a single task. A row's position is the total size of the
    preceding ranges plus its position within its own range. The ranges are materialized so they
    stay stable across task retries. The sort order must have no ties within a group, and group
    keys must not be null.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        by: Sequence[str] = (),
        weight: str = "1",
    ):
        """Materialize ``df`` so it is evaluated once. Each row occupies ``weight`` positions."""
        self._columns = df.columns
        self._order = list(order_by)
        self._weight = weight
        self._is_grouped = bool(by)
        self.by = list(by) or ["_whole"]
        materialized = materialize(df.selectExpr("*", "0 AS _whole"))
        self._is_one_range = materialized.count() <= ONE_TASK_ROWS
        if self._is_one_range:
            self.rows = materialized.coalesce(1)
        else:
            partitioned = materialized.repartitionByRange(*by, *order_by)
            self.rows = materialize(
                partitioned.selectExpr("*", "spark_partition_id() AS _range")
            )

    def ranked(self, name: str) -> DataFrame:
        """Return all rows with their one-based rank within the group in column ``name``."""
        return self._located().selectExpr(*self._columns, f"_end AS {name}")

    def at(self, positions: ColumnExprs) -> DataFrame:
        """Return the rows at the given zero-based positions, sorting only ranges that contain one.

        Position expressions may reference ``total``, the group size. The result includes ``total``,
        ``position`` (the position's name) and ``offset`` (its offset within a weighted row).
        """

        def contains_any_position(start: str, end: str) -> str:
            return " OR ".join(
                f"{pos} >= {start} AND {pos} < {end}" for pos in positions.values()
            )

        row_start = f"(_end - {self._weight})"
        offsets = {
            name: {"offset": f"bigint({pos}) - {row_start}"}
            for name, pos in positions.items()
        }
        columns = dict.fromkeys([*self.by, *self._columns, "total"])
        return (
            self._located(in_ranges=contains_any_position("_start", "_start + _size"))
            .filter(contains_any_position(row_start, "_end"))
            .selectExpr(*columns, unpivot_expr("position", offsets))
            .filter(f"`offset` >= 0 AND `offset` < {self._weight}")
        )

    def joined_with(self, summary: DataFrame, keys: list[str]) -> DataFrame:
        """Join the rows to a summary that has one row per group, or per group and range.

        An ungrouped summary has at most one row per shuffle partition, so it is broadcast.
        """
        return self.rows.join(summary if self._is_grouped else broadcast(summary), keys)

    def _located(self, in_ranges: str = "true") -> DataFrame:
        """Return rows in the selected ranges with ``total`` and their exclusive end position, ``_end``."""
        partition_clause = f"PARTITION BY {', '.join(self.by)}"
        size_expr = f"sum({self._weight})"
        if self._is_one_range:
            df = self.rows.selectExpr(
                "*", f"{size_expr} OVER ({partition_clause}) AS total", "0 AS _start"
            )
            keys = self.by
        else:
            keys = [*self.by, "_range"]
            range_offsets = aggregate(
                self.rows.groupBy(*keys), {"_size": size_expr}
            ).selectExpr(
                "*",
                f"sum(_size) OVER ({partition_clause}) AS total",
                f"sum(_size) OVER ({partition_clause} ORDER BY _range) - _size AS _start",
            )
            df = self.joined_with(range_offsets.filter(in_ranges), keys)
        window = Window.partitionBy(*keys).orderBy(*self._order)
        running_total = expr(size_expr).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn("_end", col("_start") + running_total)


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
