"""Exact descriptive statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. That works for a single
station but does not scale to a fleet, so this module selects quantiles from sorted range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loadloom.functions.binning import clip
from loadloom.functions.literals import literal
from loadloom.operators.ordering import RangePartitionedRows
from loadloom.operators.shaping import ColumnExprs, aggregate, with_columns, named
from loadloom.sources.storage import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SUMMARY_STATS = ("mean", "std", "min", *QUARTILES, "max")
BOX_PLOT_STATS = ("whisker_low", "whisker_high", "beyond_whiskers")

# Floating-point tolerance for means and shares that should fall exactly on a bin edge.
EDGE_TOLERANCE = "1e-12"

_COUNT_STATS = ("n", "zeros", "negatives", "beyond_whiskers")
_IS_WITHIN_IQR_FENCES = (
    "value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25)"
)


def summary_columns(unit: str) -> list[str]:
    """Return select expressions that alias ``SUMMARY_STATS`` with a unit suffix, e.g. ``mean_kwh``."""
    return [f"{name} AS {name}_{unit}" for name in SUMMARY_STATS]


def has_variance(value: str) -> str:
    """Return a SQL aggregate that is true if the values are not all equal.

    Compares min and max because the computed variance of constant values may not be exactly 0.
    """
    return f"(min({value}) < max({value}))"


def sample_std_expr(value: str) -> str:
    """Return a SQL aggregate for the sample standard deviation, exactly 0 for constant values."""
    return f"(stddev_samp({value}) * int({has_variance(value)}))"


def pearson_expr(left: str, right: str) -> str:
    """Return a SQL aggregate for Pearson's r over non-null pairs; null if either side is constant."""
    left, right = f"nvl2({right}, {left}, NULL)", f"nvl2({left}, {right}, NULL)"
    r = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return f"if({has_variance(left)} AND {has_variance(right)}, {clip(r, -1, 1)}, NULL)"


def count_values(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return the weighted count of each non-null ``value`` per group in a ``weight`` column."""
    values_df = df.selectExpr(*by, f"double({value}) AS value", f"{weight} AS weight")
    non_null_df = values_df.filter("value IS NOT NULL")
    return aggregate(non_null_df.groupBy(*by, "value"), {"weight": "sum(weight)"})


class Distribution:
    """The distribution of a numeric expression per group. Ungrouped statistics have exactly one row.

    Values are pre-aggregated into counts before the shuffle to avoid skew from the many idle hours.
    """

    def __init__(
        self, df: DataFrame, value: str, by: Sequence[str] = (), weight: str = "1"
    ):
        """Build the distribution, using ``weight`` as each row's frequency weight."""
        self._by = list(by)
        self._sorted = RangePartitionedRows(
            count_values(df, value, by, weight), ["value"], by, "weight"
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return named quantiles, linearly interpolated at position p*(n-1) of the sorted values."""
        return self._finish(self._quantiles(probabilities))

    def describe(self, probabilities: Mapping[str, float] | None = None) -> DataFrame:
        """Compute descriptive statistics, plus any extra quantiles in ``probabilities``.

        Includes ``n``, ``zeros``, ``negatives``, ``skewness``, ``SUMMARY_STATS`` and
        ``BOX_PLOT_STATS``. Whiskers are the most extreme values within 1.5 IQR of the quartiles.
        Skewness is bias-adjusted.
        """
        quantiles = self._quantiles({**QUARTILES, **(probabilities or {})})
        # Centre on the median to avoid catastrophic cancellation: it is always within one standard
        # deviation of the mean.
        moment_exprs = {
            f"m{k}": f"sum(weight * pow(value - median, {k})) / sum(weight)"
            for k in (1, 2, 3)
        }
        agg_exprs = {
            "n": "sum(weight)",
            "zeros": "sum(if(value = 0, weight, 0))",
            "negatives": "sum(if(value < 0, weight, 0))",
            "min": "min(value)",
            "max": "max(value)",
            "whisker_low": f"min(value) FILTER (WHERE {_IS_WITHIN_IQR_FENCES})",
            "whisker_high": f"max(value) FILTER (WHERE {_IS_WITHIN_IQR_FENCES})",
            "beyond_whiskers": f"sum(if({_IS_WITHIN_IQR_FENCES}, 0, weight))",
        }
        variance = "(m2 - m1 * m1)"
        skewness = (
            f"try_divide(m3 - 3 * m1 * m2 + 2 * pow(m1, 3), pow({variance}, 1.5))"
        )
        adjusted_skewness = (
            f"coalesce({skewness}, 0) * sqrt(double(n) * (n - 1)) / (n - 2)"
        )
        derived_exprs = {
            "mean": "median + m1",
            "std": f"if(n > 1, sqrt({variance} * n / (n - 1)), NULL)",
            "skewness": f"if(n > 2, {adjusted_skewness}, NULL)",
        }
        grouped = self._sorted.joined_with(quantiles, self._sorted.by).groupBy(
            *quantiles.columns
        )
        return self._finish(
            with_columns(
                aggregate(grouped, agg_exprs | moment_exprs), derived_exprs
            ).drop(*moment_exprs)
        )

    def histogram(self, bins: int) -> DataFrame:
        """Compute an equal-width histogram per group; see the module-level ``histogram``."""
        return histogram(self._sorted.rows, self._sorted.by, str(bins)).drop("_whole")

    def _quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        positions, quantile_exprs = {}, {}
        for name, probability in probabilities.items():
            position = f"({literal(float(probability))} * (total - 1))"
            positions |= {
                f"{name} floor": f"floor({position})",
                f"{name} ceil": f"ceil({position})",
            }
            lower = f"max(value) FILTER (WHERE position = '{name} floor')"
            upper = f"max(value) FILTER (WHERE position = '{name} ceil')"
            quantile_exprs[name] = f"{lower} + ({upper} - {lower}) * ({position} % 1)"
        neighbours = self._sorted.at(positions).groupBy(*self._sorted.by, "total")
        return aggregate(neighbours, quantile_exprs).drop("total")

    def _finish(self, stats: DataFrame) -> DataFrame:
        if self._by:
            return stats
        agg_exprs = {
            name: f"max({name})"
            for name in stats.columns
            if name not in self._sorted.by
        }
        agg_exprs |= {
            name: f"coalesce(max({name}), 0)"
            for name in _COUNT_STATS
            if name in agg_exprs
        }
        return stats.selectExpr(*named(agg_exprs))


def histogram(
    counts: DataFrame,
    by: Sequence[str],
    bins: str,
    slack: str = "0",
    measures: ColumnExprs | None = None,
) -> DataFrame:
    """Count ``hours`` in equal-width bins from each group's minimum to its maximum.

    ``counts`` is the output of ``count_values`` and should be materialized, since it is read twice.
    Empty bins are included. A value on a bin edge, or up to ``slack`` below it, is assigned to the
    upper bin, except that the maximum stays in the last bin. If all values are equal, the bins span
    one unit centred on that value. ``measures`` are additional aggregates per bin.
    """
    measures = measures or {}
    padding = f"if({has_variance('value')}, 0, 0.5)"
    bounds = aggregate(
        counts.groupBy(*by),
        {
            "low": f"min(value) - {padding}",
            "high": f"max(value) + {padding}",
            "size": f"max({bins})",
            "total": "sum(weight)",
        },
    )
    # Materialize the bounds so Spark knows their size and broadcasts them, which avoids shuffling
    # the values by group.
    bounds = materialize(bounds)
    bin_expr = f"int(least(floor(try_divide(size * (value - low + {slack}), high - low)), size - 1))"
    binned_df = with_columns(counts.join(bounds, list(by)), {"bin_no": bin_expr})
    bin_stats = aggregate(
        binned_df.groupBy(*by, "bin_no"), {"hours": "sum(weight)", **measures}
    )
    all_bins = bounds.selectExpr("*", "explode(sequence(0, size - 1)) AS bin_no")
    return all_bins.join(bin_stats, [*by, "bin_no"], "left").selectExpr(
        *by,
        "bin_no",
        "low + (high - low) * bin_no / size AS bin_low",
        "low + (high - low) * (bin_no + 1) / size AS bin_high",
        "coalesce(hours, 0) AS hours",
        "try_divide(coalesce(hours, 0) / total, (high - low) / size) AS density",
        *measures,
    )


def compute_pairwise_correlations(
    df: DataFrame, value_columns: Sequence[str], key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, over rows where both are non-null.

    ``value_columns`` must not contain nulls. ``attributes`` must be constant per ``key`` and may be
    null, so a single aggregation by key yields the sufficient statistics for the whole matrix.
    """
    columns = [*value_columns, *attributes]
    group_moments = materialize(
        _compute_group_moments(df, value_columns, key, attributes)
    )
    cells = (
        group_moments.selectExpr(
            "*", f"explode(sequence(0, {len(columns) ** 2 - 1})) AS cell"
        )
        .selectExpr(
            "*", f"int(cell / {len(columns)}) AS a", f"cell % {len(columns)} AS b"
        )
        .filter("means[a] IS NOT NULL AND means[b] IS NOT NULL")
    )
    pooled_mean_exprs = {
        f"centre_{side}": f"sum(n * means[{side}]) / sum(n)" for side in "ab"
    }
    pooled_means = aggregate(cells.groupBy("cell"), pooled_mean_exprs)

    def scatter_expr(left: str, right: str) -> str:
        within_group = f"coalesce(get(get(scatter, {left}), {right}), 0)"
        between_group = (
            f"(means[{left}] - centre_{left}) * (means[{right}] - centre_{right})"
        )
        return f"sum({within_group} + {between_group} * n)"

    r = f"try_divide({scatter_expr('a', 'b')}, sqrt({scatter_expr('a', 'a')} * {scatter_expr('b', 'b')}))"
    both_have_variance = "min(lows[a]) < max(highs[a]) AND min(lows[b]) < max(highs[b])"
    labels = f"array({', '.join(map(literal, columns))})"
    matrix = aggregate(
        cells.join(broadcast(pooled_means), "cell").groupBy("a", "b"),
        {
            "column_a": f"{labels}[a]",
            "column_b": f"{labels}[b]",
            "pair_rows": "sum(n)",
            "pearson_r": f"if({both_have_variance}, {clip(r, -1, 1)}, NULL)",
        },
    )
    return matrix.drop("a", "b")


def _compute_group_moments(
    df: DataFrame, value_columns: Sequence[str], key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute the row count, column means and ranges, and value-column scatter matrix per key."""

    def agg_array_expr(agg_func: str) -> str:
        return f"array({', '.join([*(f'{agg_func}({name})' for name in value_columns), *attributes])})"

    def scatter_expr(left: str, right: str) -> str:
        left, right = sorted([left, right])
        return f"sum({left} * {right}) - sum({left}) * sum({right}) / count(*)"

    matrix_rows = (
        ", ".join(scatter_expr(left, right) for right in value_columns)
        for left in value_columns
    )
    numeric_df = with_columns(
        df, {name: f"double({name})" for name in (*value_columns, *attributes)}
    )
    return aggregate(
        numeric_df.groupBy(key, *attributes),
        {
            "n": "count(*)",
            "means": agg_array_expr("avg"),
            "lows": agg_array_expr("min"),
            "highs": agg_array_expr("max"),
            "scatter": f"array({', '.join(f'array({row})' for row in matrix_rows)})",
        },
    )
