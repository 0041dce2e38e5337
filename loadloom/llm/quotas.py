"""Per-source quotas for a data mix, proportional to weight and capped by source size.

All functions operate on a DataFrame with one row per ``source``, so any number of sources works.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, expr, least, lit, when

from loadloom.operators.ordering import RangePartitionedRows
from loadloom.sources.storage import materialize
from loadloom.sources.tables import literal_table

# A mapping from source to weight, or a function that adds a ``weight`` column to the sources.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def round_robin_weights(*weights: float) -> Weights:
    """Return a function that assigns weights round-robin to sources by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = RangePartitionedRows(sources, [asc_nulls_last("source")]).ranked(
            "place"
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "place"
        )

    return assign_weights


def with_targets(sources: DataFrame, weights: Weights, total: float) -> DataFrame:
    """Add a ``target`` column: each source's weighted share of ``total``, capped at ``ceiling``.

    Any excess is redistributed by weight among the uncapped sources until none exceeds its
    ceiling. Sources without a positive weight get a target of 0.
    """
    weighted = materialize(
        weights(sources) if callable(weights) else _join_weights(sources, weights)
    )
    weight = col("weight")
    ceiling = col("ceiling")
    share, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = ceiling <= share
        # Decimal sums are order-independent, which keeps reruns bit-for-bit deterministic.
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, ceiling).otherwise(0)),
            uncapped_weight,
        )
        num_capped, allocated, remaining_weight = (
            weighted.filter(weight > 0).agg(*aggs).first()
        )
        if num_capped <= prev_num_capped or not remaining_weight:
            target = when(weight > 0, least(ceiling, share)).otherwise(0.0)
            return weighted.withColumn("target", target)
        share = float(total - allocated) * weight / remaining_weight
        prev_num_capped = num_capped


def _join_weights(sources: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    rows = [(name, float(weight)) for name, weight in weights.items()]
    weights_df = literal_table(
        sources.sparkSession, rows, {"name": "string", "weight": "double"}
    )
    return sources.join(weights_df, expr("source <=> name"), "left").drop("name")
