"""Mix sources to target weights, where a document may belong to multiple sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates each pattern's words to its sources' quotas, keeping repetition as low and as even as
possible. Each allocation is filled with full passes over the pattern's documents. The remainder is
sampled from the start of a seeded random order, plus the one extra document that best fits the
remaining gap. Each sampled word counts towards only one source.

Sources that share no documents, directly or transitively, cannot affect each other's flow. Each
connected component (network) is therefore solved independently within a task, and the number of
networks is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from loadloom.llm.batches import Batches, rows_to_batches, batches_to_rows
from loadloom.llm.components import connected_components
from loadloom.llm.flow import min_cost_flow
from loadloom.llm.quotas import Weights, with_targets
from loadloom.llm.skew import with_exclusive_cumsum
from loadloom.operators.lanes import lookup
from loadloom.sources.storage import materialize
from loadloom.sources.tables import ensure_min_partitions

# Broadcast threshold for the plan, which has one row per pattern. Larger plans use a salted join.
BROADCAST_PATTERNS = 100_000
# A task holds all patterns of one network of overlapping sources in memory at a time.
MAX_NETWORK_PATTERNS = 500_000

_PLAN_SCHEMA = pa.schema(
    {
        "sources": pa.list_(pa.string()),
        "passes": pa.int32(),
        "rest": pa.int64(),
        "source_sizes": pa.list_(pa.int64()),
        "targets": pa.list_(pa.float64()),
        "flows": pa.list_(pa.int64()),
    }
)

# Left-joins documents to a table with one row per pattern, on the given join key.
_JoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's number of copies in a mix of ``scale`` times the total word count.

    ``source`` is a name or an array of names. A source's target is its weighted share, capped at
    ``max_epochs`` times its size; a source without a weight has a target of zero. Documents are
    never split, and each pattern's sampled word count is within half a document of its allocation.

    Returns ``doc_id``, ``size`` in words, ``copies``, ``taken`` (size times copies), and four
    arrays: the document's ``sources``, their ``source_sizes`` and ``targets``, and the ``flows``
    from its pattern to each source. The result is deterministic for a given input and seed.

    Null is treated as a regular source, and an empty array maps to the null source. Null or blank
    text has size 0 and is included only in full passes. Rows with the same id are merged into one
    document with the union of their sources and their maximum size. Rows with a null id are dropped
    and other columns are ignored. Empty input returns an empty DataFrame. Raises an error if a
    network has more than ``MAX_NETWORK_PATTERNS`` patterns.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs))
    plan = _build_allocation_plan(doc_sizes, weights, scale, max_epochs)
    can_broadcast = plan.count() <= BROADCAST_PATTERNS
    join_fn = _broadcast_join if can_broadcast else partial(lookup, spread_by="doc_id")
    hashed = join_fn(doc_sizes, plan, "sources").withColumn(
        "draw", xxhash64(lit(seed), "doc_id")
    )
    ordered = with_exclusive_cumsum(hashed, "pattern", "draw", "doc_id", "size")
    ordered = materialize(
        ordered.selectExpr(
            "doc_id", "size", "pattern", "draw", "rest - before AS wanted"
        )
    )
    extra_copy_sql = "size BETWEEN 1 AND wanted OR doc_id <=> closer"
    copies_sql = f"(passes + int({extra_copy_sql}))"
    joined = join_fn(
        join_fn(ordered, _select_remainder_docs(ordered, join_fn), "pattern"),
        plan,
        "pattern",
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        f"int({copies_sql}) AS copies",
        f"size * {copies_sql} AS taken",
        *("sources", "source_sizes", "targets", "flows"),
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` from ``mix_sources``, keeping its id and columns."""
    rows = docs.select("doc_id", struct("*").alias("row"))
    sampled = rows.join(mix.where("copies > 0").select("doc_id", "copies"), "doc_id")
    replicated = sampled.dropDuplicates(["doc_id"]).selectExpr(
        "row", "explode(sequence(1, copies))"
    )
    return replicated.select("row.*")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    sources = array(col("source").cast("string"))
    if isinstance(docs.schema["source"].dataType, ArrayType):
        source_array = col("source").cast("array<string>")
        sources = when(F.size(source_array) > 0, source_array).otherwise(
            array(lit(None))
        )
    rows = docs.where("doc_id IS NOT NULL").select(
        "doc_id", "text", sources.alias("sources")
    )
    return (
        ensure_min_partitions(rows)
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.max(word_count(col("text"))).alias("size"),
            array_sort(array_distinct(flatten(collect_set("sources")))).alias(
                "sources"
            ),
        )
    )


def _broadcast_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return rows.join(broadcast(table), key, "left")


def _select_remainder_docs(ordered: DataFrame, join_fn: _JoinFn) -> DataFrame:
    """For each pattern, select the unsampled document closest in size to the remaining gap."""
    unsampled = ordered.where("size > greatest(wanted, 0)")
    gaps = unsampled.where("wanted > 0").selectExpr("pattern", "wanted AS gap")
    candidates = join_fn(unsampled, gaps, "pattern").where("size < 2 * gap")
    best_fit = expr("min_by(doc_id, struct(abs(size - gap), draw)) AS closer")
    return candidates.groupBy("pattern").agg(best_fit)


def _build_allocation_plan(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each pattern's id, full ``passes``, remaining words (``rest``) and source flows."""
    patterns = materialize(doc_sizes.groupBy("sources").agg(expr("sum(size) AS words")))
    total_words, max_sources = patterns.selectExpr(
        "nvl(sum(words), 0)", "nvl(max(size(sources)), 0)"
    ).first()
    edges = patterns.selectExpr("*", "explode(sources) AS source")
    sources = edges.groupBy("source").agg(expr("sum(words) AS source_size"))
    capped = sources.withColumn("ceiling", max_epochs * col("source_size"))
    # Wrap the source in an array to make the join key null-safe.
    join_key = "array(source) AS key"
    quotas = with_targets(capped, weights, scale * total_words).selectExpr(
        join_key, "source_size", "target"
    )
    edges = lookup(edges.selectExpr("*", join_key), quotas, "key", spread_by="sources")

    # Hash collisions are harmless: the affected networks are just solved together.
    edges = edges.withColumn("network", expr("xxhash64(sources[0])"))
    if max_sources > 1:
        components = connected_components(
            edges.selectExpr("network AS a", "xxhash64(source) AS b")
        )
        labelled = lookup(
            edges, components.toDF("network", "root"), "network", spread_by="sources"
        )
        edges = labelled.withColumn("network", col("root"))
    allocations = (
        edges.select("network", "sources", "words", "source", "source_size", "target")
        .repartition("network")
        .sortWithinPartitions("network", "sources")
        .mapInArrow(
            partial(_solve_flow_networks, max_epochs=max_epochs),
            from_arrow_schema(_PLAN_SCHEMA),
        )
    )
    return materialize(allocations.withColumn("pattern", monotonically_increasing_id()))


def _solve_flow_networks(batches: Batches, max_epochs: int) -> Iterator[pa.RecordBatch]:
    plans = (
        _solve_flow_network(edges, max_epochs)
        for _, edges in groupby(batches_to_rows(batches), itemgetter(0))
    )
    return rows_to_batches(chain.from_iterable(plans), _PLAN_SCHEMA)


def _solve_flow_network(edges: Iterable[tuple], max_epochs: int) -> Iterator[tuple]:
    """Yield the plan rows for one network, given one row per pattern-source edge."""
    pattern_sizes, source_sizes, targets = {}, {}, {}
    for _, pattern, num_words, source, source_size, target in edges:
        pattern_sizes[tuple(pattern)], source_sizes[source], targets[source] = (
            num_words,
            source_size,
            target,
        )
        if len(pattern_sizes) > MAX_NETWORK_PATTERNS:
            raise ValueError(
                f"Sources overlap in over {MAX_NETWORK_PATTERNS} ways: mix by a coarser column."
            )
    flows = min_cost_flow(
        pattern_sizes, {s: round(target) for s, target in targets.items()}, max_epochs
    )
    for pattern, size in pattern_sizes.items():
        by_source = (
            [mapping[s] for s in pattern]
            for mapping in (source_sizes, targets, flows[pattern])
        )
        yield list(pattern), *divmod(flows[pattern].total(), size or 1), *by_source
