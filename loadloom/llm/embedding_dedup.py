"""Near-duplicate detection for embeddings, using multi-pass sorted random projections.

Each pass sorts the distinct vectors by a 64-bit random hyperplane signature and compares each one
with the next ``window`` vectors. If a run of vectors with the same signature prefix is longer than
the window, the window extends to the end of the run, so no pairs in a dense group are missed. The
sorted vectors are split into blocks, and a task compares one pair of blocks (a tile) at a time.

The passes shuffle only ids and short sketches. A full vector is sent only to the tiles where its
sketch has a close neighbour, and is verified there in double precision.

A very large group of near-duplicates would still have quadratic cost. To avoid this, a bounded
sample is searched for dense clusters, and all vectors within half the threshold angle of a cluster
centre form a tight group. By the triangle inequality its members all match each other, so they only
need to be compared with vectors outside the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadloom.llm.components import connected_components
from loadloom.llm.projections import (
    NO_GROUP,
    SIGNATURE_BITS,
    SIGNATURE_SCHEMA,
    SKETCH_SIGNATURES,
    VERIFIED_SCHEMA,
    ProjectionPasses,
)
from loadloom.llm.skew import with_group_totals
from loadloom.operators.lanes import add_salt, lookup
from loadloom.operators.ordering import RangePartitionedRows
from loadloom.sources.storage import materialize

SIMILARITY_THRESHOLD = 0.95
WINDOW_SIZE = 64
BLOCK_SIZE = 512
# Minimum recall for pairs exactly at the similarity threshold; it is higher for closer pairs.
TARGET_RECALL = 0.99
# Maximum sample size for finding dense clusters. Missing a cluster costs time but loses no matches.
DENSITY_SAMPLE_SIZE = 2048

_TILE_KEYS = ["size", "pass", "left_block", "right_block"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    window: int = WINDOW_SIZE,
    recall: float = TARGET_RECALL,
    block: int = BLOCK_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Match the vectors in ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other vectors matched directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether ``vec_id`` equals
    ``component_id``). Identical vectors always match.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Rows with the same id are deduplicated
    deterministically. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    vectors = embeddings.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "xxhash64(embedding, size(embedding)) AS variant",
        "embedding",
    )
    num_vectors = vectors.count()
    passes = ProjectionPasses.planned(num_vectors, threshold, window, recall, seed)
    fraction = min(0.9 * DENSITY_SAMPLE_SIZE / max(num_vectors, 1), 1)
    sample = vectors.where(xxhash64(lit(seed), "vec_id") / 2.0**64 + 0.5 <= fraction)
    passes = passes.with_centres(
        sample.limit(DENSITY_SAMPLE_SIZE).toArrow(), max(fraction * block, 4)
    )
    signatures = vectors.mapInArrow(passes.sign, from_arrow_schema(SIGNATURE_SCHEMA))
    signatures = materialize(
        signatures.groupBy("vec_id").agg(expr("max(struct(*)) one")).select("one.*")
    )
    aggregations = {"node": ("min", "vec_id"), "copies": ("sum", "1")}
    members = materialize(
        with_group_totals(signatures, ["content"], "vec_id", **aggregations).drop(
            "content"
        )
    )
    nodes = members.where("vec_id = node")

    matches = _compare_neighbours(nodes, vectors, passes, window, block)
    verified = materialize(
        matches.union(_build_tight_group_edges(nodes)) if passes.centres else matches
    )
    roots = connected_components(
        verified.where("node != centre").selectExpr("node a", "centre b")
    )
    roots = materialize(
        roots.join(verified.groupBy("node").agg(expr("sum(links) links")), "node")
    )
    components = with_group_totals(
        roots, ["root"], "node", component_id=("min", "node")
    )

    assignments = lookup(
        members.select("vec_id", "node", "copies"),
        components,
        "node",
        spread_by="vec_id",
    )
    return (
        vectors.select("vec_id")
        .distinct()
        .join(assignments, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
            "coalesce(component_id, node, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _build_tight_group_edges(nodes: DataFrame) -> DataFrame:
    """Build the edges within tight groups. The sample size allows a few hundred groups at most."""
    members = nodes.where(col("tight") != NO_GROUP)
    groups = members.groupBy("tight").agg(
        expr("min(node) centre"), expr("sum(copies) total")
    )
    return members.join(broadcast(groups), "tight").selectExpr(
        "node", "centre", "total - copies"
    )


def _compare_neighbours(
    nodes: DataFrame,
    vectors: DataFrame,
    passes: ProjectionPasses,
    window: int,
    block: int,
) -> DataFrame:
    sketch_expr = f"slice(signatures, 1, {SKETCH_SIGNATURES}) AS sketch"
    sketches = nodes.selectExpr("* EXCEPT (signatures)", sketch_expr)
    positions = materialize(
        sketches.join(_assign_ranks_and_blocks(nodes, passes, window, block), "node")
    )
    # Assign each vector to the tiles that pair its block with every block its window overlaps,
    # skipping blocks that contain only members of its tight group.
    blocks_expr = """if(span.skip_first <= span.skip_last,
        concat(array_remove(sequence(span.first, span.skip_first), span.skip_first),
               array_remove(sequence(span.skip_last, span.last), span.skip_last)),
        sequence(span.first, span.last))"""
    tiles = (
        positions.selectExpr("node", "size", "tight", "sketch", "inline(places)")
        .selectExpr(
            "* EXCEPT (span)",
            f"rank DIV {block} AS own",
            f"explode({blocks_expr}) AS other",
        )
        .selectExpr(
            "* EXCEPT (own, other)",
            "least(own, other) AS left_block",
            "greatest(own, other) AS right_block",
            "own <= other AS is_left",
            "own >= other AS is_right",
        )
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: passes.screen(tile), tiles.schema
    )
    tile_assignments = collect_list(struct(*_TILE_KEYS, "is_left", "is_right")).alias(
        "seats"
    )
    return (
        candidates.groupBy("node")
        .agg(tile_assignments)
        .join(positions, "node")
        .join(vectors, ["vec_id", "variant"])
        .selectExpr(
            *("node", "copies", "tight", "embedding", "inline(seats)"),
            *("places.rank AS ranks", "places.reach AS reaches"),
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: passes.verify(tile), from_arrow_schema(VERIFIED_SCHEMA)
        )
    )


def _assign_ranks_and_blocks(
    nodes: DataFrame, passes: ProjectionPasses, window: int, block: int
) -> DataFrame:
    """Compute each node's rank, last rank to compare against and block range for every pass."""
    signatures_expr = (
        f"posexplode(slice(signatures, 1, {passes.count})) AS (pass, signature)"
    )
    keyed = nodes.selectExpr("node", "size", "tight", signatures_expr).withColumn(
        "run", shiftright("signature", SIGNATURE_BITS - passes.run_bits)
    )
    ordered = RangePartitionedRows(
        keyed, ["run", "tight", "signature", "node"], by=["size", "pass"]
    )
    ranked = add_salt(materialize(ordered.ranked("rank").drop("signature")), "node")

    run_keys = ["size", "pass", "run"]
    run_window = Window.partitionBy(*run_keys)
    group_window = Window.partitionBy(*run_keys, "tight")
    partial_bounds = ranked.groupBy(*run_keys, "tight", "_lane").agg(
        expr("min(rank) a"), expr("max(rank) z")
    )
    bounds = partial_bounds.withColumns(
        {
            "run_start": F.min("a").over(run_window),
            "run_end": F.max("z").over(run_window),
            "group_start": when(
                col("tight") != NO_GROUP, F.min("a").over(group_window)
            ),
            "group_end": F.max("z").over(group_window),
        }
    )
    window_end_expr = f"greatest(run_end, rank + {window})"
    position_expr = f"""struct(pass, rank, {window_end_expr} AS reach, struct(
        greatest(least(run_start, rank - {window}), 0) DIV {block} AS first,
        {window_end_expr} DIV {block} AS last,
        (group_start + {block - 1}) DIV {block} AS skip_first,
        (group_end + 1) DIV {block} - 1 AS skip_last) AS span)"""
    grouped = ranked.join(bounds, [*run_keys, "tight", "_lane"]).groupBy("node")
    return grouped.agg(expr(f"sort_array(collect_list({position_expr})) AS places"))
