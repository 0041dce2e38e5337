"""Cluster stations by their normalised daily load profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loadloom.operators.shaping import aggregate
from loadloom.session import map_concurrently
from loadloom.settings import DEFAULT_SETTINGS
from loadloom.sources.storage import materialize

# Number of k-means restarts. The best run has the most non-empty clusters, then the lowest cost.
KMEANS_NUM_INITS = 6

_HOURS = range(24)
_STATIONS_PER_TASK = 100_000


def cluster_stations(
    hourly_df: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Return the share of daily ``target``, cluster and centroid share per station and hour of day.

    Stations with a missing hour of day or no load are excluded. Clusters are numbered in order of
    their lowest station ID. With at most ``num_clusters`` distinct profiles, each is its own cluster.
    """
    profiles = materialize(compute_daily_profiles(hourly_df))
    if (
        profiles.select("shape").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        clustered = profiles.selectExpr("*", "shape AS kind")
    else:
        clustered = materialize(_fit_predict_kmeans(profiles, num_clusters, seed))
    centroid_expr = f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)})"
    centroids = aggregate(
        clustered.groupBy("kind"),
        {"centre": centroid_expr, "lowest": "min(customer_id)"},
    )
    centroids = centroids.selectExpr(
        "*", "row_number() OVER (ORDER BY lowest) - 1 AS cluster_no"
    )
    return (
        clustered.join(broadcast(centroids), "kind")
        .selectExpr("*", "posexplode(shape) AS (hour, load_share)")
        .selectExpr(
            "customer_id",
            "hour",
            "load_share",
            "cluster_no",
            "centre[hour] centre_share",
        )
    )


def compute_daily_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's ``shape``: its mean target by hour of day, normalised to sum to 1."""
    by_hour = hourly_df.selectExpr(
        "customer_id", "hour(timestamp_hour) AS hour", "target"
    )
    hourly_means = aggregate(
        by_hour.groupBy("customer_id", "hour"), {"mean": "avg(target)"}
    )
    curve_agg = {"curve": "sort_array(collect_list(struct(hour, mean))).mean"}
    return (
        aggregate(hourly_means.groupBy("customer_id"), curve_agg)
        .selectExpr("*", "aggregate(curve, 0d, (total, mean) -> total + mean) AS total")
        .filter(f"size(curve) = {len(_HOURS)} AND total > 0")
        .selectExpr("customer_id", "transform(curve, mean -> mean / total) AS shape")
    )


def _fit_predict_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_partitions = math.ceil(profiles.count() / _STATIONS_PER_TASK)
    features_df = profiles.withColumn("features", array_to_vector("shape"))
    partitioned_df = (
        features_df.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )

    def fit_kmeans(run_index: int):
        kmeans = KMeans(
            k=num_clusters, initSteps=5, tol=0, maxIter=200, seed=seed + run_index
        )
        model = kmeans.setPredictionCol("kind").fit(partitioned_df)
        return (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
            run_index,
            model,
        )

    try:
        *_, best_model = min(
            map_concurrently(profiles.sparkSession, fit_kmeans, range(KMEANS_NUM_INITS))
        )
    finally:
        partitioned_df.unpersist()
    return best_model.transform(features_df).drop("features")
