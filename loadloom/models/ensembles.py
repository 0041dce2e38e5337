"""Making and combining MLlib's boosted models, whose constructors have no Python wrappers."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from loadloom.models.histograms import NODE_DTYPE
from loadloom.sources import storage

GBTModel = GBTRegressionModel | GBTClassificationModel


def get_gbt_stages(model: PipelineModel) -> list[GBTModel]:
    """The boosted stages of a pipeline: one for a regressor, one per edge for a classifier."""
    return [stage for stage in model.stages if isinstance(stage, GBTModel)]


def to_mllib(
    spark: SparkSession,
    kind: type[GBTModel],
    trees: Sequence[tuple[np.ndarray, float]],
    edges: Sequence[np.ndarray],
) -> GBTModel:
    """Grown trees and their steps as an MLlib model, by way of the files that MLlib saves."""

    def described(name: str, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
        }
        origin = {"timestamp": 0, "sparkVersion": spark_version}
        settings = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(identity | origin | settings | sizes)

    spark_version = spark.version
    grown, steps = zip(*trees, strict=True)
    headings = [described("regression.DecisionTreeRegressionModel") for _ in trees]
    name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    files = {
        "metadata": described(
            name, numFeatures=len(edges), numTrees=len(trees)
        ).encode(),
        "treesMetadata": _to_parquet_bytes(
            {
                "_1": np.arange(len(trees), dtype=np.int32),
                "_2": headings,
                "_3": np.array(steps),
            }
        ),
        "data": _to_parquet_bytes(_build_node_columns(grown, edges)),
    }
    folder = storage.create_temp_folder(spark)
    try:
        for part, content in files.items():
            storage.write_bytes(
                spark, posixpath.join(folder, part, "part-00000"), content
            )
        return kind.load(folder)
    finally:
        storage.delete_owned_folder(spark, folder)


def from_mllib(
    spark: SparkSession, model: GBTModel
) -> tuple[list[tuple[np.ndarray, float]], list[np.ndarray]]:
    """The reverse of ``as_mllib``: the trees with their steps, and the edges that they split at."""
    folder = storage.create_temp_folder(spark)
    try:
        model.save(saved := posixpath.join(folder, "model"))
        stored = spark.read.parquet(posixpath.join(saved, "data")).selectExpr(
            "treeID",
            *(
                f"nodeData.{name}"
                for name in ("id", "prediction", "leftChild", "rightChild")
            ),
            "nodeData.split.featureIndex",
            "get(nodeData.split.leftCategoriesOrThreshold, 0)",
        )
        table = stored.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    finally:
        storage.delete_owned_folder(spark, folder)
    tree, place, values, left, right, inputs, limits = (
        it.to_numpy() for it in table.columns
    )

    nodes = np.zeros(len(table), NODE_DTYPE)
    roots = np.flatnonzero(place == 0)
    nodes["input"], nodes["value"], nodes["id"][roots] = inputs, values, 1
    level = roots
    while len(parents := level[inputs[level] >= 0]):
        level = np.concatenate(
            [roots[tree[parents]] + side[parents] for side in (left, right)]
        )
        nodes["id"][level] = np.concatenate(
            [2 * nodes["id"][parents] + side for side in (0, 1)]
        )
    edges = [np.unique(limits[inputs == number]) for number in range(model.numFeatures)]
    for number, own in enumerate(edges):
        nodes["bin"][inputs == number] = own.searchsorted(limits[inputs == number])
    trees = np.split(nodes[np.lexsort([nodes["id"], tree])], roots[1:])
    return list(zip(trees, model.treeWeights, strict=True)), edges


def compute_gain_importances(ensembles: Sequence[GBTModel]) -> np.ndarray:
    """Each input's share of the gain of all splits in all the trees."""
    constructor = (
        SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    )
    every_tree = _to_java_tree_arrays(
        ensembles, [trees.getNumTrees for trees in ensembles]
    )
    together = constructor("together", *every_tree, ensembles[0].numFeatures)
    return GBTRegressionModel(together).featureImportances.toArray()


def _to_java_tree_arrays(ensembles: Sequence[GBTModel], counts: Sequence[int]) -> tuple:
    """JVM arrays of the first trees of each ensemble, and of their weights."""
    gateway = SparkSession.active().sparkContext._gateway
    tree = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    trees, weights = (
        gateway.new_array(kind, sum(counts)) for kind in (tree, gateway.jvm.double)
    )
    for ensemble, count, start in zip(ensembles, counts, accumulate(counts, initial=0)):
        gateway.jvm.System.arraycopy(ensemble._java_obj.trees(), 0, trees, start, count)
        gateway.jvm.System.arraycopy(
            ensemble._java_obj.treeWeights(), 0, weights, start, count
        )
    return trees, weights


def _build_node_columns(
    trees: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> dict:
    """A row for each node. Gains need no sums of squares, so those and the variances are NaN."""
    nodes = np.concatenate(trees)
    splits = nodes["input"] >= 0
    unknown = np.full(len(nodes), np.nan)
    left = np.concatenate([tree["id"].searchsorted(2 * tree["id"]) for tree in trees])
    first_edges = np.cumsum([0, *map(len, edges)])
    thresholds = np.concatenate(edges)[
        first_edges[nodes["input"][splits]] + nodes["bin"][splits]
    ]
    moments = np.column_stack(
        [nodes["weight"], nodes["weight"] * nodes["value"], unknown]
    )

    def lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), values
        )

    def struct(**fields: np.ndarray | pa.Array) -> pa.Array:
        return pa.record_batch(fields).to_struct_array()

    return {
        "treeID": np.arange(len(trees), dtype=np.int32).repeat(list(map(len, trees))),
        "nodeData": struct(
            id=np.concatenate([np.arange(len(tree), dtype=np.int32) for tree in trees]),
            prediction=nodes["value"].copy(),
            impurity=unknown,
            impurityStats=lists(np.full(len(nodes), 3), moments.ravel()),
            rawCount=nodes["rows"].astype(np.int64),
            gain=np.where(splits, nodes["gain"], -1),
            leftChild=np.where(splits, left, -1).astype(np.int32),
            rightChild=np.where(splits, left + 1, -1).astype(np.int32),
            split=struct(
                featureIndex=nodes["input"].copy(),
                leftCategoriesOrThreshold=lists(splits, thresholds),
                numCategories=np.full(len(nodes), -1, np.int32),
            ),
        ),
    }


def _to_parquet_bytes(columns: dict) -> bytes:
    written = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), written)
    return written.getvalue().to_pybytes()
