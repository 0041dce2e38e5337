"""Toxicity scoring using a bidirectional GRU with attention over words and characters.

The model is trained in a single task on a bounded sample of labelled documents. Scoring covers all
overlapping windows of each text in a single pass, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from loadloom.llm import window_classifier
from loadloom.llm.batches import Batches, slice_by_bytes
from loadloom.llm.window_classifier import TrainingConfig, WindowClassifier
from loadloom.sources.storage import materialize
from loadloom.sources.tables import ensure_min_partitions

TOXICITY_THRESHOLD = 0.3
# Size limits for the labelled training sample.
MAX_TOXIC_ROWS = 2000
MAX_CLEAN_ROWS = 4000
MAX_SAMPLE_BYTES = 48 << 20


@dataclass(frozen=True)
class BaseRateModel:
    """Constant fallback model, used when the training sample does not contain both classes."""

    rate: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the base rate for every text."""
        return np.full(len(texts), self.rate)


Model = WindowClassifier | BaseRateModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic_rows: int = MAX_TOXIC_ROWS,
    max_clean_rows: int = MAX_CLEAN_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> Model:
    """Train a model to predict ``labels.toxic`` on a seeded sample of the labelled documents.

    The full text is the only feature. Null labels and ids are skipped, an id with several labels is
    toxic if any is positive, and null text is treated as empty. With only toxic examples every text
    scores 1; with only clean examples, or none, every text scores 0.
    """
    limits = max_toxic_rows, max_clean_rows, max_bytes
    examples, base_rate = sample_labelled_docs(docs, labels, *limits, config.seed)
    classes = {row.toxic for row in examples.select("toxic").collect()}
    if len(classes) < 2:
        return BaseRateModel(float(True in classes))

    def train(batches: Batches) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches).sort_by("draw")
        texts = sample["text"].combine_chunks()
        is_toxic = sample["toxic"].to_numpy()
        model = window_classifier.fit(texts, is_toxic, base_rate, config)
        yield pa.record_batch({"arrays": [pickle.dumps(vars(model))]})

    (model_row,) = examples.coalesce(1).mapInArrow(train, "arrays binary").collect()
    return WindowClassifier(**pickle.loads(model_row.arrays))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic_rows: int = MAX_TOXIC_ROWS,
    max_clean_rows: int = MAX_CLEAN_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = TrainingConfig.seed,
) -> tuple[DataFrame, float]:
    """Return a stratified sample and the toxic base rate across all labelled documents.

    The sample is materialized and includes ``text``, ``toxic`` and the random sort key ``draw``.
    """
    labelled = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = materialize(
        labelled.groupBy("doc_id").agg(expr("max(int(toxic)) > 0 AS toxic"))
    )
    class_counts = {True: 0, False: 0} | dict(
        labelled.groupBy("toxic").count().collect()
    )

    # Scale the sort key per class so that both classes reach their row limit at about 1.
    uniform = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
    toxic_scale = max(class_counts[True] / max_toxic_rows, 1)
    clean_scale = max(class_counts[False] / max_clean_rows, 1)
    sort_key = uniform * when(col("toxic"), toxic_scale).otherwise(clean_scale)
    candidates = labelled.withColumn("draw", sort_key).filter("draw <= 1")
    sample = candidates.filter("toxic").orderBy("draw").limit(max_toxic_rows)
    sample = sample.union(
        candidates.filter("NOT toxic").orderBy("draw").limit(max_clean_rows)
    )
    texts = docs.select("doc_id", _sanitise_text(col("text")).alias("text"))
    examples = _limit_to_byte_budget(texts.join(broadcast(sample), "doc_id"), max_bytes)
    return examples, class_counts[True] / max(sum(class_counts.values()), 1)


def predict_toxicity(text: Column, model: Model) -> Column:
    """Return the probability that a text is toxic. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(texts[chunk])
            for chunk in slice_by_bytes(texts, 1 << 21)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return arrow_udf(score_batch, "double")(_sanitise_text(text))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return one ``doc_id`` and ``score`` per input row, including duplicates and null ids."""
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    return texts.select("doc_id", predict_toxicity(col("text"), model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Only ``text`` is scored."""
    return docs.filter(predict_toxicity(col("text"), model) < threshold)


def _sanitise_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate by id, then keep rows in ``draw`` order up to ``max_bytes`` of text in total."""
    eligible = examples.filter(octet_length("text") <= max_bytes)
    deduped = materialize(
        eligible.groupBy("doc_id", "toxic", "draw").agg(expr("max(text) text"))
    )
    sizes = sorted(deduped.selectExpr("draw", "octet_length(text) AS size").collect())
    totals = accumulate(row.size for row in sizes)
    cutoff = max(
        (row.draw for row, total in zip(sizes, totals) if total <= max_bytes),
        default=-1.0,
    )
    return deduped.filter(col("draw") <= cutoff)
