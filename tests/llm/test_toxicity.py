"""Tests for the recurrent toxicity classifier. All texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from loadloom.llm import queries, recurrent, toxicity
from loadloom.llm.word_inputs import WINDOW_STRIDE, WINDOW_WORDS, TokenizedTexts
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "grobniks", "Snarfle", "snarfled"]


def make_example_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(5, 150)).split()
    for _ in range(2 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [(doc_id, make_example_text(doc_id)) for doc_id in range(600)])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    labels_df = with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    return toxicity.fit_toxicity(
        with_conflicting_columns(docs).withColumn("toxic", lit(1)), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    weights = {
        k: rng.normal(0, 0.6, v.shape)
        for k, v in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_outputs = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 0])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask)[1], d_outputs
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = recurrent.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] += 1e-7
            numerical_gradient = (
                recurrent.forward(weights, inputs, mask)[0] @ d_outputs - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_windows_overlap_and_cover_every_word():
    sizes = [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000]
    tokenized = TokenizedTexts.of(
        pa.array([" ".join(f"w{n}x{i}" for i in range(n)) for n in sizes])
    )
    windows, offsets = tokenized.windows()
    assert [
        len(set(doc_windows[doc_windows >= 0]))
        for doc_windows in np.split(windows, offsets[1:])
    ] == sizes
    assert (
        windows[2, WINDOW_STRIDE:] == windows[3, : WINDOW_WORDS - WINDOW_STRIDE]
    ).all()


def test_classifies_held_out_documents_accurately(docs, model):
    scores = to_sorted_tuples(
        toxicity.score_toxicity(docs.filter("doc_id >= 400"), model)
    )
    assert sum((score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores) >= 198


def test_detects_insult_at_end_of_long_text_and_handles_edge_cases(spark, model):
    long_text = generate_text(12, 300_000)
    rows = [
        (1, f"{long_text} GROBNIK, snarfle!"),
        (2, long_text),
        (3, None),
        (3, None),
        (None, ""),
        (4, "?!"),
    ]
    edge_case_docs = with_conflicting_columns(table(spark, rows))
    scores = to_sorted_tuples(toxicity.score_toxicity(edge_case_docs, model))
    assert len(scores) == 6 and all(0 <= score <= 1 for _, score in scores)
    non_toxic_docs = toxicity.drop_toxic(edge_case_docs, model)
    assert non_toxic_docs.columns == edge_case_docs.columns
    assert to_sorted_tuples(non_toxic_docs, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (3,),
        (4,),
    ]
    assert toxicity.score_toxicity(table(spark, []), model).collect() == []


def test_batch_scores_match_individual_scores(model):
    texts = [make_example_text(doc_id) for doc_id in range(20)] + [""]
    individual_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), individual_scores, rtol=1e-4
    )


def test_sample_respects_class_and_byte_limits(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    sample, base_rate = toxicity.sample_labelled_docs(docs, labels, 20, 30)
    is_toxic = np.array([row.toxic for row in sample.collect()])
    assert (
        10 <= is_toxic.sum() <= 20
        and 15 <= (~is_toxic).sum() <= 30
        and base_rate == 0.2
    )
    sample, _ = toxicity.sample_labelled_docs(docs, labels, max_bytes=30_000)
    assert 28_000 < sum(len(row.text.encode()) for row in sample.collect()) <= 30_000


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_empty_or_single_class_labels_produce_constant_score(
    spark, docs, labels, score
):
    model = toxicity.fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert to_sorted_tuples(
        toxicity.score_toxicity(docs, model).select("score").distinct()
    ) == [(score,)]


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    queries.read(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    baseline, rescored = (
        to_sorted_tuples(queries.toxicity_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    )
    assert baseline == rescored and any(held_out for _, held_out, *_ in baseline)
