"""End-to-end tests for the five-stage corpus pipeline. The edge-case documents are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

import corpus_pipeline
from loadloom.llm import queries
from loadloom.sources.storage import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpora import table, with_conflicting_columns

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def ids(docs_df) -> list[int]:
    return [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]


@pytest.fixture
def corpus_dir(spark, data_dir, tmp_path) -> str:
    """Write the provided corpus plus a near-duplicate of each long document."""
    docs_df = queries.read(spark, data_dir, "documents")
    near_duplicate_columns = {
        "doc_id": col("doc_id") + 10**6,
        "text": expr("text || ' end'"),
    }
    docs_df = docs_df.union(
        docs_df.filter("length(text) > 8000").withColumns(near_duplicate_columns)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    queries.read(spark, data_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, _ = stage_outputs
    docs_df = queries.read(spark, corpus_dir, "documents")
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_outputs[:-1])

    assert ids(non_toxic_df) == ids(
        queries.toxicity_scores(spark, corpus_dir).filter("predicted = 0")
    )
    max_id_by_text = {
        text.encode().lower(): doc_id
        for doc_id, text in to_sorted_tuples(non_toxic_df, "doc_id", "text")
    }
    assert ids(exact_deduped_df) == sorted(max_id_by_text.values())
    assert set(ids(mixed_df)) <= set(ids(near_deduped_df))
    assert (
        set(ids(near_deduped_df))
        < set(ids(exact_deduped_df))
        < set(ids(non_toxic_df))
        < set(ids(docs_df))
    )
    copies = to_sorted_tuples(
        queries.plan_mix(near_deduped_df).filter("copies > 0"), "doc_id", "copies"
    )
    assert Counter(ids(mixed_df)) == dict(copies)
    assert ids(chunks_df.filter("start = 0")) == ids(mixed_df)
    assert ids(chunks_df.filter("start = 0 AND epoch = 1")) == [
        doc_id for doc_id, count in copies if count == 2
    ]


def test_all_stages_handle_dirty_rows(spark, data_dir):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "of the", None),
        *[(3, "to be", None)] * 2,
    ]
    input_df = docs_df = with_conflicting_columns(
        table(spark, rows, SOURCED_DOCS_SCHEMA)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert set(ids(docs_df)) == {3}


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], SOURCED_DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
