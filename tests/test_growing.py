"""Tests for boosting on binned rows: MLlib parity, distributed training and Spark job counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from loadloom import Settings
from loadloom.models.boosting import (
    CLASSIFIERS,
    DemandClassifierTrainer,
    LoadBooster,
    BoostingParams,
)
from loadloom.models.ensembles import get_gbt_stages
from loadloom.models.scoring import (
    PROBABILITY_COLUMNS,
    predict_levels_from_vectors,
    build_assembler,
    predict_demand_level,
    predict_load,
)
from loadloom.schemas import MODEL_INPUTS
from loadloom.sources.storage import materialize

NUM_ROWS = 8_000


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic fit/validation rows. Features have cardinality 1 to thousands; some are sparse."""
    rng = np.random.default_rng(7)
    cardinalities = np.resize([2, 5_000, 24, 1, 300], len(MODEL_INPUTS))
    inputs = (
        rng.integers(0, cardinalities, (NUM_ROWS, len(cardinalities))) / cardinalities
    )
    inputs[:, 4] *= rng.random(NUM_ROWS) < 0.4
    load = (
        9 * inputs[:, 1] * inputs[:, 2]
        + 4 * inputs[:, 4]
        + inputs[:, -1]
        + rng.random(NUM_ROWS)
    )
    pdf = pd.DataFrame(inputs, columns=MODEL_INPUTS).assign(
        customer_id=np.arange(NUM_ROWS) % 7,
        timestamp_hour=pd.date_range(
            "2021-01-01", periods=NUM_ROWS, freq="h", tz="UTC"
        ),
        target=load,
        demand_level=np.digitize(load, [2, 4, 7]).astype("int32"),
        split_name=np.where(np.arange(NUM_ROWS) < 0.9 * NUM_ROWS, "fit", "validation"),
    )
    return materialize(spark.createDataFrame(pdf).coalesce(2))


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_tree_debug_strings(model) -> list[list[str]]:
    return [stage.toDebugString.splitlines()[1:] for stage in get_gbt_stages(model)]


def test_regressor_matches_mllib(rows):
    with LoadBooster(rows, Settings(max_rounds=4)) as trainer:
        (actual,) = get_gbt_stages(
            trainer.fit(BoostingParams(max_depth=8, min_leaf_rows=25))
        )
    train_df = build_assembler().transform(rows.where("split_name = 'fit'"))
    train_df = train_df.withColumnRenamed("target", "label")
    estimator = GBTRegressor(
        maxIter=4, stepSize=0.05, maxDepth=8, maxBins=64, minInstancesPerNode=25
    )
    expected = estimator.fit(train_df)
    predictions = (
        model.transform(train_df).select("prediction").collect()
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*predictions, atol=1e-7)


def test_balanced_classifier_matches_mllib(rows):
    rounded_exprs = [f"round({name}, 1) AS {name}" for name in MODEL_INPUTS]
    rows = rows.selectExpr(f"* EXCEPT ({', '.join(MODEL_INPUTS)})", *rounded_exprs)
    with DemandClassifierTrainer(rows, Settings(max_rounds=4)) as trainer:
        actual = get_gbt_stages(
            trainer.fit(BoostingParams(max_depth=3, min_leaf_rows=25, balanced=True))
        )[1]
    weighted_df = rows.where("split_name = 'fit'").selectExpr(
        "*",
        "double(demand_level > 1) AS label",
        f"{0.9 * NUM_ROWS / 4}d / count(*) OVER (PARTITION BY demand_level) AS weight",
    )
    train_df = build_assembler().transform(weighted_df.where("demand_level >= 1"))
    estimator = GBTClassifier(
        maxIter=4, stepSize=0.05, maxDepth=3, maxBins=64, weightCol="weight"
    )
    models = actual, estimator.setMinInstancesPerNode(25).fit(
        train_df
    ).setProbabilityCol("beyond_low")
    results = (
        model.transform(train_df).select("beyond_low").collect() for model in models
    )
    np.testing.assert_allclose(
        *([row[0][1] for row in result] for result in results), atol=1e-7
    )
    np.testing.assert_allclose(
        *(model.featureImportances.toArray() for model in models), atol=1e-7
    )


def test_trainer_rejects_null_feature_values(rows):
    null_expr = "if(customer_id = 3, NULL, load_lag_1h) AS load_lag_1h"
    trainer = LoadBooster(rows.selectExpr("* EXCEPT (load_lag_1h)", null_expr))
    with pytest.raises(
        PythonException, match="load_lag_1h has missing values"
    ), trainer:
        pass


def test_validation_curve_runs_in_one_spark_job(spark, rows):
    with LoadBooster(rows, Settings(max_rounds=30)) as trainer:
        assert (
            count_spark_jobs(spark, lambda: trainer.validation_curve(BoostingParams()))
            == 1
        )


def test_classifiers_on_small_data_run_fewer_spark_jobs_than_trees(spark, rows):
    with DemandClassifierTrainer(rows, Settings(max_rounds=20)) as trainer:
        assert (
            0 < count_spark_jobs(spark, lambda: trainer.fit_all(CLASSIFIERS)) < 6 * 20
        )


def test_predict_load_is_vectorized_and_matches_mllib(rows):
    with LoadBooster(rows, Settings(max_rounds=5)) as trainer:
        model = trainer.fit(BoostingParams(max_depth=9))
    actual = predict_load(model, rows).select("predicted")
    assert "ArrowEvalPython" in actual._jdf.queryExecution().executedPlan().toString()
    expected = model.transform(rows).selectExpr("greatest(prediction, 0)")
    np.testing.assert_allclose(actual.collect(), expected.collect(), rtol=1e-12)
    assert (
        predict_load(model, rows.where("target < 0")).select("predicted").collect()
        == []
    )


def test_predict_demand_level_is_vectorized_and_matches_mllib(rows):
    with DemandClassifierTrainer(rows, Settings(max_rounds=5)) as trainer:
        model = trainer.fit(CLASSIFIERS["boosted_balanced"])
    actual = predict_demand_level(model, rows).select(
        *PROBABILITY_COLUMNS, "predicted_level"
    )
    assert (
        actual._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    expected = predict_levels_from_vectors(
        get_gbt_stages(model), build_assembler().transform(rows)
    ).select(actual.columns)
    np.testing.assert_allclose(actual.collect(), expected.collect(), atol=1e-12)
