"""Score feature rows with fitted pipelines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from loadloom.functions.binning import LEVEL_NAMES, clip, argmax
from loadloom.functions.literals import literal
from loadloom.models.ensembles import (
    get_gbt_stages,
    from_mllib,
    compute_gain_importances,
)
from loadloom.models.histograms import score_batches
from loadloom.operators.shaping import with_columns
from loadloom.schemas import MODEL_INPUTS
from loadloom.sources.tables import literal_table

PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in LEVEL_NAMES)

# A classifier has one binary model per threshold, estimating P(demand > level | demand >= level).
THRESHOLD_COLUMNS = tuple(f"beyond_{name}" for name in LEVEL_NAMES[:-1])


def build_assembler() -> VectorAssembler:
    """Build the first stage of every pipeline, which vectorises the inputs with flags as 0 or 1."""
    return VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")


def predict_load(regressor: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` load, with negatives clipped to 0. Return no rows without a model."""
    if regressor is None:
        return df.filter("false").selectExpr("*", "double(0) AS predicted")
    if linear_expr := _linear_model_to_sql(regressor):
        return df.selectExpr("*", f"greatest({linear_expr}, 0) AS predicted")
    predicted_expr = f"{clip('prediction', low=0)} AS predicted"
    if get_gbt_stages(regressor):
        scored_df = df.withColumn(
            "prediction", _ensemble_scores_column(df.sparkSession, regressor)[0]
        )
    else:
        scored_df = regressor.transform(df)
    return scored_df.selectExpr(*df.columns, predicted_expr)


def predict_demand_level(classifier: PipelineModel, df: DataFrame) -> DataFrame:
    """Add each demand level's probability, the most likely level and its ``confidence``."""
    negative_probs = [
        f"1 / (1 + exp(2 * edge_scores[{index}]))"
        for index in range(len(THRESHOLD_COLUMNS))
    ]
    threshold_exprs = {
        name: f"array({prob}, 1 - {prob})"
        for name, prob in zip(THRESHOLD_COLUMNS, negative_probs)
    }
    scored_df = df.withColumn(
        "edge_scores", _ensemble_scores_column(df.sparkSession, classifier)
    )
    return _add_level_probabilities(
        with_columns(scored_df, threshold_exprs).drop("edge_scores")
    )


def predict_levels_from_vectors(
    models: Sequence[GBTClassificationModel], assembled_df: DataFrame
) -> DataFrame:
    """Like ``predict_demand_level``, for rows that already have a feature vector."""
    df = assembled_df
    for column, model in zip(THRESHOLD_COLUMNS, models, strict=True):
        df = model.transform(df).withColumn(column, vector_to_array(column))
    return _add_level_probabilities(df)


def add_predicted_level(df: DataFrame) -> DataFrame:
    """Add ``predicted_level`` (the lowest on ties) and its probability as ``confidence``."""
    return df.selectExpr(
        "*",
        f"{argmax(PROBABILITY_COLUMNS)} AS predicted_level",
        f"greatest({', '.join(PROBABILITY_COLUMNS)}) AS confidence",
    )


def feature_importance(
    spark: SparkSession, models: dict[str, PipelineModel], top_n: int = 15
) -> DataFrame:
    """Rank each model's features by their share of the total split gain.

    Ridge models use the share of the absolute standardised coefficients instead.
    """
    rows = []
    for name, model in models.items():
        gbt_stages = get_gbt_stages(model)
        weights = (
            compute_gain_importances(gbt_stages)
            if gbt_stages
            else abs(model.stages[-1].coefficients.toArray())
        )
        importances = dict(
            zip(MODEL_INPUTS, (weights / (weights.sum() or 1)).tolist(), strict=True)
        )
        ranked = sorted(
            MODEL_INPUTS, key=lambda feature: (-importances[feature], feature)
        )
        rows += [
            (name, feature, importances[feature], rank, rank <= top_n)
            for rank, feature in enumerate(ranked, 1)
        ]
    schema = {
        "model": "string",
        "feature": "string",
        "importance": "double",
        "importance_rank": "int",
        f"is_top{top_n}": "boolean",
    }
    return literal_table(spark, rows, schema)


def _ensemble_scores_column(spark: SparkSession, model: PipelineModel) -> Column:
    """Return an array column with the raw score of each GBT stage.

    MLlib traverses every tree one row at a time. This evaluates each split on a whole column.
    """
    input_cols = model.stages[0].getInputCols()
    stages = (from_mllib(spark, stage) for stage in get_gbt_stages(model))
    ensembles = [
        (trees, dict(zip(input_cols, bin_edges, strict=True)))
        for trees, bin_edges in stages
    ]

    @arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return score_batches(batches, ensembles)

    return score(
        expr(f"struct({', '.join(f'double({name}) AS {name}' for name in input_cols)})")
    )


def _add_level_probabilities(df: DataFrame) -> DataFrame:
    """Chain the conditional probabilities in ``THRESHOLD_COLUMNS`` into per-level probabilities."""
    probabilities, at_least_prob = [], "1"
    for column in THRESHOLD_COLUMNS:
        probabilities.append(f"{at_least_prob} * {column}[0]")
        at_least_prob += f" * {column}[1]"
    scored_df = with_columns(
        df, dict(zip(PROBABILITY_COLUMNS, [*probabilities, at_least_prob], strict=True))
    )
    return add_predicted_level(scored_df.drop(*THRESHOLD_COLUMNS))


def _linear_model_to_sql(regressor: PipelineModel) -> str | None:
    """Return a ridge model as SQL, or None for other models. SQL avoids two vectors per row."""
    match regressor.stages:
        case [
            VectorAssembler() as assembler,
            ElementwiseProduct() as scaler,
            LinearRegressionModel(),
        ]:
            ridge = regressor.stages[-1]
            coefficients = (
                scaler.getScalingVec().toArray() * ridge.coefficients.toArray()
            ).tolist()
            terms = zip(
                [*coefficients, ridge.intercept],
                [*assembler.getInputCols(), 1],
                strict=True,
            )
            return " + ".join(
                f"{literal(coef)} * double({name})" for coef, name in terms
            )
    return None
