"""Gradient-boosted trees for load regression and demand-level classification, as MLlib models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from loadloom.evaluation.classification import level_scores
from loadloom.functions.binning import LEVELS
from loadloom.functions.literals import literal
from loadloom.models.ensembles import GBTModel, to_mllib, get_gbt_stages
from loadloom.models.growing import BinnedRows, Fit, last_gain
from loadloom.models.histograms import TrainingConfig
from loadloom.models.scoring import (
    PROBABILITY_COLUMNS,
    THRESHOLD_COLUMNS,
    predict_levels_from_vectors,
    build_assembler,
)
from loadloom.schemas import KEY_COLUMNS, MODEL_INPUTS
from loadloom.session import map_concurrently
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.storage import get_shared_folder
from loadloom.sources.tables import literal_table

# Every task shuffles a full histogram for each tree level, so tasks should be few and large.
_MIN_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 1_000_000
_SMALL_TASKS = 8


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one boosted model."""

    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    row_fraction: float = 1.0
    input_fraction: float = 1.0
    # Classifiers only: apply class weights so that every demand level contributes equally.
    balanced: bool = False

    @property
    def depth(self) -> int:
        """Effective max depth. MLlib grows trees level-wise, so ``max_leaves`` also caps depth."""
        if self.max_leaves is None:
            return self.max_depth
        return min(self.max_depth, int(math.log2(self.max_leaves)))


class ValidationMetrics(NamedTuple):
    """A model's validation results: the reported score and the loss it minimises."""

    score: float
    loss: float


REGRESSORS = {
    "boosted_small": BoostingParams(max_depth=5, min_leaf_rows=20),
    "boosted_deep": BoostingParams(),
}
CLASSIFIERS = {
    "boosted_plain": BoostingParams(max_depth=5, min_leaf_rows=20),
    "boosted_balanced": BoostingParams(balanced=True),
}


def get_best_iteration(model: PipelineModel) -> int:
    """Return the best boosting round; for a classifier, the maximum across its threshold models."""
    return max(stage.getNumTrees for stage in get_gbt_stages(model))


def repartition_and_sort_by_key(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort station hours by key, deriving the partition count from ``row_count``.

    A given seed then yields the same trees regardless of cluster, storage layout or task retries.
    """
    num_partitions = math.ceil(
        max(
            min(row_count / _MIN_ROWS_PER_TASK, _SMALL_TASKS),
            row_count / _MAX_ROWS_PER_TASK,
        )
    )
    return df.repartition(num_partitions, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )


class BoostingTrainer(ABC):
    """Trains any number of models on the 'fit' split, with early stopping on 'validation'.

    Use it as a context manager; the data stays cached until the block exits.
    """

    score_name: str
    higher_is_better: bool
    _kind: type[GBTModel]
    _learned: str
    # The target of each ensemble: whether demand exceeds the given level, or the load if None.
    _levels: Sequence[int | None]

    def __init__(self, splits: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.spark = splits.sparkSession
        self.settings = settings
        training_df = splits.filter("split_name != 'test'")
        level_counts = (
            training_df.groupBy("split_name", "demand_level").count().collect()
        )
        self._fit_levels = {
            level: count for split, level, count in level_counts if split == "fit"
        }
        self.fit_rows = sum(self._fit_levels.values())
        self.validation_rows = sum(
            count for split, _, count in level_counts if split == "validation"
        )
        if not (self.fit_rows and self.validation_rows):
            raise ValueError(
                f"Too few feature rows before {settings.test_start} to fit a model."
            )

        self._training = training_df.selectExpr(
            "*",
            "split_name = 'validation' AS validates",
            f"xxhash64('boosting', {literal(settings.seed)}, {', '.join(KEY_COLUMNS)}) AS draw",
        )
        self._assembler = build_assembler()
        self._validation = self._assembler.transform(
            self._training.filter("validates")
        ).selectExpr("features", self._learned)

    def __enter__(self) -> Self:
        sc = self.spark.sparkContext
        checkpoint_dir = get_shared_folder(self.spark)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        binned = map_concurrently(
            self.spark,
            lambda level: BinnedRows(self._examples(level), MODEL_INPUTS),
            self._levels,
        )
        self._binned = dict(zip(self._levels, binned, strict=True))
        self._validation.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._validation.unpersist()
        for binned in self._binned.values():
            binned.release()

    def fit(
        self,
        params: BoostingParams,
        max_rounds: int | None = None,
        patience: int | None = None,
    ) -> PipelineModel:
        """Train with early stopping on validation loss and return the model at its best round."""
        return self._fit_together([params], max_rounds, patience)[0]

    def fit_all(
        self, params_by_name: dict[str, BoostingParams], max_rounds: int | None = None
    ) -> dict[str, PipelineModel]:
        """Fit several named models, sharing each pass over the data."""
        models = self._fit_together(list(params_by_name.values()), max_rounds)
        return dict(zip(params_by_name, models, strict=True))

    @abstractmethod
    def assess(self, model: PipelineModel, balanced: bool = False) -> ValidationMetrics:
        """Compute the metrics used for tuning. ``balanced`` must match the model's parameters."""

    @abstractmethod
    def _examples(self, level: int | None) -> DataFrame:
        """Return the training rows for one ensemble, with an ``outcome`` column."""

    def _fit_together(
        self,
        param_sets: Sequence[BoostingParams],
        max_rounds: int | None,
        patience: int | None = None,
    ) -> list[PipelineModel]:
        def fit_stages(level: int | None) -> list[GBTModel]:
            return [
                self._stage(fit)
                for fit in self._boost(level, param_sets, max_rounds, patience)
            ]

        stages_by_level = map_concurrently(self.spark, fit_stages, self._levels)
        return [
            PipelineModel([self._assembler, *stages])
            for stages in zip(*stages_by_level, strict=True)
        ]

    def _boost(
        self,
        level: int | None,
        param_sets: Sequence[BoostingParams],
        max_rounds: int | None = None,
        patience: int | None = None,
    ) -> list[Fit]:
        """Train one ensemble per parameter set, until early stopping or ``max_rounds``."""
        binned = self._binned[level]
        shared_config = {
            "level": level,
            "max_rounds": max_rounds or self.settings.max_rounds,
            "patience": patience or self.settings.patience,
            "seed": self.settings.seed,
            "largest_sum": 4
            * self.fit_rows
            * (binned.typical_outcome if level is None else 1),
        }
        class_weights = None if level is None else self._weights()
        return binned.boost(
            TrainingConfig(
                **asdict(params),
                **shared_config,
                depth=params.depth,
                weights=class_weights if params.balanced else None,
            )
            for params in param_sets
        )

    def _stage(self, fit: Fit) -> GBTModel:
        """Convert an ensemble to an MLlib model, truncated at its best round."""
        best_round = last_gain(fit.validation_losses, fit.plan.patience)
        return to_mllib(
            self.spark,
            self._kind,
            fit.trees[:best_round],
            self._binned[fit.plan.level].edges,
        )

    def _weights(self) -> list[float]:
        mean_class_size = self.fit_rows / len(LEVELS)
        return [
            mean_class_size / self._fit_levels.get(level, mean_class_size)
            for level in LEVELS
        ]


class LoadBooster(BoostingTrainer):
    """Trains regressors for the target, using squared-error loss."""

    score_name = "validation_rmse"
    higher_is_better = False
    _kind = GBTRegressionModel
    _learned = "target AS label"
    _levels = (None,)

    def assess(self, model: PipelineModel, balanced: bool = False) -> ValidationMetrics:
        """Score the model by validation RMSE, without clipping negative predictions."""
        loss = model.stages[-1].evaluateEachIteration(self._validation, "squared")[-1]
        return ValidationMetrics(math.sqrt(loss), loss)

    def validation_curve(self, params: BoostingParams) -> DataFrame:
        """Fit a model and return its fit and validation RMSE for each round until training stops."""
        (result,) = self._boost(None, [params])
        fit_rmse, validation_rmse = (
            [math.sqrt(loss) for loss in losses]
            for losses in (result.fit_losses, result.validation_losses)
        )
        best_index = validation_rmse.index(min(validation_rmse))
        rows = [
            (
                index + 1,
                self.fit_rows,
                self.validation_rows,
                *errors,
                index == best_index,
            )
            for index, errors in enumerate(zip(fit_rmse, validation_rmse, strict=True))
        ]
        schema = {
            "round_no": "int",
            "fit_rows": "bigint",
            "validation_rows": "bigint",
            "fit_rmse": "double",
            "validation_rmse": "double",
            "is_best": "boolean",
        }
        return literal_table(self.spark, rows, schema)

    def _examples(self, level: int | None) -> DataFrame:
        return self._training.selectExpr("*", "double(target) AS outcome")


class DemandClassifierTrainer(BoostingTrainer):
    """Trains demand-level classifiers.

    MLlib GBTs only support binary classification, but the levels are ordinal. Each threshold between
    adjacent levels therefore gets a binary model of whether demand exceeds it, fitted on rows at or
    above the lower level (a continuation-ratio model). Their losses sum to the overall loss, so
    early stopping applies to each independently.
    """

    score_name = "validation_f1_macro"
    higher_is_better = True
    _kind = GBTClassificationModel
    _learned = "demand_level"
    _levels = range(len(THRESHOLD_COLUMNS))

    def assess(self, model: PipelineModel, balanced: bool = False) -> ValidationMetrics:
        """Score the model by validation macro F1 across demand levels."""
        predictions = predict_levels_from_vectors(
            get_gbt_stages(model), self._validation
        )
        log_loss = (
            f"-ln(array({', '.join(PROBABILITY_COLUMNS)})[demand_level] + 1e-300)"
        )
        class_weight = (
            f"array({', '.join(map(literal, self._weights()))})[demand_level]"
        )
        mean_loss = expr(f"avg({log_loss} * {class_weight if balanced else 1}) AS loss")
        scores = level_scores(
            predictions.observe(observation := Observation(), mean_loss)
        )
        return ValidationMetrics(
            scores.select("f1_macro").collect()[0][0], observation.get["loss"]
        )

    def _examples(self, level: int | None) -> DataFrame:
        eligible_df = self._training.filter(
            f"demand_level >= {min(level, max(self._fit_levels))}"
        )
        return eligible_df.selectExpr("*", "tinyint(demand_level) AS outcome")

    def _stage(self, fit: Fit) -> GBTModel:
        stage = super()._stage(fit).setPredictionCol("").setRawPredictionCol("")
        return stage.setProbabilityCol(THRESHOLD_COLUMNS[fit.plan.level])
