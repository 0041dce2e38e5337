"""Jobs that train, tune and analyse demand-level classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadloom.evaluation import classification, scoreboards
from loadloom.evaluation.regression import representative_traces
from loadloom.functions.binning import demand_level
from loadloom.jobs.regression import saved_regressor
from loadloom.jobs.workspace import Reports, SavedModel, Workspace
from loadloom.models import naive, search
from loadloom.models.boosting import CLASSIFIERS, DemandClassifierTrainer
from loadloom.models.scoring import (
    PROBABILITY_COLUMNS,
    predict_demand_level,
    feature_importance,
    predict_load,
)
from loadloom.operators import splits
from loadloom.operators.shaping import with_columns, stack
from loadloom.schemas import KEY_COLUMNS
from loadloom.session import map_concurrently, run_concurrently
from loadloom.sources.storage import materialize

_TEST_SET_REPORTS = (
    classification.confidence_histograms,
    classification.class_report,
    classification.confusion_matrix,
    classification.error_adjacency,
    classification.accuracy_by_time,
    classification.confidence_summary,
    classification.calibration_curve,
    classification.regression_vs_classifier,
)


def search_classifiers(workspace: Workspace) -> DataFrame:
    """Tune boosted classifier hyperparameters on half of the training rows and save the trials."""
    sample_df = splits.sample_for_tuning(
        workspace.stage("features"), workspace.settings
    )
    with DemandClassifierTrainer(sample_df, workspace.settings) as trainer:
        trials_df = search.search(trainer, search.CLASSIFIER_STUDIES)
    return workspace.store("classifier_trials", trials_df)


def train_demand_classifiers(workspace: Workspace) -> DataFrame:
    """Train default and tuned classifiers, evaluate them and save the best.

    No model is saved if the majority-class baseline scores best.
    """
    spark = workspace.spark
    settings = workspace.settings
    report_group = "classifiers"
    features_df = splits.assign_splits(workspace.stage("features"), settings)
    with DemandClassifierTrainer(features_df, settings) as trainer:
        default_models, trials_df = run_concurrently(
            spark,
            lambda: trainer.fit_all(CLASSIFIERS),
            lambda: search_classifiers(workspace),
        )
        best_configs = search.best_recipes(trials_df, search.CLASSIFIER_STUDIES)
        tuned_models = trainer.fit_all(best_configs, settings.refit_max_rounds)
    models = default_models | tuned_models
    test_df = features_df.filter(splits.is_test(settings))

    def predict(name: str) -> DataFrame:
        scored = predict_demand_level(
            models[name], features_df if name in tuned_models else test_df
        )
        return materialize(
            scored.select("split_name", "demand_level", "predicted_level")
        )

    predictions = dict(
        zip(models, map_concurrently(spark, predict, models), strict=True)
    )
    test_predictions = {
        name: df.filter("split_name = 'test'") for name, df in predictions.items()
    }
    majority_df = test_df.withColumn(
        "predicted_level", naive.get_majority_level(features_df, settings)
    )
    metrics = {"majority": classification.level_scores(majority_df)}
    metrics |= {
        name: classification.level_scores(test_predictions[name]) for name in models
    }
    metrics |= {
        name: _add_overfit_metrics(metrics[name], predictions[name])
        for name in tuned_models
    }
    scoreboard_df = scoreboards.mark_best(
        stack(metrics, "model"), "f1_macro", list(metrics)
    )
    scoreboard_df = workspace.deliver(report_group, "scoreboard", scoreboard_df)

    confusion_matrices = {
        name: classification.confusion_matrix(test_predictions[name]) for name in models
    }
    reports = {
        "class_balance": partial(splits.class_balance, features_df),
        "confusion_matrices": partial(stack, confusion_matrices, "model"),
    }
    best_name = scoreboards.best_model(scoreboard_df)
    if best_name in models:
        workspace.save_model("classifier", best_name, models[best_name])
        reports |= _build_best_model_reports(
            workspace, best_name, models[best_name], test_df
        )
    workspace.deliver_all(report_group, reports)
    return scoreboard_df


def analyse_classifier_errors(workspace: Workspace) -> DataFrame:
    """Score features with both saved models and write error, confidence and comparison reports."""
    settings = workspace.settings
    features_df = workspace.stage("features")
    classifier, regressor = run_concurrently(
        workspace.spark,
        lambda: load_or_train_classifier(workspace),
        lambda: saved_regressor(workspace),
    )
    scored = predict_demand_level(
        classifier.pipeline, predict_load(regressor.pipeline, features_df)
    ).selectExpr(
        *KEY_COLUMNS,
        f"{splits.period_name_expr(settings)} AS split_name",
        f"{demand_level('target')} AS demand_level",
        "predicted_level",
        *PROBABILITY_COLUMNS,
        "confidence",
        f"{demand_level('predicted')} AS regression_level",
        "target",
        "predicted",
    )
    scored = workspace.store("level_predictions", scored)
    test_df = scored.filter(splits.is_test(settings))
    trace_cols = ("target", "predicted", "demand_level", "predicted_level")
    reports = {
        "representative_traces": partial(
            representative_traces, test_df, shown=trace_cols
        ),
        "classification_overfit": partial(
            classification.classification_overfit, scored
        ),
        **{
            report_fn.__name__: partial(report_fn, test_df)
            for report_fn in _TEST_SET_REPORTS
        },
    }
    workspace.deliver_all("classifier_errors", reports)
    return scored.drop("target", "predicted")


def report_confidence(workspace: Workspace, scored: DataFrame) -> DataFrame:
    """Write the confidence summary and histograms for any classifier, and return the summary."""
    report_fns = (
        classification.confidence_summary,
        classification.confidence_histograms,
    )
    reports = {
        report_fn.__name__: partial(report_fn, scored) for report_fn in report_fns
    }
    return workspace.deliver_all("confidence", reports)["confidence_summary"]


def load_or_train_classifier(workspace: Workspace) -> SavedModel:
    """Load the saved classifier, first training the default ``boosted_plain`` if none exists."""
    if not workspace.has("models", "classifier"):
        name = "boosted_plain"
        settings = workspace.settings
        features_df = splits.assign_splits(workspace.stage("features"), settings)
        with DemandClassifierTrainer(features_df, settings) as trainer:
            workspace.save_model("classifier", name, trainer.fit(CLASSIFIERS[name]))
    return workspace.load_model("classifier")


def _add_overfit_metrics(test_metrics_df: DataFrame, scored: DataFrame) -> DataFrame:
    train_metrics_df = classification.level_scores(
        scored.filter("split_name != 'test'")
    )
    f1_gap = train_metrics_df.select("f1_macro").scalar() - col("f1_macro")
    verdict = scoreboards.overfit_verdict("f1_gap")
    return with_columns(
        test_metrics_df.withColumn("f1_gap", f1_gap), {"verdict": verdict}
    )


def _build_best_model_reports(
    workspace: Workspace, name: str, model: PipelineModel, test_df: DataFrame
) -> Reports:
    """Build the best classifier's top-features report and a comparison with any saved regressor."""
    importance_df = feature_importance(workspace.spark, {name: model})
    reports = {"top_features": lambda: importance_df.filter("is_top15")}
    if regressor := workspace.load_model("regressor"):
        scored = predict_demand_level(model, predict_load(regressor.pipeline, test_df))
        reports["regression_vs_classifier"] = partial(
            classification.regression_vs_classifier, scored
        )
    return reports
