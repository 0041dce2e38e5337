"""Jobs that train, tune, analyse and apply load forecasters."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadloom.evaluation import regression, scoreboards
from loadloom.fleet import Fleet
from loadloom.functions.clock import decode_cyclical
from loadloom.jobs.workspace import Reports, SavedModel, Workspace
from loadloom.models import naive, search
from loadloom.models.boosting import REGRESSORS, LoadBooster, get_best_iteration
from loadloom.models.ridge import fit_ridge, ridge_forecast
from loadloom.models.scoring import feature_importance, predict_load
from loadloom.operators import history
from loadloom.operators.shaping import aggregate, stack
from loadloom.operators.splits import (
    is_test,
    is_training,
    assign_splits,
    period_name_expr,
    sample_for_tuning,
)
from loadloom.schemas import (
    BASELINE_SCOREBOARD_SCHEMA,
    KEY_COLUMNS,
    TUNED_SCOREBOARD_SCHEMA,
)
from loadloom.session import map_concurrently, run_concurrently
from loadloom.sources.storage import materialize
from loadloom.sources.tables import literal_table

LEARNED_BASELINES = ("ridge", *REGRESSORS)
BASELINES = (*naive.NAIVE_FORECASTS, *LEARNED_BASELINES)

SCOREBOARDS = {
    "baseline_regressors": BASELINE_SCOREBOARD_SCHEMA,
    "tuned_regressors": TUNED_SCOREBOARD_SCHEMA,
}


def train_baseline_regressors(
    workspace: Workspace, trainer: LoadBooster | None = None
) -> DataFrame:
    """Evaluate two naive and three learned forecasters on the test period and save the best.

    No model is saved if a naive forecast scores best. Pass an open ``trainer`` to reuse it.
    """
    spark = workspace.spark
    settings = workspace.settings
    topic = "baseline_regressors"
    features = workspace.stage("features")
    naive_df, ridge, boosted = run_concurrently(
        spark,
        lambda: naive.add_naive_predictions(features, settings),
        lambda: fit_ridge(features, settings),
        lambda: (
            trainer.fit_all(REGRESSORS)
            if trainer
            else _fit_boosted(workspace, *REGRESSORS)
        ),
    )
    models = {"ridge": ridge, **boosted}
    predictions = {
        name: naive.select_forecast(naive_df, name) for name in naive.NAIVE_FORECASTS
    }
    predictions |= {
        name: predict_load(model, features) for name, model in models.items()
    }
    test_dfs = {name: df.filter(is_test(settings)) for name, df in predictions.items()}

    scores = [
        regression.forecast_scores(test_dfs[name], {name: "predicted"})
        for name in BASELINES
    ]
    scoreboard = scoreboards.mark_best(reduce(DataFrame.union, scores), "r2", BASELINES)
    scoreboard = workspace.deliver(topic, "scoreboard", scoreboard)
    best_name = scoreboards.best_model(scoreboard)
    if best_name in models:
        workspace.save_model("regressor", best_name, models[best_name])
    best_rounds = [(name, get_best_iteration(model)) for name, model in boosted.items()]
    workspace.deliver_all(
        topic,
        {
            "best_rounds": lambda: literal_table(
                spark, best_rounds, {"model": "string", "best_round": "int"}
            ),
            "best_by_metric": lambda: scoreboards.best_by_metric(
                scoreboard, ["mae", "rmse", "r2"]
            ),
            "feature_importance": lambda: feature_importance(spark, boosted),
            "representative_traces": lambda: regression.representative_traces(
                test_dfs[best_name]
            ),
        },
    )
    return scoreboard


def search_regressors(workspace: Workspace) -> DataFrame:
    """Search boosted regressor hyperparameters on half the training rows and store the trials."""
    sample = sample_for_tuning(workspace.stage("features"), workspace.settings)
    with LoadBooster(sample, workspace.settings) as trainer:
        trials = search.search(trainer, search.REGRESSOR_STUDIES)
    return workspace.store("regressor_trials", trials)


def tune_regressors(workspace: Workspace) -> DataFrame:
    """Refit the best trials, rank them against the baselines and save the best learned model."""
    settings = workspace.settings
    topic = "tuned_regressors"
    features = workspace.stage("features")
    with LoadBooster(assign_splits(features, settings), settings) as trainer:
        baseline_scores, trials = run_concurrently(
            workspace.spark,
            lambda: _get_baseline_scoreboard(workspace, trainer),
            lambda: search_regressors(workspace),
        )
        best_configs = search.best_recipes(trials, search.REGRESSOR_STUDIES)
        tuned = trainer.fit_all(best_configs, settings.refit_max_rounds)

    scores = {
        name: _score_tuned_model(workspace, model) for name, model in tuned.items()
    }
    scoreboard = baseline_scores.unionByName(
        stack(scores, "model"), allowMissingColumns=True
    )
    scoreboard = scoreboards.mark_best(scoreboard, "r2", [*BASELINES, *tuned]).select(
        *TUNED_SCOREBOARD_SCHEMA
    )
    scoreboard = workspace.deliver(topic, "scoreboard", scoreboard)

    learned_names = [*LEARNED_BASELINES, *tuned]
    best_name = scoreboards.best_model(
        scoreboards.mark_best(
            scoreboard.filter(col("model").isin(learned_names)), "r2", learned_names
        )
    )
    model = tuned.get(best_name) or _load_or_fit_baseline(workspace, best_name)
    workspace.save_model("regressor", best_name, model)
    test_df = predict_load(model, features.filter(is_test(settings)))
    workspace.deliver_all(
        topic,
        {
            "feature_importance": lambda: feature_importance(
                workspace.spark, {best_name: model}
            ),
            "representative_traces": lambda: regression.representative_traces(test_df),
        },
    )
    return scoreboard


def analyse_regression_errors(workspace: Workspace) -> DataFrame:
    """Score the full feature table with the saved regressor and write error analysis reports."""
    settings = workspace.settings
    name, model, _ = saved_regressor(workspace)
    predictions = predict_load(model, workspace.stage("features")).selectExpr(
        *KEY_COLUMNS,
        f"{period_name_expr(settings)} AS split_name",
        f"{decode_cyclical('hour_sin', 'hour_cos', 24)} AS hour",
        f"{decode_cyclical('dow_sin', 'dow_cos', 7)} AS day_of_week",
        "target",
        "predicted",
        f"{regression.RESIDUAL} AS residual",
    )
    predictions = workspace.store("regression_predictions", predictions)
    test_df = predictions.filter(is_test(settings))
    importance = feature_importance(workspace.spark, {name: model})
    reports = {
        **_build_residual_reports(test_df),
        "error_by_station": partial(regression.error_by_station, test_df),
        "regression_overfit": partial(
            regression.regression_overfit, predictions, {name: "predicted"}
        ),
        "error_by_time": partial(regression.error_by_time, test_df),
        "error_by_magnitude": partial(regression.error_by_magnitude, test_df),
        "worst_predictions": partial(regression.worst_predictions, test_df),
        "prediction_sample": partial(
            regression.prediction_sample, test_df, seed=settings.seed
        ),
        "top_features": lambda: importance.filter("is_top15"),
    }
    scores_by_run = {
        topic: workspace.report(topic, "scoreboard", schema)
        for topic, schema in SCOREBOARDS.items()
        if workspace.has("reports", topic, "scoreboard")
    }
    scores_by_run["saved_regressor"] = regression.forecast_scores(
        test_df, {name: "predicted"}
    )
    reports["scoreboards"] = partial(stack, scores_by_run, "run")
    workspace.deliver_all("regression_errors", reports)
    return predictions


def report_residuals(workspace: Workspace, predictions: DataFrame) -> DataFrame:
    """Write the residual summary, box plot statistics and histogram, and return the summary."""
    return workspace.deliver_all("residuals", _build_residual_reports(predictions))[
        "residual_summary"
    ]


def analyse_baseline_residuals(workspace: Workspace) -> DataFrame:
    """Write sampled test predictions and binned residuals for each learned baseline."""
    settings = workspace.settings
    features = workspace.stage("features")
    models = dict.fromkeys(LEARNED_BASELINES) | {"ridge": fit_ridge(features, settings)}
    if models["ridge"]:
        models |= _fit_boosted(workspace, *REGRESSORS)
    test_df = features.filter(is_test(settings))
    output_cols = [*KEY_COLUMNS, "target", "predicted"]
    forecasts = {
        name: predict_load(model, test_df).select(output_cols)
        for name, model in models.items()
    }
    predictions = materialize(stack(forecasts, "model"))

    def sample_predictions(name: str) -> DataFrame:
        return regression.prediction_sample(
            predictions.filter(col("model") == name), 500, settings.seed
        )

    reports = {
        "residual_bins": partial(regression.residual_bins, predictions),
        "prediction_samples": lambda: stack(
            {name: sample_predictions(name) for name in models}, "model"
        ),
    }
    return workspace.deliver_all("baseline_residuals", reports)["residual_bins"]


def next_hour_forecast(workspace: Workspace) -> DataFrame:
    """Forecast each station's next hour with the saved regressor, fitting ridge if none exists.

    The regressor may predate the latest meter readings. Its own caps, codes and scaling apply.
    """
    saved_model = workspace.load_model("regressor", older_inputs=True)
    saved_model = saved_model or saved_regressor(workspace, default="ridge")
    fleet = workspace.fleet
    features = fleet.next_hour_features(
        saved_model.stations if saved_model else fleet.modelled_stations
    )
    return predict_load(saved_model and saved_model.pipeline, features).selectExpr(
        "customer_id", "timestamp_hour AS forecast_hour", "load_lag_1h", "predicted"
    )


def compare_model_iterations(workspace: Workspace) -> DataFrame:
    """Fit three ridge variants to show how residential stations and target leakage affect scores.

    Iteration 1 includes residential stations and leaks the target into the rolling windows.
    Iteration 2 drops those stations, and iteration 3 also removes the leakage. Only the targets are
    stored, since each of the three feature tables would take ten times as much space.
    """
    spark = workspace.spark
    settings = workspace.settings
    fleet = workspace.fleet
    with_residential = Fleet(
        spark, fleet.raw.folder, replace(settings, keep_residential=True)
    )
    map_concurrently(spark, lambda source: source.encodings, [with_residential, fleet])

    def evaluate_variant(source: Fleet, leak_target: bool) -> DataFrame:
        with_history = history.add_history_features(
            source.targets, leak_current=leak_target
        )
        features = source.features_from(with_history)
        counts = features.selectExpr(
            "count(DISTINCT customer_id) AS stations",
            f"count_if({is_training(settings)}) AS train_rows",
            f"count_if({is_test(settings)}) AS test_rows",
        )
        scores = aggregate(
            ridge_forecast(features, settings), regression.error_metrics()
        ).first()
        return counts.withColumns(
            {name: lit(scores[name]).cast("double") for name in ("mae", "rmse", "r2")}
        )

    variants = {1: (with_residential, True), 2: (fleet, True), 3: (fleet, False)}
    results = map_concurrently(
        spark, lambda variant: evaluate_variant(*variant), variants.values()
    )
    comparison = stack(dict(zip(variants, results, strict=True)), "iteration")
    return workspace.deliver(
        "iterations", "comparison", comparison.orderBy("iteration")
    )


def saved_regressor(
    workspace: Workspace, default: str = "boosted_deep"
) -> SavedModel | None:
    """Load the saved regressor, first fitting and saving the ``default`` baseline if needed."""
    if not workspace.has("models", "regressor") and (
        model := _fit_baseline(workspace, default)
    ):
        workspace.save_model("regressor", default, model)
    return workspace.load_model("regressor")


def _build_residual_reports(predictions: DataFrame) -> Reports:
    residuals = regression.residual_distribution(predictions)
    reports = (
        regression.residual_summary,
        regression.residual_box,
        regression.residual_histogram,
    )
    return {report.__name__: partial(report, residuals) for report in reports}


def _fit_baseline(workspace: Workspace, name: str) -> PipelineModel | None:
    if name == "ridge":
        return fit_ridge(workspace.stage_or_plan("features"), workspace.settings)
    return _fit_boosted(workspace, name)[name]


def _fit_boosted(workspace: Workspace, *names: str) -> dict[str, PipelineModel]:
    splits = assign_splits(workspace.stage("features"), workspace.settings)
    with LoadBooster(splits, workspace.settings) as trainer:
        return trainer.fit_all({name: REGRESSORS[name] for name in names})


def _get_baseline_scoreboard(workspace: Workspace, trainer: LoadBooster) -> DataFrame:
    if not workspace.has("reports", "baseline_regressors", "scoreboard"):
        return train_baseline_regressors(workspace, trainer)
    return workspace.report(
        "baseline_regressors", "scoreboard", BASELINE_SCOREBOARD_SCHEMA
    )


def _load_or_fit_baseline(workspace: Workspace, name: str) -> PipelineModel:
    """Load a learned baseline if it is saved; otherwise refit it, as training is deterministic."""
    saved_model = workspace.load_model("regressor")
    return (
        saved_model.pipeline
        if saved_model and saved_model.name == name
        else _fit_baseline(workspace, name)
    )


def _score_tuned_model(workspace: Workspace, model: PipelineModel) -> DataFrame:
    settings = workspace.settings
    test_metrics = regression.error_metrics(among=is_test(settings))
    train_r2 = regression.error_metrics(among=is_training(settings))["r2"]
    r2_gap = f"{train_r2} - {test_metrics['r2']}"
    agg_exprs = {
        "test_rows": f"count_if({is_test(settings)})",
        **test_metrics,
        "train_r2": train_r2,
        "r2_gap": r2_gap,
        "verdict": scoreboards.overfit_verdict(r2_gap),
    }
    return aggregate(predict_load(model, workspace.stage("features")), agg_exprs)
