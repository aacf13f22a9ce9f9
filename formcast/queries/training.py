"""Queries that train, select, publish and evaluate models on the feature table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formcast.features.table import FEATURES, build_features
from formcast.models import backtest, comparison, selection
from formcast.models.boosting import CAPPED_TREES, SAMPLED_TREES, ModelFamily
from formcast.models.data import ModelData, NoTrainingGamesError
from formcast.operators.frames import from_records
from formcast.plans import (
    ageing,
    evaluation,
    explanations,
    feature_groups,
    features,
    forecasts,
    linear,
    player_models,
    publishing,
    stages,
    trees,
    uncertainty,
)
from formcast.session import new_scratch_path, get_shared_dir
from formcast.sources.schemas import GAME_LOGS, GAME_SCHEDULE, SHOTS, TEAM_GAMES
from formcast.sources.tables import fingerprint, load, load_raw


def _load_feature_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, GAME_LOGS), load_raw(spark, data_dir, SHOTS)


def _build_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData(build_features(*_load_feature_inputs(spark, data_dir)), FEATURES)


def _materialize_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    feature_table = build_features(*_load_feature_inputs(spark, data_dir))
    return ModelData(
        features.write_by_year(feature_table, new_scratch_path(spark, "features")),
        FEATURES,
    )


def _read_model_data(spark: SparkSession, data_dir: str, folder: str) -> ModelData:
    features.write_features(*_load_feature_inputs(spark, data_dir), folder)
    return features.read_model_data(spark, folder)


def train_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train nine linear models per target and compare them to the baseline on validation data."""
    folder = new_scratch_path(spark, "linear")
    return linear.train_linear_models(_read_model_data(spark, data_dir, folder), folder)


def goal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target's best linear model to the baseline and the three MAE goal tiers."""
    scorecard_rows = []
    for row in comparison.evaluate_linear_sweep(
        _materialize_model_data(spark, data_dir)
    ):
        if row["is_best"]:
            scorecard_rows += comparison.build_goal_scorecard(
                row["target"], row["val_mae"], row["baseline_mae"]
            )
    return from_records(spark, scorecard_rows, comparison.SCORECARD_SCHEMA)


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test set with ridge models after a save/load round trip."""
    return linear.ridge_forecast(
        _materialize_model_data(spark, data_dir), new_scratch_path(spark, "ridge")
    )


def ridge_forecast_next_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ridge forecast for each active player's next scheduled game."""
    models = linear.ridge_models(_build_model_data(spark, data_dir))
    schedule = load(spark, data_dir, GAME_SCHEDULE)
    folder = new_scratch_path(spark, "next")
    return forecasts.store_model_forecasts(
        *_load_feature_inputs(spark, data_dir), schedule, models, folder
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the improvement over the baseline per season in an expanding-window backtest."""
    season_results = backtest.backtest_by_season(
        _materialize_model_data(spark, data_dir)
    )
    return from_records(spark, season_results, backtest.BACKTEST_SCHEMA)


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked linear coefficients of all features for each target."""
    coefficients = selection.build_coefficient_table(_build_model_data(spark, data_dir))
    return from_records(spark, coefficients, selection.COEFFICIENT_SCHEMA)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations on the training set."""
    matrix = selection.correlation_matrix(_build_model_data(spark, data_dir))
    return from_records(spark, matrix, selection.MATRIX_SCHEMA)


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature pairs with a correlation above 0.95."""
    pairs = selection.find_redundant_pairs(_build_model_data(spark, data_dir))
    return from_records(spark, pairs, selection.PAIR_SCHEMA)


def redundancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features that appear in the most redundant pairs."""
    counts = selection.count_redundant_pairs(_build_model_data(spark, data_dir))
    return from_records(spark, counts, selection.REDUNDANCY_SCHEMA)


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each feature with each target."""
    correlations = selection.target_correlations(
        _materialize_model_data(spark, data_dir)
    )
    return from_records(spark, correlations, selection.CORRELATION_SCHEMA)


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features to drop and why, saving the pruned list if accuracy is maintained."""
    folder = new_scratch_path(spark, "pruning")
    return linear.prune_features(
        _materialize_model_data(spark, data_dir), folder
    ).decisions


def validate_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each target's validation error stays within tolerance after feature pruning."""
    folder = new_scratch_path(spark, "pruning")
    return linear.prune_features(
        _materialize_model_data(spark, data_dir), folder
    ).verdicts


def compare_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge error per target without shot or trend features and with each optional group."""
    logs = load(spark, data_dir, GAME_LOGS)
    team_games = load(spark, data_dir, TEAM_GAMES)
    data = _build_model_data(spark, data_dir)
    path = new_scratch_path(spark, "comparison")
    return feature_groups.compare_feature_groups(data, logs, team_games, path)


def compare_recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge error per target with older games down-weighted at five decay rates."""
    data = _materialize_model_data(spark, data_dir)
    folder = new_scratch_path(spark, "recency")
    return ageing.compare_recency_weights(data, folder)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    return ageing.write_feature_drift(
        _materialize_model_data(spark, data_dir), new_scratch_path(spark, "drift")
    )


def train_player_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test set with per-player models for the top 100 players and a shared fallback."""
    data = _materialize_model_data(spark, data_dir)
    logs = load(spark, data_dir, GAME_LOGS)
    return player_models.train_player_models(
        data, logs, new_scratch_path(spark, "players")
    )


def _fit_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory for boosted fits, which lets an interrupted query resume."""
    return f"{get_shared_dir(spark)}/formcast/fits"


def _tune_target(
    spark: SparkSession, data_dir: str, target: str, family: ModelFamily
) -> DataFrame:
    grids = {(target, family.name): family.grids[target]}
    folder = new_scratch_path(spark, "tuned")
    tuning = trees.tune(
        _materialize_model_data(spark, data_dir),
        FEATURES,
        grids,
        folder,
        _fit_checkpoint_dir(spark),
    )
    return tuning.trials.drop("target", "family", "leaves", "grown_depth")


def tune_sampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate hyperparameters of boosting with row and feature subsampling for rebounds."""
    return _tune_target(spark, data_dir, "reb", SAMPLED_TREES)


def tune_leaf_capped_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate hyperparameters of boosting with a maximum leaf count for assists."""
    return _tune_target(spark, data_dir, "ast", CAPPED_TREES)


def blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error of four blends of a lasso and two boosted models for points."""
    data = _materialize_model_data(spark, data_dir)
    folder = new_scratch_path(spark, "blend")
    return trees.search_blend(data, folder, fits_dir=_fit_checkpoint_dir(spark))


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by gain importance in each target's boosted model."""
    data = _build_model_data(spark, data_dir)
    folder = new_scratch_path(spark, "gains")
    return trees.rank_features(data, folder, fits_dir=_fit_checkpoint_dir(spark))


def _select_features(data: ModelData, folder: str) -> Sequence[str]:
    """Return the pruned features, or all features if pruning is rejected or has no training data."""
    try:
        linear.prune_features(data, folder)
    except NoTrainingGamesError:
        return data.features
    return linear.reduced_features(data.spark, folder) or data.features


def train_seed_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test set with ten differently seeded boosted models and report their spread."""
    folder = new_scratch_path(spark, "ensemble")
    data = _read_model_data(spark, data_dir, folder)
    selected_features = _select_features(data, folder)
    return uncertainty.train_seed_ensemble(
        data, selected_features, folder, fits_dir=_fit_checkpoint_dir(spark)
    )


def _models_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the published-model directory, keyed by a fingerprint of the input files."""
    input_fingerprint = fingerprint(spark, data_dir, (GAME_LOGS, SHOTS))
    return f"{get_shared_dir(spark)}/formcast/models-{input_fingerprint}"


def _train_and_publish(data: ModelData, folder: str, models_dir: str) -> DataFrame:
    return publishing.train_and_publish(
        data, _select_features(data, folder), models_dir, folder
    )


def _ensure_published_models(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[ModelData, str]:
    """Return the model data and models directory, training and publishing first if needed."""
    data = _read_model_data(spark, data_dir, folder)
    models_dir = _models_dir(spark, data_dir)
    if not publishing.is_published(spark, models_dir):
        _train_and_publish(data, folder, models_dir)
    return data, models_dir


def train_and_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all models, publish the best one per target, and return the leaderboard."""
    folder = new_scratch_path(spark, "training")
    return _train_and_publish(
        _read_model_data(spark, data_dir, folder), folder, _models_dir(spark, data_dir)
    )


def evaluate_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the published models, training them first if none exist."""
    folder = new_scratch_path(spark, "evaluation")
    data, models_dir = _ensure_published_models(spark, data_dir, folder)
    assess = partial(evaluation.assess_models, data_dir=data_dir, output_dir=folder)
    scored = evaluation.evaluate_published_models(
        data, models_dir, folder, also=[assess]
    )
    return scored.select(
        "player_id",
        "game_id",
        "target",
        "game_date",
        "actual",
        "predicted",
        "error",
        "abs_error",
    )


def assess_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published models' test error by player group and situation, with 95% intervals."""
    folder = new_scratch_path(spark, "evaluation")
    scored = evaluation.score_test_games(
        *_ensure_published_models(spark, data_dir, folder), folder
    )
    return evaluation.assess_models(scored, data_dir, folder)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published-model validation and test forecasts with 95% prediction intervals by role."""
    folder = new_scratch_path(spark, "intervals")
    return uncertainty.forecast_intervals(
        *_ensure_published_models(spark, data_dir, folder), folder
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction interval width and test set coverage per target and role."""
    return uncertainty.interval_coverage(forecast_intervals(spark, data_dir))


def forecast_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the published models' forecast for each test game."""
    folder = new_scratch_path(spark, "contributions")
    return explanations.explain_forecasts(
        *_ensure_published_models(spark, data_dir, folder), folder
    )


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the size of their contributions to the published models' test forecasts."""
    return explanations.feature_reliance(forecast_contributions(spark, data_dir))


def refresh_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily updates and forecast each player's next game with the published models."""
    folder = new_scratch_path(spark, "daily")
    models_dir = _models_dir(spark, data_dir)
    if not publishing.is_published(spark, models_dir):
        train_and_publish_models(spark, data_dir)
    return forecasts.refresh_and_forecast(
        spark, data_dir, models_dir, f"{folder}/current_logs", f"{folder}/forecasts"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from ingestion to evaluation and report the rows written by each."""
    folders = stages.Folders.under(new_scratch_path(spark, "run"))
    return stages.run_stages(stages.Run(spark, data_dir, folders))
