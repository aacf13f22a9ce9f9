"""Queries for the five-game baseline: forecasts and error analysis on the test set."""

from pyspark.sql import DataFrame, SparkSession

from formcast.models import baseline
from formcast.operators.metrics import regression_metrics
from formcast.plans import evaluation, forecasts
from formcast.reports import errors
from formcast.session import new_scratch_path
from formcast.sources.outputs import write_table
from formcast.sources.schemas import GAME_LOGS, GAME_SCHEDULE, PLAYERS
from formcast.sources.tables import load


def _load_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.score_baseline(load(spark, data_dir, GAME_LOGS))


def _load_baseline_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_baseline_scores(spark, data_dir).filter("split = 'test'")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline forecast and error for every eligible game and target."""
    scored = _load_baseline_scores(spark, data_dir).select(
        *("player_id", "game_id", "target", "game_date", "split"),
        *("actual", "predicted", "error", "abs_error"),
    )
    return write_table(scored, new_scratch_path(spark, "baseline"))


def forecast_next_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each active player's forecast for their team's next scheduled game."""
    logs = load(spark, data_dir, GAME_LOGS)
    schedule = load(spark, data_dir, GAME_SCHEDULE)
    return forecasts.store_baseline_forecasts(
        logs, schedule, new_scratch_path(spark, "next")
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the five-game mean baseline, per split and target."""
    return regression_metrics(
        _load_baseline_scores(spark, data_dir), ["split", "target"]
    ).drop("mape")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail error quantiles per season and target."""
    return errors.approx_error_quantiles(_load_baseline_scores(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bias, spread and exact tail percentiles of the errors."""
    return errors.error_summary(_load_baseline_test_scores(spark, data_dir))


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the signed and absolute errors."""
    return errors.error_histograms(_load_baseline_test_scores(spark, data_dir))


def forecast_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games in a 2D histogram of actual vs. predicted values."""
    return errors.forecast_density_grid(_load_baseline_test_scores(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest errors per target, and write them along with their summary."""
    output_dir = new_scratch_path(spark, "worst")
    return evaluation.store_worst_predictions(
        _load_baseline_test_scores(spark, data_dir), output_dir
    )


def worst_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the 20 largest errors per target."""
    largest_errors = errors.worst_predictions(
        _load_baseline_test_scores(spark, data_dir)
    )
    return errors.worst_prediction_summary(largest_errors)


def error_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by quintile of the actual value."""
    return errors.error_by_level(_load_baseline_test_scores(spark, data_dir))


def error_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by venue (home or away) and by rest days."""
    return errors.error_by_situation(_load_baseline_test_scores(spark, data_dir))


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and mean actual values in each prediction decile."""
    return errors.calibration(_load_baseline_test_scores(spark, data_dir))


def forecast_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the forecasts for bias and for values outside a plausible range."""
    return errors.bias_audit(_load_baseline_test_scores(spark, data_dir))


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics overall, for the top players, and by position, rest and venue."""
    return errors.sliced_metrics(
        _load_baseline_test_scores(spark, data_dir), load(spark, data_dir, PLAYERS)
    )


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each target's mean absolute error."""
    return errors.mae_interval(_load_baseline_test_scores(spark, data_dir))
