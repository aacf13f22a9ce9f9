"""Exploratory reports on the raw game logs and shots."""

from pyspark.sql import DataFrame, SparkSession

from formcast.plans import exploration
from formcast.reports import box_scores, shooting
from formcast.session import new_scratch_path
from formcast.sources.schemas import GAME_LOGS, SHOTS
from formcast.sources.tables import load


def explore_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 18 standard reports and return their sizes."""
    return exploration.explore_raw_data(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def describe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the targets and shot distance."""
    logs = load(spark, data_dir, GAME_LOGS)
    shots = load(spark, data_dir, SHOTS)
    return box_scores.describe_targets(logs, shots)


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each target."""
    return box_scores.target_histograms(load(spark, data_dir, GAME_LOGS))


def box_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of ten box score columns."""
    return box_scores.box_score_correlations(load(spark, data_dir, GAME_LOGS))


def rest_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean performance by rest days."""
    return box_scores.rest_impact(load(spark, data_dir, GAME_LOGS))


def back_to_back_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance in back-to-back games with all other games."""
    return box_scores.back_to_back_effect(load(spark, data_dir, GAME_LOGS))


def variation_by_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variability of each target by minutes played."""
    return box_scores.variation_by_minutes(load(spark, data_dir, GAME_LOGS))


def box_stats_by_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outliers for each target by minutes played."""
    return box_scores.box_stats_by_minutes(load(spark, data_dir, GAME_LOGS))


def hot_hand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether players perform better after an unusually good game."""
    return box_scores.hot_hand_effect(load(spark, data_dir, GAME_LOGS))


def hot_hand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each target after hot games and after normal games."""
    return box_scores.hot_hand_histograms(load(spark, data_dir, GAME_LOGS))


def home_away_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the league-wide home advantage."""
    return box_scores.home_away_effect(load(spark, data_dir, GAME_LOGS))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean performance by month of the season."""
    return box_scores.monthly_profile(load(spark, data_dir, GAME_LOGS))


def scoring_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each game's points, standardized per player."""
    return box_scores.scoring_zscores(load(spark, data_dir, GAME_LOGS))


def scoring_zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the scoring z-scores, standardized per player."""
    return box_scores.scoring_zscore_histogram(load(spark, data_dir, GAME_LOGS))


def scoring_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games more than two standard deviations from the player's scoring mean."""
    return box_scores.scoring_outliers(load(spark, data_dir, GAME_LOGS))


def autocorrelation_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of the top five players' stats at lags of up to ten games."""
    return box_scores.autocorrelation_top_players(load(spark, data_dir, GAME_LOGS))


def zone_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot counts and field goal percentage by court zone."""
    return shooting.zone_efficiency(load(spark, data_dir, SHOTS))


def distance_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field goal percentage for each distance with at least 100 attempts."""
    return shooting.distance_efficiency(load(spark, data_dir, SHOTS))


def shot_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots in 2D histograms of distance vs. outcome and of court location."""
    return shooting.shot_density_grid(load(spark, data_dir, SHOTS))


def zone_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's share of shots by season."""
    return shooting.zone_share_by_season(load(spark, data_dir, SHOTS))


def player_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of shots at the rim, from mid-range and from above the break."""
    shots = load(spark, data_dir, SHOTS)
    logs = load(spark, data_dir, GAME_LOGS)
    return shooting.player_zone_profile(shots, logs)


def shot_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to one of three shooting archetypes."""
    shots = load(spark, data_dir, SHOTS)
    logs = load(spark, data_dir, GAME_LOGS)
    return shooting.shot_archetypes(shots, logs)


def archetype_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shooting archetype's size, mean zone shares and example players."""
    return shooting.archetype_profiles(shot_archetypes(spark, data_dir))


def approx_shot_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shot table per season and overall, using low-cost approximate aggregates."""
    return shooting.approx_shot_overview(load(spark, data_dir, SHOTS))
