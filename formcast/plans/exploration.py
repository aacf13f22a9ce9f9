"""Job that generates all exploratory reports in one run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formcast.reports import box_scores, shooting
from formcast.sources import tables
from formcast.sources.outputs import write_reports
from formcast.sources.schemas import GAME_LOGS, SHOTS

LOG_REPORTS = (
    box_scores.target_histograms,
    box_scores.box_score_correlations,
    box_scores.rest_impact,
    box_scores.back_to_back_effect,
    box_scores.variation_by_minutes,
    box_scores.box_stats_by_minutes,
    box_scores.hot_hand_effect,
    box_scores.home_away_effect,
    box_scores.monthly_profile,
    box_scores.scoring_outliers,
    box_scores.autocorrelation_top_players,
)
SHOT_REPORTS = (
    shooting.zone_efficiency,
    shooting.distance_efficiency,
    shooting.shot_density_grid,
    shooting.zone_share_by_season,
)


def explore_raw_data(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each game log and shot report to its own table, and return the table sizes."""
    logs = tables.load(spark, data_dir, GAME_LOGS)
    shots = tables.load(spark, data_dir, SHOTS)
    reports = {
        "shot_archetypes": partial(shooting.shot_archetypes, shots, logs),
        "player_zone_profile": partial(shooting.player_zone_profile, shots, logs),
        "describe_targets": partial(box_scores.describe_targets, logs, shots),
        **{report.__name__: partial(report, logs) for report in LOG_REPORTS},
        **{report.__name__: partial(report, shots) for report in SHOT_REPORTS},
    }
    return write_reports(spark, reports, output_dir)
