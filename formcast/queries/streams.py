"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from formcast.features.player import GAME_KEY
from formcast.session import new_scratch_path
from formcast.settings import TARGETS
from formcast.sources.schemas import GAME_LOGS, LOG_UPDATES, SHOTS
from formcast.sources.tables import load, load_stream
from formcast.streaming import logs as log_streams
from formcast.streaming import shots as shot_streams


def stream_log_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the game logs and return the rows for the updated keys."""
    logs = load(spark, data_dir, GAME_LOGS)
    updates = load_stream(spark, data_dir, LOG_UPDATES)
    merged = log_streams.log_upserts(
        logs, updates, new_scratch_path(spark, "upserts")
    ).catch_up()
    updated_keys = load(spark, data_dir, LOG_UPDATES).select(*GAME_KEY).distinct()
    return merged.join(updated_keys, list(GAME_KEY)).select(
        *GAME_KEY, "season_id", "game_date", "matchup", "minutes", *TARGETS, "update_id"
    )


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current rolling averages, updated incrementally as game logs arrive."""
    logs = load_stream(spark, data_dir, GAME_LOGS)
    job = log_streams.player_form(logs, new_scratch_path(spark, "form"))
    return job.catch_up().drop("recent_games")


def stream_game_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts and makes by zone per player-game, deduplicating redelivered shots."""
    shots = load_stream(spark, data_dir, SHOTS)
    job = shot_streams.game_zone_totals(shots, new_scratch_path(spark, "zones"))
    return job.catch_up().drop("shots")


def stream_daily_shot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null, late-arrival and range checks on the shots fetched each day."""
    shots = load_stream(spark, data_dir, SHOTS)
    return shot_streams.daily_shot_checks(
        shots, new_scratch_path(spark, "checks")
    ).catch_up()


def stream_orphan_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-games that have shots but no matching game log yet."""
    shots = load_stream(spark, data_dir, SHOTS)
    logs = load_stream(spark, data_dir, GAME_LOGS)
    return shot_streams.orphan_shots(
        shots, logs, new_scratch_path(spark, "orphans")
    ).catch_up()
