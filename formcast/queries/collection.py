"""Queries that collect, ingest, validate and refresh the raw data."""

from pyspark.sql import DataFrame, SparkSession

from formcast.plans import collection, ingestion, refresh
from formcast.reports import validation
from formcast.session import new_scratch_path
from formcast.sources.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    LEAGUE_LOG,
    LOG_UPDATES,
    SHOTS,
)
from formcast.sources.tables import load, load_as_stored


def top_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top 200 players by regular-season minutes."""
    return collection.top_players_per_season(load(spark, data_dir, LEAGUE_LOG))


def collect_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five seasons of game logs for the top players by minutes in any of those seasons."""
    return collection.collect_game_logs(spark, data_dir, new_scratch_path(spark, "raw"))


def collect_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shots of the players whose game logs are collected."""
    return collection.collect_shots(spark, data_dir, new_scratch_path(spark, "raw"))


def ingest_log_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cached API responses into a typed game log table."""
    cached = load(spark, data_dir, API_RESPONSES)
    return ingestion.ingest_responses(
        cached, ingestion.GAME_LOG, new_scratch_path(spark, "ingest")
    )


def ingest_shot_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cached API responses into a typed shot table."""
    cached = load(spark, data_dir, API_RESPONSES)
    return ingestion.ingest_responses(
        cached, ingestion.SHOT_CHART, new_scratch_path(spark, "ingest")
    )


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each API request and whether it needs to be retried."""
    cached = load(spark, data_dir, API_RESPONSES)
    return ingestion.write_progress(cached, new_scratch_path(spark, "progress"))


def validate_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run size, date, null, duplicate and schema checks on the game logs."""
    return validation.validate_game_logs(load_as_stored(spark, data_dir, GAME_LOGS))


def validate_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shots and their consistency with the game logs, and record missing columns."""
    shots = load_as_stored(spark, data_dir, SHOTS)
    output_dir = new_scratch_path(spark, "validation")
    collection.store_schema_report(
        shots, SHOTS, validation.SHOT_REQUIREMENTS, output_dir
    )
    return validation.validate_shots(shots, load_as_stored(spark, data_dir, GAME_LOGS))


def missing_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-seasons with games that are in the league log but missing from the game logs."""
    league_log = load(spark, data_dir, LEAGUE_LOG)
    logs = load(spark, data_dir, GAME_LOGS)
    return validation.missing_game_logs(league_log, logs)


def reconcile_shots_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-games where the shot charts and the game logs do not match."""
    shots = load(spark, data_dir, SHOTS)
    logs = load(spark, data_dir, GAME_LOGS)
    return validation.reconcile_shots_with_logs(shots, logs)


def upsert_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily updates into the game logs and return each row with its ``outcome``."""
    logs = load(spark, data_dir, GAME_LOGS)
    updates = load(spark, data_dir, LOG_UPDATES)
    return refresh.upsert_game_logs(
        logs, updates, new_scratch_path(spark, "logs")
    ).select(
        *("player_id", "game_id", "season_id", "game_date", "player_name", "matchup"),
        *(
            "minutes",
            "fgm",
            "fga",
            "fg_pct",
            "reb",
            "ast",
            "tov",
            "pts",
            "update_id",
            "outcome",
        ),
    )


def refresh_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rolling averages that the daily updates insert, delete or update."""
    logs = load(spark, data_dir, GAME_LOGS)
    updates = load(spark, data_dir, LOG_UPDATES)
    return refresh.refresh_rolling_features(
        logs, updates, new_scratch_path(spark, "refresh")
    )
