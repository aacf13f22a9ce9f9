"""Queries for the individual feature groups, the full feature table, and its splits."""

from pyspark.sql import DataFrame, SparkSession

from formcast.features import (
    calendar,
    events,
    opponents,
    player,
    shots,
    table,
    teammates,
)
from formcast.features.player import DATED_GAME_KEY, PLAYER_TIMELINE
from formcast.operators import checks, splits
from formcast.operators.history import sort_by_entity_and_time
from formcast.plans import features as jobs
from formcast.session import new_scratch_path
from formcast.settings import DEFAULT_SPLITS, TARGETS
from formcast.sources.schemas import EVENTS, GAME_LOGS, SHOTS, TEAM_GAMES
from formcast.sources.tables import load, load_raw


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's rolling averages over the 3, 5 and 10 games before each game."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.rolling_mean_features()
    )


def game_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the venue, rest days and season game number for each player-game."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.game_context()
    )


def player_role_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the player's role for each game based on recent minutes."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.role_features()
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's trend slope and volatility over the five games before each game."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.trends()
    )


def season_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's season-to-date averages and short-term momentum for each game."""
    form_features = player.season_mean_features() + player.momentum_features()
    return player.compute_game_features(load(spark, data_dir, GAME_LOGS), form_features)


def efficiency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting efficiency and per-minute rates over the player's previous five games."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.efficiency_features()
    )


def streak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag player-games that follow a hot game, a hot streak or a cold streak."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.streaks()
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's home vs. away performance difference before each game."""
    return player.compute_game_features(
        load(spark, data_dir, GAME_LOGS), player.home_advantage()
    )


def recent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's workload in the seven days before each game."""
    return player.recent_workload(load(spark, data_dir, GAME_LOGS))


def matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's history against the same opponent for each game."""
    return opponents.matchup_history(load(spark, data_dir, GAME_LOGS))


def opponent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opponent's point-in-time ratings and pace from before each game date."""
    logs = load(spark, data_dir, GAME_LOGS)
    team_games = load(spark, data_dir, TEAM_GAMES)
    return opponents.opponent_context(logs, team_games)


def teammate_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's recent usage share and the team's absent starters for each game."""
    return teammates.teammate_context(load(spark, data_dir, GAME_LOGS))


def season_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season day, scaled season progress and season phase for each game."""
    logs = load(spark, data_dir, GAME_LOGS)
    games = (
        logs.select(*DATED_GAME_KEY, "season_id")
        .filter("game_date IS NOT NULL")
        .distinct()
    )
    with_calendar = calendar.add_calendar_features(
        games, calendar.compute_day_bounds(logs)
    )
    return with_calendar.select(*DATED_GAME_KEY, *calendar.CALENDAR_COLUMNS)


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games of players with at least ten games, sorted by player and date."""
    games = player.filter_established_players(load(spark, data_dir, GAME_LOGS))
    columns = (*DATED_GAME_KEY, "season_id", *TARGETS, "player_games", "game_num")
    return sort_by_entity_and_time(games.select(*columns), PLAYER_TIMELINE)


def zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts and makes in long format: one row per player, game, date and zone."""
    return shots.aggregate_zone_totals(load_raw(spark, data_dir, SHOTS))


def game_shot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each player-game: attempts, shares and accuracy by zone, distance and quality."""
    return shots.build_game_profiles(load_raw(spark, data_dir, SHOTS))


def trailing_shot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's mean shot profile over the previous 5 and 10 games with shots."""
    return table.build_rolling_shot_profiles(load_raw(spark, data_dir, SHOTS))


def event_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features for user events, as is done for player-games."""
    return events.build_event_history(load(spark, data_dir, EVENTS))


def _build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.build_features(
        load(spark, data_dir, GAME_LOGS), load_raw(spark, data_dir, SHOTS)
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: 5 tracking columns, 81 features, 5 flags and 3 targets."""
    return _build_feature_table(spark, data_dir).selectExpr(*table.COLUMNS)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table's manifest, then read it back and return its summary."""
    output_dir = new_scratch_path(spark, "manifest")
    jobs.write_manifest(_build_feature_table(spark, data_dir), output_dir)
    return jobs.summarize_manifest(jobs.read_manifest(spark, output_dir))


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each feature and target. Models exclude games with nulls."""
    return checks.null_rates(
        _build_feature_table(spark, data_dir), (*table.FEATURES, *TARGETS)
    )


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each indicator column (role, phase, rest and quality) is set."""
    return checks.flag_summary(
        _build_feature_table(spark, data_dir), table.INDICATOR_COLUMNS
    )


def training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and summarize the train, validation and test splits."""
    output_dir = new_scratch_path(spark, "splits")
    return jobs.write_training_splits(_build_feature_table(spark, data_dir), output_dir)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three expanding-window cross-validation folds over the training split."""
    games = player.select_eligible_games(load(spark, data_dir, GAME_LOGS))
    train = games.filter(splits.split_conditions("game_date", DEFAULT_SPLITS)["train"])
    return splits.time_series_folds(train, "game_date")
