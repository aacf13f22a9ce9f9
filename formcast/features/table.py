"""The feature table used to train all models: 81 features per player and game."""

from pyspark.sql import DataFrame

from formcast.features import calendar, player, shots
from formcast.features.calendar import DayBounds
from formcast.features.player import DATED_GAME_KEY, PLAYER_TIMELINE
from formcast.features.shots import PROFILE_TIMELINE
from formcast.operators.frames import broadcast_if_small, extend, project, union_batches
from formcast.operators.history import (
    HistorySpec,
    paired_history,
    with_segmented_history,
)
from formcast.operators.ranking import top_k_rows
from formcast.operators.segments import plan_segments
from formcast.operators.trailing import PAIRED
from formcast.session import checkpoint
from formcast.settings import TARGETS
from formcast.sources.schemas import SHOTS
from formcast.sources.tables import normalize_types

_ROLLING_FEATURES = player.rolling_mean_features()
_CONTEXT_FEATURES = player.game_context()
_ROLE_FEATURES = player.role_features()
_TREND_FEATURES = player.trends()
_SEASON_FEATURES = player.season_mean_features() + player.momentum_features()
_GAME_LOG_FEATURES = (
    _ROLLING_FEATURES
    + _CONTEXT_FEATURES
    + _ROLE_FEATURES
    + _TREND_FEATURES
    + _SEASON_FEATURES
)
_SHOT_FEATURES = shots.rolling_profile_features()

TRACKING_COLUMNS = ("player_id", "player_name", "game_id", "game_date", "season_id")
_LOG_COLUMNS = (*TRACKING_COLUMNS, "matchup", *player.ROLLING_WINDOWS)
FLAG_COLUMNS = (*player.quality_flags(), "min_role", "season_phase")
FEATURE_GROUPS = {
    "rolling_averages": _ROLLING_FEATURES.columns,
    "game_context": [*_CONTEXT_FEATURES.columns, *calendar.PROGRESS_COLUMNS],
    "player_role": [
        name for name in _ROLE_FEATURES.columns if name not in FLAG_COLUMNS
    ],
    "season_phase": list(calendar.PHASE_INDICATORS),
    "trends": _TREND_FEATURES.columns,
    "season_stats": _SEASON_FEATURES.columns,
    "shot_location": _SHOT_FEATURES.columns,
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
COLUMNS = (*TRACKING_COLUMNS, *FEATURES, *FLAG_COLUMNS, *TARGETS)
INDICATOR_COLUMNS = (
    *("is_home", "back_to_back", "is_season_opener"),
    *(name for name in FEATURES if name.startswith(("role_", "phase_"))),
    *(name for name in FEATURES if name.endswith("_binary")),
    *player.quality_flags(),
)

# Sampling one shot in ten gives roughly one row per game, accurate enough to detect skewed keys.
GAMES_PER_SHOT = 0.1


def _approximate_profile_keys(shot_rows: DataFrame) -> DataFrame:
    """Sample shots to approximate the profiles' key distribution without building the profiles."""
    return normalize_types(
        shot_rows.select(*PLAYER_TIMELINE.key).sample(GAMES_PER_SHOT, seed=0), SHOTS
    )


def build_rolling_shot_profiles(shot_rows: DataFrame) -> DataFrame:
    """For each game with shots, average the player's previous 5 and 10 shot profiles."""
    segments = plan_segments(_approximate_profile_keys(shot_rows), PLAYER_TIMELINE)
    history = with_segmented_history(
        shots.build_game_profiles(shot_rows), PROFILE_TIMELINE, _SHOT_FEATURES, segments
    )
    return history.selectExpr(*DATED_GAME_KEY, *_SHOT_FEATURES.columns)


def build_features(
    logs: DataFrame, shot_rows: DataFrame, day_bounds: DayBounds | None = None
) -> DataFrame:
    """Return ``COLUMNS`` and ``has_shots`` for each game after a player's first three of a season.

    Games without a shot chart get 0 for all shot features, which signals the missing chart to the
    model. Shots without a matching game log count as shooting history but produce no output row.
    Season progress is scaled with ``day_bounds``, which defaults to the bounds of all ``logs``.
    """
    bounds = calendar.compute_day_bounds(logs) if day_bounds is None else day_bounds
    profiles = shots.build_game_profiles(shot_rows)
    profile_keys = _approximate_profile_keys(shot_rows)
    return _build_all_game_features(logs, profiles, profile_keys, bounds).filter(
        player.AFTER_OPENING_GAMES_FILTER
    )


def build_upcoming_features(
    logs: DataFrame, shot_rows: DataFrame, games: DataFrame, day_bounds: DayBounds
) -> DataFrame:
    """Build features for ``games``, one upcoming game per player, including opening games.

    Each game must have ``season_id`` and ``is_home``. It is appended as a placeholder log and shot
    profile with null stats to the history its features depend on: the player's games on earlier
    dates that are in the lookback window or the same season. Features are then computed by the
    same code as the training table. ``day_bounds`` must match the bounds used for that table.
    """
    cutoff_exprs = {"_due": "game_date", "_due_season": "season_id"}
    cutoffs = broadcast_if_small(project(games, ["player_id"], cutoff_exprs))

    def filter_before_cutoff(df: DataFrame) -> DataFrame:
        return df.join(cutoffs, "player_id").filter("game_date < _due")

    def get_latest_rows(df: DataFrame, n: int) -> DataFrame:
        return top_k_rows(
            df, "game_date DESC, game_id DESC", n, PLAYER_TIMELINE.entity, "_age"
        ).drop("_age")

    prior_logs = filter_before_cutoff(logs)
    # A game in both the lookback window and the season is deduplicated like any duplicate log.
    log_parts = [
        get_latest_rows(
            prior_logs.dropDuplicates(list(PLAYER_TIMELINE.key)),
            _GAME_LOG_FEATURES.lookback,
        ),
        prior_logs.filter("season_id <=> _due_season"),
        project(
            games,
            [*DATED_GAME_KEY, "season_id"],
            {"matchup": "IF(is_home = 1, 'vs.', '@')"},
        ),
    ]
    all_profiles = shots.build_game_profiles(
        shot_rows.join(cutoffs, "player_id", "left_semi")
    )
    profile_parts = [
        get_latest_rows(filter_before_cutoff(all_profiles), _SHOT_FEATURES.lookback),
        games.select(*DATED_GAME_KEY),
    ]
    history = checkpoint(union_batches(log_parts).select(*_LOG_COLUMNS))
    profiles = checkpoint(
        union_batches(profile_parts).select(*DATED_GAME_KEY, *shots.PROFILE_METRICS)
    )
    features = _build_all_game_features(
        history, profiles, profiles.select(*PLAYER_TIMELINE.key), day_bounds
    )
    return features.join(games, list(DATED_GAME_KEY), "left_semi")


def _build_all_game_features(
    logs: DataFrame, profiles: DataFrame, profile_keys: DataFrame, bounds: DayBounds
) -> DataFrame:
    """Build features for all games, co-partitioning logs and shot profiles into the same segments.

    ``profile_keys`` only needs to approximate the key distribution of ``profiles``.
    """
    segments = plan_segments(
        logs.select(*PLAYER_TIMELINE.key).union(profile_keys), PLAYER_TIMELINE
    )
    history = paired_history(
        HistorySpec(logs, PLAYER_TIMELINE, _GAME_LOG_FEATURES),
        HistorySpec(profiles, PROFILE_TIMELINE, _SHOT_FEATURES),
        segments,
        keep=(*TRACKING_COLUMNS, "minutes", *TARGETS),
    )
    feature_table = extend(
        calendar.add_calendar_features(history, bounds),
        {
            **{name: f"coalesce({name}, 0)" for name in _SHOT_FEATURES.columns},
            **player.quality_flags(),
            "has_shots": PAIRED,
        },
    )
    return feature_table.selectExpr(*COLUMNS, "has_shots")
