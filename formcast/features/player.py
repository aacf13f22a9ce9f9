"""Features computed from a player's prior games.

Each feature group is a ``FeatureSet`` on ``PLAYER_TIMELINE``. Any combination of groups is computed
in a single shuffle. A game's features never depend on its own stats, later games or other players.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formcast.functions.basketball import home_flag
from formcast.functions.bins import BinSpec, cut, one_hot
from formcast.functions.literals import literal
from formcast.functions.numbers import exceeds, flag, safe_divide, zero_if_negligible
from formcast.operators.frames import aggregate
from formcast.operators.history import (
    FeatureSet,
    count_in_previous_days,
    with_history_features,
)
from formcast.operators.ranking import top_k_rows
from formcast.operators.timeline import RunningStats, Timeline
from formcast.settings import TARGETS

PLAYER_TIMELINE = Timeline(
    entity=("player_id",), time="game_date", tiebreak=("game_id",)
)
GAME_KEY = ("player_id", "game_id")
DATED_GAME_KEY = (*GAME_KEY, "game_date")

# Rolling window sizes, in games, for each box-score column.
ROLLING_WINDOWS = {
    **dict.fromkeys(("pts", "reb", "ast", "minutes", "fga", "fta", "tov"), (3, 5, 10)),
    **dict.fromkeys(("fg_pct", "fg3_pct", "ft_pct"), (5, 10)),
}
RECENT_GAMES = 5

# A week counts as full rest. It is both the default for a first game and the cap on rest days.
FULL_REST_DAYS = 7
OPENING_GAMES = 3

# Player roles, binned by mean minutes in recent games.
ROLE_BINS = BinSpec(
    (0, 10, 20, 30, 48), ("Bench", "Rotation", "Starter", "Star"), include_lowest=True
)

# Momentum is the short-window mean's relative change from the long-window mean.
# The epsilon prevents division by zero.
MOMENTUM_EPSILON = 1e-6
HOT_MOMENTUM_THRESHOLD = 0.1

# Efficiency rates as (numerator, denominator). The 0.44 factor converts free throws to possessions.
EFFICIENCY_RATES = {
    "true_shooting": ("pts", "2 * (fga + 0.44D * fta)"),
    "effective_fg": ("fgm + 0.5D * fg3m", "fga"),
    "assist_rate": ("48 * ast", "minutes"),
    "rebound_rate": ("48 * reb", "minutes"),
    "pts_per_minute": ("pts", "minutes"),
    "ft_rate": ("fta", "fga"),
    "three_point_rate": ("fg3a", "fga"),
}

# Games after a long absence or with very few minutes are not representative of a player's form.
MAX_NORMAL_REST_DAYS = 10
MIN_MINUTES = 5
AFTER_OPENING_GAMES_FILTER = f"season_game_num > {OPENING_GAMES}"
TRAINING_FILTER = "include_in_training = 1"


def compute_game_features(logs: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the key, date and ``features`` for each game with a non-null date."""
    return with_history_features(logs, PLAYER_TIMELINE, features).selectExpr(
        *DATED_GAME_KEY, *features.columns
    )


def rolling_mean_features(
    windows: Mapping[str, Sequence[int]] = ROLLING_WINDOWS,
) -> FeatureSet:
    """Define ``<column>_last_<n>``: the mean over the previous n games, or null with no values."""
    means = {
        f"{column}_last_{n}": PLAYER_TIMELINE.trailing_mean(column, n)
        for column, sizes in windows.items()
        for n in sizes
    }
    return FeatureSet([means])


def game_context() -> FeatureSet:
    """Define features for home/away, rest days and the game's number in the player's season."""
    season_games = RunningStats("season_games", within=("season_id",))
    return FeatureSet(
        windows=[
            {
                "_rest": f"coalesce({PLAYER_TIMELINE.days_since_previous()}, {FULL_REST_DAYS})"
            },
            {"_recent_rest": PLAYER_TIMELINE.trailing_mean("_rest", RECENT_GAMES)},
        ],
        running=[season_games],
        derived={
            "is_home": home_flag("matchup"),
            "rest_days": "_rest",
            "rest_days_capped": f"least(_rest, {FULL_REST_DAYS})",
            "back_to_back": flag("_rest <= 1"),
            "is_season_opener": flag(f"{season_games.count} < {OPENING_GAMES}"),
            "avg_rest_last_5": f"coalesce(_recent_rest, {FULL_REST_DAYS})",
            "season_game_num": f"int({season_games.count} + 1)",
        },
    )


def role_features() -> FeatureSet:
    """Define recent mean minutes and the derived role, as a label and as one-hot columns."""
    recent_minutes = "coalesce(_recent_minutes, 0)"
    label = cut(recent_minutes, ROLE_BINS)
    return FeatureSet(
        windows=[
            {"_recent_minutes": PLAYER_TIMELINE.trailing_mean("minutes", RECENT_GAMES)}
        ],
        derived={
            "min_role": label,
            "recent_min_avg": recent_minutes,
            **one_hot(label, ROLE_BINS.labels, "role"),
        },
    )


def trends(min_periods: int = 2) -> FeatureSet:
    """Define rolling slope and standard deviation; 0 with fewer than ``min_periods`` values."""
    window_exprs = {
        f"{column}_trend": PLAYER_TIMELINE.trailing_slope(
            column, RECENT_GAMES, min_periods
        )
        for column in (*TARGETS, "minutes")
    } | {
        f"{column}_volatility": PLAYER_TIMELINE.trailing_std(
            column, RECENT_GAMES, min_periods
        )
        for column in TARGETS
    }
    return FeatureSet(
        windows=[{f"_{name}": expr for name, expr in window_exprs.items()}],
        derived={name: zero_if_negligible(f"_{name}") for name in window_exprs},
    )


def season_mean_features() -> FeatureSet:
    """Define each target's season-to-date mean, which is 0 when there are no prior values."""
    season_stats = {
        t: RunningStats(f"season_{t}", t, within=("season_id",)) for t in TARGETS
    }
    return FeatureSet(
        running=list(season_stats.values()),
        derived={
            f"{t}_season_avg": f"coalesce({stats.mean}, 0)"
            for t, stats in season_stats.items()
        },
    )


def momentum_features() -> FeatureSet:
    """Define the 3-game mean's relative change from the 10-game mean, as a score and a flag."""
    means, scores = {}, {}
    for t in TARGETS:
        means[f"_{t}_short"] = PLAYER_TIMELINE.trailing_mean(t, 3, min_periods=2)
        means[f"_{t}_long"] = PLAYER_TIMELINE.trailing_mean(t, 10, min_periods=5)
        relative_change = safe_divide(
            f"_{t}_short - _{t}_long", f"_{t}_long + {literal(MOMENTUM_EPSILON)}"
        )
        scores[t] = f"coalesce({relative_change}, 0)"
    is_hot = {
        t: flag(f"{score} > {literal(HOT_MOMENTUM_THRESHOLD)}")
        for t, score in scores.items()
    }
    return FeatureSet(
        windows=[means],
        derived={
            **{f"{t}_hot_hand_score": scores[t] for t in TARGETS},
            **{f"{t}_hot_hand_binary": is_hot[t] for t in TARGETS},
        },
    )


def efficiency_features() -> FeatureSet:
    """Define ``EFFICIENCY_RATES`` over recent games, each computed as a ratio of sums."""
    rates = {
        name: PLAYER_TIMELINE.trailing_ratio(numerator, denominator, RECENT_GAMES)
        for name, (numerator, denominator) in EFFICIENCY_RATES.items()
    }
    return FeatureSet([rates])


def _career_stats(column: str) -> RunningStats:
    return RunningStats(f"career_{column}", column)


def _is_hot(value: str, career_stats: RunningStats) -> str:
    return exceeds(value, f"{career_stats.mean} + {career_stats.std}")


def _is_cold(value: str, career_stats: RunningStats) -> str:
    return exceeds(f"{career_stats.mean} - {career_stats.std}", value)


def hot_game_features(columns: Sequence[str] = TARGETS) -> FeatureSet:
    """Define ``<column>_after_hot_game``: whether the previous game exceeded career mean + 1 std."""
    return FeatureSet(
        windows=[
            {f"_previous_{column}": PLAYER_TIMELINE.lag(column) for column in columns}
        ],
        running=[_career_stats(column) for column in columns],
        derived={
            f"{c}_after_hot_game": _is_hot(f"_previous_{c}", _career_stats(c))
            for c in columns
        },
    )


def streaks() -> FeatureSet:
    """Define streak features comparing points in the last one or two games with career to date."""
    career_stats = _career_stats("pts")
    lagged_pts = {
        "_previous_pts": PLAYER_TIMELINE.lag("pts"),
        "_pts_before": PLAYER_TIMELINE.lag("pts", 2),
    }
    return FeatureSet(
        windows=[lagged_pts],
        running=[career_stats],
        derived={
            "prev_pts": "_previous_pts",
            "pts_mean": career_stats.mean,
            "pts_std": career_stats.std,
            "after_hot_game": _is_hot("_previous_pts", career_stats),
            "hot_streak": " AND ".join(
                _is_hot(column, career_stats) for column in lagged_pts
            ),
            "cold_streak": " AND ".join(
                _is_cold(column, career_stats) for column in lagged_pts
            ),
            "consistency": safe_divide(career_stats.mean, career_stats.std),
        },
    )


def home_advantage() -> FeatureSet:
    """Define prior home and away game counts, and each target's home mean minus its away mean."""
    venue_conditions = {
        "home": f"{home_flag('matchup')} = 1",
        "away": f"{home_flag('matchup')} = 0",
    }
    game_counts = {
        v: RunningStats(f"{v}_played", f"IF({condition}, 1, NULL)")
        for v, condition in venue_conditions.items()
    }
    venue_stats = {
        (venue, t): RunningStats(f"{venue}_{t}", f"IF({condition}, {t}, NULL)")
        for venue, condition in venue_conditions.items()
        for t in TARGETS
    }
    mean_diffs = {
        t: f"{venue_stats['home', t].mean} - {venue_stats['away', t].mean}"
        for t in TARGETS
    }
    return FeatureSet(
        running=[*game_counts.values(), *venue_stats.values()],
        derived={
            **{f"{venue}_games": stats.count for venue, stats in game_counts.items()},
            **{f"{t}_home_advantage": diff for t, diff in mean_diffs.items()},
        },
    )


def quality_flags() -> dict[str, str]:
    """Return expressions that flag games to exclude from training. Requires ``game_context``.

    Unlike the features, ``low_minutes`` uses the current game's minutes.
    """
    extreme_rest = flag(f"rest_days > {MAX_NORMAL_REST_DAYS}")
    low_minutes = flag(f"minutes < {MIN_MINUTES}")
    return {
        "include_in_training": flag(f"{extreme_rest} + {low_minutes} = 0"),
        "extreme_rest": extreme_rest,
        "low_minutes": low_minutes,
    }


def select_eligible_games(
    logs: DataFrame, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return the games used for training and evaluation, with ``game_context`` and ``features``.

    Opening games and flagged games are excluded, but still count as history for other games.
    """
    games = with_history_features(logs, PLAYER_TIMELINE, game_context() + features)
    return games.filter(
        f"{AFTER_OPENING_GAMES_FILTER} AND {quality_flags()['include_in_training']} = 1"
    )


def add_minutes_played(games: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each game's ``minutes``, which the feature table omits to prevent leakage."""
    minutes_played = aggregate(logs, GAME_KEY, {"minutes": "max(minutes)"})
    return games.join(minutes_played, list(GAME_KEY), "left")


def get_latest_games(logs: DataFrame, n: int) -> DataFrame:
    """Return each player's latest ``n`` distinct dated games; ``games_ago`` is 1 for the latest."""
    games = logs.filter("game_date IS NOT NULL").distinct()
    return top_k_rows(
        games,
        "game_date DESC, game_id DESC",
        n,
        PLAYER_TIMELINE.entity,
        rank="games_ago",
    )


def recent_workload(logs: DataFrame, days: int = 7) -> DataFrame:
    """Count the player's games in the ``days`` days before each game's date."""
    output_col = f"games_last_{days}_days"
    return count_in_previous_days(logs, PLAYER_TIMELINE, days, output_col).select(
        *DATED_GAME_KEY, output_col
    )


def filter_established_players(logs: DataFrame, min_games: int = 10) -> DataFrame:
    """Keep players with at least ``min_games`` games, adding ``player_games`` and ``game_num``."""
    all_games = RunningStats("all_games", whole=True)
    prior_games = RunningStats("earlier_games")
    count_features = FeatureSet(
        running=[all_games, prior_games],
        derived={
            "player_games": all_games.count,
            "game_num": f"{prior_games.count} + 1",
        },
    )
    return with_history_features(logs, PLAYER_TIMELINE, count_features).filter(
        f"player_games >= {min_games}"
    )
