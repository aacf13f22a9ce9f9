"""Teammate features: the player's usage rate and the number of absent starters.

A *lineup* is the set of box scores for one team in one game. Each lineup is aggregated to a single
row before any sorting, and no pairwise join between players is needed.
"""

from pyspark.sql import DataFrame

from formcast.features.player import (
    DATED_GAME_KEY,
    GAME_KEY,
    PLAYER_TIMELINE,
    RECENT_GAMES,
    role_features,
)
from formcast.functions.basketball import parse_team
from formcast.functions.literals import is_in
from formcast.functions.numbers import safe_divide
from formcast.operators.frames import aggregate, extend, project
from formcast.operators.history import (
    FeatureSet,
    with_segmented_history,
    with_history_features,
)
from formcast.operators.segments import plan_segments
from formcast.operators.timeline import RunningStats, Timeline
from formcast.session import checkpoint

LINEUP_TIMELINE = Timeline(
    ("team", "season_id"), "game_date", ("game_id",), has_copies=False
)
STARTING_ROLES = ("Starter", "Star")
USAGE_COLUMN = f"usage_rate_last_{RECENT_GAMES}"

# Possessions used by a player, scaled by 100 to keep sums exact. A free throw counts as 0.44.
PLAYS_EXPR = "100D * fga + 44D * fta + 100D * tov"
# Usage rate, in percent, when five players share the plays evenly.
BASELINE_USAGE_RATE = 20


def teammate_context(logs: DataFrame) -> DataFrame:
    """Return ``team``, recent usage rate and ``starters_out`` for each game with a non-null date.

    A game's usage rate is 20 times the player's plays per minute divided by the lineup's. It is
    null if a stat or the team is missing, or a denominator is 0. ``usage_rate_last_5`` is its mean
    over the previous five games. ``starters_out`` counts players who were starters or stars in any
    of the team's previous five lineups that season and have no box score for this game, regardless
    of team or date. It is null when the team is null.
    """
    derived_cols = {"team": parse_team("matchup"), "plays": PLAYS_EXPR}
    dated_logs = logs.filter("game_date IS NOT NULL")
    games = project(
        dated_logs, [*DATED_GAME_KEY, "season_id", "minutes"], derived_cols
    ).distinct()
    lineups = checkpoint(_aggregate_lineups(games))

    usage = safe_divide(
        f"{BASELINE_USAGE_RATE} * {safe_divide('plays', 'minutes')}", "plays_per_minute"
    )
    with_usage = extend(
        games.join(lineups, list(LINEUP_TIMELINE.key), "left"), {"usage": usage}
    )
    features = role_features() + FeatureSet(
        [{USAGE_COLUMN: PLAYER_TIMELINE.trailing_mean("usage", RECENT_GAMES)}]
    )
    # Detect skewed player keys from the logs so that sampling does not have to run the join.
    history = with_segmented_history(
        with_usage,
        PLAYER_TIMELINE,
        features,
        plan_segments(dated_logs, PLAYER_TIMELINE),
    )
    lineup_key = [*LINEUP_TIMELINE.entity, "lineup"]
    history = checkpoint(
        history.select(*DATED_GAME_KEY, *lineup_key, "min_role", USAGE_COLUMN)
    )

    next_lineups = {"lineup": f"explode(sequence(lineup + 1, lineup + {RECENT_GAMES}))"}
    starters = history.filter(is_in("min_role", STARTING_ROLES))
    absent_starters = (
        project(starters, ["player_id", *LINEUP_TIMELINE.entity], next_lineups)
        .distinct()
        .join(lineups.select(*lineup_key, "game_id"), lineup_key)
        .join(logs.select(*GAME_KEY).distinct(), list(GAME_KEY), "left_anti")
    )
    with_absences = history.join(
        aggregate(absent_starters, lineup_key, {"n_out": "count(*)"}),
        lineup_key,
        "left",
    )
    starters_out = {"starters_out": "IF(team IS NULL, NULL, coalesce(n_out, 0))"}
    return project(with_absences, [*DATED_GAME_KEY, "team", USAGE_COLUMN], starters_out)


def _aggregate_lineups(games: DataFrame) -> DataFrame:
    """Return each lineup's index in its team's season and plays per minute over non-null rows."""
    non_null_filter = "FILTER (WHERE plays IS NOT NULL AND minutes IS NOT NULL)"
    aggregations = {
        "plays_per_minute": safe_divide(
            f"sum(plays) {non_null_filter}", f"sum(minutes) {non_null_filter}"
        )
    }
    prior_lineups = RunningStats("lineups")
    return with_history_features(
        aggregate(games.filter("team IS NOT NULL"), LINEUP_TIMELINE.key, aggregations),
        LINEUP_TIMELINE,
        FeatureSet(running=[prior_lineups], derived={"lineup": prior_lineups.count}),
    )
