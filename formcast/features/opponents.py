"""Opponent features: the player's head-to-head history and the opponent's ratings and pace."""

from pyspark.sql import DataFrame

from formcast.features.player import DATED_GAME_KEY
from formcast.functions.basketball import parse_opponent
from formcast.functions.numbers import safe_divide
from formcast.functions.windows import over
from formcast.operators.frames import aggregate, extend, project, union_batches
from formcast.operators.history import FeatureSet, with_history_features
from formcast.operators.timeline import RunningStats, Timeline
from formcast.settings import TARGETS

MATCHUP_TIMELINE = Timeline(("player_id", "opponent"), "game_date", ("game_id",))
OPPONENT_TIMELINE = Timeline(("opponent",), "game_date", ("game_id", "team_id"))

RECENT_MATCHUPS = 3
PACE_WINDOW = 10
RATINGS = ("off_rating", "def_rating")

MATCHUP_MEAN_COLUMNS = tuple(
    f"{t}_vs_opponent_{span}"
    for span in ("avg", f"last_{RECENT_MATCHUPS}")
    for t in TARGETS
)
OPPONENT_STAT_COLUMNS = (
    *(f"opp_{rating}" for rating in RATINGS),
    f"opp_pace_last_{PACE_WINDOW}",
)


def matchup_history(logs: DataFrame) -> DataFrame:
    """Return each game's prior matchup count and target means against the same opponent.

    Means are computed over all prior matchups and over the last three. A game with a null
    opponent has no prior matchups.
    """

    def if_opponent_known(expr: str) -> str:
        return f"IF(opponent IS NULL, NULL, {expr})"

    prior_matchups = RunningStats("meetings", if_opponent_known("1"))
    target_stats = {
        t: RunningStats(f"meetings_{t}", if_opponent_known(t)) for t in TARGETS
    }
    recent_means = {
        f"_{t}_recent": MATCHUP_TIMELINE.trailing_mean(
            if_opponent_known(t), RECENT_MATCHUPS
        )
        for t in TARGETS
    }
    features = FeatureSet(
        windows=[recent_means],
        running=[prior_matchups, *target_stats.values()],
        derived={
            "prior_meetings": prior_matchups.count,
            **{f"{t}_vs_opponent_avg": stats.mean for t, stats in target_stats.items()},
            **{
                f"{t}_vs_opponent_last_{RECENT_MATCHUPS}": f"_{t}_recent"
                for t in TARGETS
            },
        },
    )
    history = with_history_features(
        extend(logs, {"opponent": parse_opponent("matchup")}),
        MATCHUP_TIMELINE,
        features,
    )
    return history.selectExpr(
        *DATED_GAME_KEY, "opponent", "prior_meetings", *MATCHUP_MEAN_COLUMNS
    )


def opponent_context(logs: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return the opponent's season-to-date ratings and recent pace before each game's date.

    This is an as-of join that avoids a range condition. The lookup dates are unioned with each
    team's games, evaluated with window functions, and equi-joined back to the player's games.
    """
    join_keys = ["opponent", "season_id", "game_date"]
    games = project(
        logs.filter("game_date IS NOT NULL"),
        [*DATED_GAME_KEY, "season_id"],
        {"opponent": parse_opponent("matchup")},
    ).distinct()

    opponent_games = extend(team_games, {"opponent": "team_abbreviation"}).filter(
        "opponent IS NOT NULL"
    )
    pace_features = FeatureSet(
        [{"pace_after": OPPONENT_TIMELINE.inclusive_mean("pace", PACE_WINDOW)}]
    )
    pace_struct = f"IF(team_id IS NULL, NULL, struct({', '.join(OPPONENT_TIMELINE.order)}, pace_after))"
    daily_stats = aggregate(
        union_batches(
            [
                with_history_features(opponent_games, OPPONENT_TIMELINE, pace_features),
                games.select(*join_keys).distinct(),
            ]
        ),
        join_keys,
        {
            **{
                f"{r}_{agg}": f"{agg}({r})" for r in RATINGS for agg in ("sum", "count")
            },
            "latest": f"max({pace_struct})",
        },
    )

    prior_days_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    season_window = over(
        ["opponent", "season_id"], "unix_date(game_date)", prior_days_frame
    )
    all_seasons_window = over(["opponent"], "unix_date(game_date)", prior_days_frame)
    stat_exprs = {
        f"opp_{r}": safe_divide(
            f"sum({r}_sum) {season_window}", f"sum({r}_count) {season_window}"
        )
        for r in RATINGS
    }
    stat_exprs[f"opp_pace_last_{PACE_WINDOW}"] = (
        f"(max(latest) {all_seasons_window}).pace_after"
    )
    as_of_stats = project(daily_stats.repartition("opponent"), join_keys, stat_exprs)
    return games.join(as_of_stats, join_keys, "left").selectExpr(
        *DATED_GAME_KEY, "opponent", *OPPONENT_STAT_COLUMNS
    )
