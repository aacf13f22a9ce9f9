"""The baseline forecast that every model must beat: the mean of the player's last five games."""

from pyspark.sql import DataFrame

from formcast.features import player
from formcast.features.player import DATED_GAME_KEY, RECENT_GAMES
from formcast.operators.frames import to_long
from formcast.operators.metrics import with_residuals
from formcast.operators.splits import with_split
from formcast.settings import DEFAULT_SPLITS, TARGETS, SplitDates

# Per-game columns included in scored tables for the error reports.
GAME_CONTEXT_COLUMNS = (
    *DATED_GAME_KEY,
    "season_id",
    "player_name",
    "recent_min_avg",
    "is_home",
    "rest_days",
)


def baseline_feature(target: str) -> str:
    """Return the name of the feature column that holds the baseline forecast for ``target``."""
    return f"{target}_last_{RECENT_GAMES}"


def score_baseline(logs: DataFrame, dates: SplitDates = DEFAULT_SPLITS) -> DataFrame:
    """Return the baseline prediction, actual value and residual per eligible game and target."""
    features = (
        player.rolling_mean_features(dict.fromkeys(TARGETS, (RECENT_GAMES,)))
        + player.role_features()
    )
    games = with_split(player.select_eligible_games(logs, features), "game_date", dates)
    columns_by_target = {
        t: {"actual": t, "predicted": baseline_feature(t)} for t in TARGETS
    }
    scored = to_long(
        games, [*GAME_CONTEXT_COLUMNS, "minutes", "split"], "target", columns_by_target
    )
    return with_residuals(scored.filter("actual IS NOT NULL AND predicted IS NOT NULL"))
