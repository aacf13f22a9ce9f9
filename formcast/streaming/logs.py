"""Streaming jobs for game logs (box scores)."""

from pyspark.sql import DataFrame

from formcast.features import player
from formcast.operators.frames import aggregate
from formcast.plans import refresh
from formcast.settings import TARGETS
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.schemas import GAME_LOGS
from formcast.streaming.sink import MergeSink

FORM_STATS = (*TARGETS, "minutes")
FORM_WINDOWS = (3, 5, 10)
FORM_MEANS = {
    f"{stat}_last_{n}": (stat, n) for stat in FORM_STATS for n in FORM_WINDOWS
}

_GAME_FIELDS = {"game_date": "date", "game_id": "string"} | {
    stat: GAME_LOGS.columns[stat] for stat in FORM_STATS
}
FORM_SCHEMA = f"""
    player_id bigint, last_game_id string, last_game_date date,
    {", ".join(f"{name} double" for name in FORM_MEANS)},
    recent_games array<struct<{", ".join(f"{name}: {dtype}" for name, dtype in _GAME_FIELDS.items())}>>"""


def log_upserts(logs: DataFrame, updates: DataFrame, folder: str) -> MergeSink:
    """Upsert the latest version of each game log into a table initialized from ``logs``."""
    table = refresh.log_table(logs.sparkSession, f"{folder}/table")
    if not table.exists():
        table.replace(refresh.original_versions(logs))
    return MergeSink(updates, table, f"{folder}/progress", refresh.newest_versions)


def player_form(logs: DataFrame, folder: str) -> MergeSink:
    """Maintain one row of rolling averages per player, including the most recent game.

    Each row also stores those games in ``recent_games``, which is the only state needed. An older
    game can never re-enter the window, so duplicates count once no matter how late they arrive.
    """
    key = ["player_id"]
    table = KeyedTable(
        logs.sparkSession, f"{folder}/table", key, "year(last_game_date)", key
    )
    table.create_if_absent(FORM_SCHEMA)
    return MergeSink(
        logs.select("player_id", *_GAME_FIELDS),
        table,
        f"{folder}/progress",
        _update_form,
    )


def _update_form(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    existing_df = stored.selectExpr("player_id", "inline(recent_games)")
    recent_df = player.get_latest_games(
        existing_df.unionByName(arrived), max(FORM_WINDOWS)
    )
    mean_exprs = {
        name: f"avg(IF(games_ago <= {n}, {stat}, NULL))"
        for name, (stat, n) in FORM_MEANS.items()
    }
    return aggregate(
        recent_df,
        ["player_id"],
        {
            "last_game_id": "min_by(game_id, games_ago)",
            "last_game_date": "max(game_date)",
            **mean_exprs,
            "recent_games": f"sort_array(collect_list(struct({', '.join(_GAME_FIELDS)})))",
        },
    )
