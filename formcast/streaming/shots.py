"""Streaming jobs for shots. Each maintains an aggregate table by upserting complete rows."""

from pyspark.sql import DataFrame

from formcast.features.player import GAME_KEY
from formcast.features.shots import SHOT_FLAG_COLUMNS, ZONE_AGGREGATIONS
from formcast.functions.basketball import ZONES, map_zone
from formcast.functions.literals import literal
from formcast.operators.frames import aggregate, extend, project, union_batches
from formcast.reports import validation
from formcast.sources.keyed_table import KeyedTable, MergeFunction, take_changes
from formcast.streaming.sink import MergeSink

# Rows that match on these columns are duplicate deliveries of the same shot.
_SHOT_FIELDS = (
    "game_event_id",
    "shot_zone_basic",
    "shot_attempted_flag",
    "shot_made_flag",
)
SHOT_DEDUP_KEY = (*GAME_KEY, *_SHOT_FIELDS)

NUM_PARTITIONS = 64

# A shot chart is normally fetched the morning after the game.
MAX_ON_TIME_DELAY_DAYS = 1


def game_zone_totals(shots: DataFrame, folder: str) -> MergeSink:
    """Maintain deduplicated attempts and makes by zone for each player-game.

    Each row also stores the game's distinct ``shots``, which is the only state needed. Shots can
    arrive arbitrarily late, so a state store would have to retain an entry for every shot forever.
    """
    # The game ID prefix encodes game type and season, so a day's shots fall in one partition.
    partition_expr = f"pmod(hash(left(game_id, 5)), {NUM_PARTITIONS})"
    table = KeyedTable(
        shots.sparkSession, f"{folder}/table", GAME_KEY, partition_expr, ("game_id",)
    )
    key_schema, shot_schema = (
        shots.select(*columns).schema for columns in (GAME_KEY, _SHOT_FIELDS)
    )
    totals_ddl = ", ".join(f"{name} bigint" for name in ("n_shots", *ZONE_AGGREGATIONS))
    table.create_if_absent(
        f"{key_schema.toDDL()}, {totals_ddl}, shots array<{shot_schema.simpleString()}>"
    )
    return MergeSink(
        shots.select(*SHOT_DEDUP_KEY), table, f"{folder}/progress", _merge_shots
    )


def _merge_shots(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    existing_df = stored.selectExpr(*GAME_KEY, "inline(shots)")
    dedup_agg = {"shots": f"collect_set(struct({', '.join(_SHOT_FIELDS)}))"}
    flag_fields = ", ".join(
        f"coalesce(shot.{flag}, 0) AS {metric}"
        for metric, flag in SHOT_FLAG_COLUMNS.items()
    )
    zoned_expr = f"transform(shots, shot -> struct({map_zone('shot.shot_zone_basic')} AS zone, {flag_fields}))"
    games = extend(
        aggregate(existing_df.unionByName(arrived), GAME_KEY, dedup_agg),
        {"_zoned": zoned_expr},
    )
    total_exprs = {
        f"{zone}_{metric}": (
            f"aggregate(_zoned, 0L, (n, s) -> IF(s.zone = {literal(zone)}, n + s.{metric}, n))"
        )
        for metric in SHOT_FLAG_COLUMNS
        for zone in ZONES
    }
    return project(
        games,
        GAME_KEY,
        {"n_shots": "bigint(size(shots))", **total_exprs, "shots": "shots"},
    )


def daily_shot_checks(shots: DataFrame, folder: str) -> MergeSink:
    """Maintain null, late-arrival and range checks for each fetch date."""
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in validation.CRITICAL_SHOT_COLUMNS
    )
    daily_df = aggregate(
        extend(shots, {"fetch_date": "date(fetched_at)"}),
        ["fetch_date"],
        {
            "n_rows": "count(*)",
            "incomplete_rows": f"count_if({is_incomplete})",
            "late_rows": f"count_if(datediff(fetch_date, game_date) > {MAX_ON_TIME_DELAY_DAYS})",
            "fg_pct": validation.FG_PCT_EXPR,
            "max_distance": "max(shot_distance)",
        },
    )
    checks_df = daily_df.selectExpr(
        *("fetch_date", "n_rows", "incomplete_rows", "late_rows"),
        *("fg_pct", f"{validation.PLAUSIBLE_FG_PCT} AS fg_passed"),
        *(
            "max_distance",
            f"coalesce({validation.PLAUSIBLE_DISTANCE}, true) AS distance_passed",
        ),
    )
    return _build_sink(checks_df, folder, ("fetch_date",))


def orphan_shots(shots: DataFrame, logs: DataFrame, folder: str) -> MergeSink:
    """Track player-games that have shots but no game log yet.

    The two streams are unioned and aggregated by key. A stream-stream anti-join would need a
    watermark, after which a late game log could no longer resolve its orphan record.
    """
    combined_df = union_batches(
        [
            project(shots, GAME_KEY, {"seen": "date(fetched_at)", "is_log": "false"}),
            project(logs, GAME_KEY, {"is_log": "true"}),
        ]
    )
    games = aggregate(
        combined_df,
        GAME_KEY,
        {
            "shot_rows": "IF(bool_or(is_log), NULL, count(*))",
            "first_seen": "min(seen)",
            "last_seen": "max(seen)",
        },
    )
    return _build_sink(
        games, folder, GAME_KEY, bucket_by=("game_id",), resolve=_filter_open_games
    )


def _filter_open_games(stored: DataFrame, games: DataFrame) -> DataFrame:
    return games.filter("shot_rows IS NOT NULL")


def _build_sink(
    df: DataFrame,
    folder: str,
    key: tuple[str, ...],
    partition: str = "'all'",
    bucket_by: tuple[str, ...] = (),
    resolve: MergeFunction = take_changes,
) -> MergeSink:
    table = KeyedTable(df.sparkSession, f"{folder}/table", key, partition, bucket_by)
    table.create_if_absent(df.schema.toDDL())
    return MergeSink(df, table, f"{folder}/progress", resolve)
