"""Data quality checks for completeness, plausibility and consistency of game logs and shots."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from formcast.features.player import GAME_KEY
from formcast.functions.literals import is_in
from formcast.functions.numbers import percent
from formcast.operators import checks
from formcast.operators.frames import aggregate, extend, union_batches
from formcast.settings import SEASONS
from formcast.sources.schemas import GAME_LOGS, SHOTS, Table
from formcast.sources.tables import game_date, nan_to_null


class SchemaRequirements(NamedTuple):
    """A table's required columns and the expected data types for a subset of them."""

    columns: Sequence[str]
    types: Mapping[str, str]


CRITICAL_LOG_COLUMNS = (
    *("player_id", "game_id", "game_date"),
    *("pts", "reb", "ast", "minutes", "fga", "fg_pct"),
)
OTHER_LOG_COLUMNS = (
    *("season_id", "matchup", "player_name"),
    *("fg3a", "fg3_pct", "fta", "ft_pct", "tov"),
)
LOG_REQUIREMENTS = SchemaRequirements(
    (*CRITICAL_LOG_COLUMNS, *OTHER_LOG_COLUMNS),
    {
        name: GAME_LOGS.columns[name]
        for name in ("player_id", "pts", "reb", "ast", "fg_pct")
    },
)

CRITICAL_SHOT_COLUMNS = (
    *("player_id", "game_id", "game_date"),
    *("shot_zone_basic", "shot_distance", "shot_made_flag", "shot_attempted_flag"),
)
SHOT_REQUIREMENTS = SchemaRequirements(
    [name for name in SHOTS.columns if name != "fetched_at"], {}
)
SHOT_CLOCK_KEY = (*GAME_KEY, "period", "minutes_remaining", "seconds_remaining")

# Plausibility bounds: league-wide field goal percentage is 40-50%, and a court is 94 feet long.
_FG_PCT_TEMPLATE = f"coalesce({percent('{}', '{}')}, 0)"
FG_PCT_EXPR = _FG_PCT_TEMPLATE.format("sum(shot_made_flag)", "sum(shot_attempted_flag)")
PLAUSIBLE_FG_PCT = "fg_pct BETWEEN 40 AND 50"
PLAUSIBLE_DISTANCE = "max_distance <= 95"

REGULAR_SEASON = "season_type = 'Regular Season'"


def _add_missing_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add missing schema columns as typed nulls so that every check can run.

    Also lowercases column names and replaces NaN with null.
    """
    df = nan_to_null(raw_df.toDF(*(name.lower() for name in raw_df.columns)))
    missing_columns = {
        name: dtype for name, dtype in table.columns.items() if name not in df.columns
    }
    return extend(
        df, {name: f"CAST(NULL AS {dtype})" for name, dtype in missing_columns.items()}
    )


def _profile_game_logs(logs: DataFrame) -> DataFrame:
    parsed_date = game_date(logs, GAME_LOGS)
    return checks.profile_table(
        logs, "season_id", "game_date", parsed_date, CRITICAL_LOG_COLUMNS
    )


def validate_game_logs(raw_logs: DataFrame) -> DataFrame:
    """Check row count, date range, nulls, duplicates and schema of raw game logs in two passes."""
    logs = _add_missing_columns(raw_logs, GAME_LOGS)
    content_report = checks.explode_findings(
        _profile_game_logs(logs),
        *checks.null_findings(CRITICAL_LOG_COLUMNS),
        *checks.date_findings(),
        more=checks.season_findings(),
    )
    key_report = checks.build_key_report(
        checks.profile_keys(logs, GAME_KEY, GAME_KEY), {"players": "player_id"}
    )
    report = union_batches(
        [
            content_report,
            key_report,
            checks.build_schema_report(raw_logs, *LOG_REQUIREMENTS),
        ]
    )
    return extend(report, {"amount": "bigint(amount)"}).withColumnRenamed("amount", "n")


def validate_shots(
    raw_shots: DataFrame, raw_logs: DataFrame, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Check raw shots for row count, nulls, duplicates, value ranges and consistency with logs.

    Each table is scanned twice: once to profile its values and once for its keys.
    """
    shots = _add_missing_columns(raw_shots, SHOTS)
    logs = _add_missing_columns(raw_logs, GAME_LOGS)
    range_check_aggs = {
        "made": ("sum", "shot_made_flag"),
        "attempted": ("sum", "shot_attempted_flag"),
        "max_distance": ("max", "shot_distance"),
    }
    profile = checks.profile_table(
        shots,
        "season",
        "game_date",
        game_date(shots, SHOTS),
        CRITICAL_SHOT_COLUMNS,
        range_check_aggs,
    )
    profile = extend(profile, {"fg_pct": _FG_PCT_TEMPLATE.format("made", "attempted")})
    log_date_bounds = (
        _profile_game_logs(logs).select(struct(*checks.DATE_BOUND_COLUMNS)).scalar()
    )
    content_report = checks.explode_findings(
        profile.withColumn("logged", log_date_bounds),
        *checks.null_findings(CRITICAL_SHOT_COLUMNS),
        checks.finding_expr("fg_pct", amount="fg_pct", passed=PLAUSIBLE_FG_PCT),
        checks.finding_expr(
            "max_distance", amount="max_distance", passed=PLAUSIBLE_DISTANCE
        ),
        *checks.date_range_findings("logged"),
        more=checks.season_findings(seasons),
    )
    key_report = checks.build_key_report(
        checks.profile_keys(shots, SHOT_CLOCK_KEY, GAME_KEY),
        {"players": "player_id", "games": "game_id"},
        logs.select(*GAME_KEY),
    )
    return content_report.unionByName(key_report)


def missing_game_logs(
    league_log: DataFrame, logs: DataFrame, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Return player-seasons with regular-season games in ``league_log`` but not in ``logs``."""
    regular_season_log = league_log.filter(
        f"{REGULAR_SEASON} AND {is_in('season', seasons)}"
    )
    expected_games = aggregate(
        regular_season_log, GAME_KEY, {"seasons": "collect_set(season)"}
    )
    logged_games = aggregate(logs, GAME_KEY, {"logged": "true"})
    games = extend(
        expected_games.join(logged_games, list(GAME_KEY), "left"),
        {"season": "explode(seasons)"},
    )
    missing_count = "count(*) - count(logged)"
    return aggregate(
        games,
        ["player_id", "season"],
        {
            "listed_games": "count(*)",
            "missing_games": missing_count,
            "missing_pct": percent(missing_count, "count(*)"),
            "whole_season": "count(logged) = 0",
        },
    ).filter("missing_games > 0")


def reconcile_shots_with_logs(shots: DataFrame, logs: DataFrame) -> DataFrame:
    """Return player-games with orphaned shots, a missing shot chart or mismatched totals."""
    chart_totals = {
        "chart_fga": "coalesce(sum(shot_attempted_flag), 0)",
        "chart_fgm": "coalesce(sum(shot_made_flag), 0)",
    }
    log_totals = {"log_fga": "max(fga)", "log_fgm": "max(fgm)"}
    shot_charts = aggregate(shots, GAME_KEY, chart_totals)
    box_scores = aggregate(logs, GAME_KEY, {**log_totals, "logged": "true"})
    problem_expr = """
        CASE WHEN logged IS NULL THEN 'orphan_shots'
             WHEN chart_fga IS NULL AND log_fga > 0 THEN 'no_chart'
             WHEN chart_fga != log_fga OR chart_fgm != log_fgm THEN 'mismatch' END"""
    comparison = extend(
        shot_charts.join(box_scores, list(GAME_KEY), "full"), {"problem": problem_expr}
    )
    return comparison.filter("problem IS NOT NULL").select(
        *GAME_KEY, "problem", *chart_totals, *log_totals
    )
