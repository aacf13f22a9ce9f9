"""Schemas of the raw tables written by the collector."""

from collections.abc import Mapping
from dataclasses import dataclass

from formcast.functions.dates import (
    COMPACT_FORMAT,
    ISO_FORMAT,
    NAMED_MONTH_FORMAT,
    DateFormat,
)


@dataclass(frozen=True)
class Table:
    """A raw table definition: name, column types and accepted ``game_date`` formats."""

    name: str
    columns: Mapping[str, str]
    date_forms: tuple[DateFormat, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


GAME_LOGS = Table(
    "game_logs",
    {
        "player_id": "bigint",
        "game_id": "string",
        "season_id": "string",
        "game_date": "string",
        "player_name": "string",
        "matchup": "string",
        "wl": "string",
        "minutes": "double",
        "fgm": "bigint",
        "fga": "bigint",
        "fg_pct": "double",
        "fg3m": "bigint",
        "fg3a": "bigint",
        "fg3_pct": "double",
        "ftm": "bigint",
        "fta": "bigint",
        "ft_pct": "double",
        "reb": "bigint",
        "ast": "bigint",
        "stl": "bigint",
        "blk": "bigint",
        "tov": "bigint",
        "pts": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    (NAMED_MONTH_FORMAT, ISO_FORMAT),
)

LOG_UPDATES = Table(
    "log_updates", {"update_id": "bigint", **GAME_LOGS.columns}, GAME_LOGS.date_forms
)

SHOTS = Table(
    "shots",
    {
        "player_id": "bigint",
        "game_id": "string",
        "game_event_id": "bigint",
        "season": "string",
        "game_date": "string",
        "player_name": "string",
        "team_id": "bigint",
        "team_name": "string",
        "grid_type": "string",
        "period": "bigint",
        "minutes_remaining": "bigint",
        "seconds_remaining": "bigint",
        "event_type": "string",
        "shot_zone_basic": "string",
        "shot_zone_area": "string",
        "shot_zone_range": "string",
        "shot_distance": "bigint",
        "loc_x": "bigint",
        "loc_y": "bigint",
        "shot_attempted_flag": "bigint",
        "shot_made_flag": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    (COMPACT_FORMAT,),
)

LEAGUE_LOG = Table(
    "league_log",
    {
        "player_id": "bigint",
        "player_name": "string",
        "season": "string",
        "season_type": "string",
        "team_id": "bigint",
        "game_id": "string",
        "game_date": "string",
        "minutes": "double",
    },
    (ISO_FORMAT,),
)

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "player_id": "bigint",
        "player_name": "string",
        "season": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
    },
)

TEAM_GAMES = Table(
    "team_games",
    {
        "team_id": "bigint",
        "game_id": "string",
        "season_id": "string",
        "game_date": "string",
        "team_abbreviation": "string",
        "team_name": "string",
        "wl": "string",
        "off_rating": "double",
        "def_rating": "double",
        "pace": "double",
    },
    (ISO_FORMAT,),
)

GAME_SCHEDULE = Table(
    "game_schedule",
    {
        "game_id": "string",
        "season_id": "string",
        "game_date": "string",
        "home_team_id": "bigint",
        "home_team": "string",
        "away_team_id": "bigint",
        "away_team": "string",
        "game_status": "string",
    },
    (ISO_FORMAT,),
)

PLAYERS = Table(
    "players",
    {"player_id": "bigint", "player_name": "string", "listed_position": "string"},
)

EVENTS = Table(
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "value": "double",
    },
)
