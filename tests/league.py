"""Generate a small synthetic league dataset with skew, duplicates and invalid values.

One player accounts for a third of all player-game rows, one game log row is duplicated hundreds
of times, and nullable columns frequently contain null, NaN or unparseable values.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from formcast.functions.basketball import ZONE_MAPPING
from formcast.operators.frames import Record
from formcast.sources import schemas
from tests.helpers import write_records

POOLED_PLAYER = 9_999_999
PLAYERS = range(3_000_000_001, 3_000_000_008)
TEAMS = ("AAA", "BBB", "CCC")
ZONE_NAMES = (*ZONE_MAPPING, "Backcourt", "mid-range", "")
BAD_DATES = (
    "",
    "TBD",
    "FEB 30, 2022",
    "2022-02-30",
    " 2022-01-05",
    "JAN 5, 2022",
    "00000000",
)
NON_NULLABLE_COLUMNS = {
    *(
        "player_id",
        "game_id",
        "season_id",
        "season",
        "season_type",
        "fetched_at",
        "team_id",
    ),
    *("game_event_id", "update_id", "response_id", "endpoint", "event_id"),
}


def write_league(folder: str, seed: int = 7) -> None:
    for table, records in _LeagueGenerator(seed).tables():
        write_records(table.path(folder), table, records)


class _LeagueGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        game_ids = iter(self.random.sample(range(10_000), 400))
        self.games = [
            {
                "game_id": f"{next(game_ids):010d}",
                "season_id": f"2{year}",
                "season": f"{year}-{year % 100 + 1}",
                "day": date(year, 9, 25) + timedelta(self.random.randrange(215)),
                "teams": self.random.sample(TEAMS, 2),
            }
            for year in (2018, 2021, 2022, 2023)
            for _ in range(80)
        ]
        self.lines = [
            (game, player_id)
            for game in self.games
            for player_id in (POOLED_PLAYER, *self.random.sample(PLAYERS[:-1], 2))
        ] + [(game, PLAYERS[-1]) for game in self.games[-2:]]

    def tables(self) -> list[tuple[schemas.Table, list[Record]]]:
        logs = [self.log(*player_game) for player_game in self.some(self.lines, 0.95)]
        updates = [
            self.log(*self.random.choice(self.lines[::5])) | {"update_id": n}
            for n in range(150)
        ]
        shots = [
            self.shot(*player_game, event_id)
            for player_game in self.some(self.lines, 0.9)
            for event_id in range(self.random.randrange(1, 7))
        ]
        refetched = [
            shot | {"fetched_at": datetime(2024, 6, 1)}
            for shot in self.some(shots, 0.05)
        ]
        sampled_games = self.some(self.games, 0.9)
        team_games = [
            self.team_game(game, index) for game in sampled_games for index in (0, 1)
        ]
        return [
            (schemas.GAME_LOGS, self.repeat(logs + [logs[-40]] * 300)),
            (schemas.LOG_UPDATES, self.repeat(updates)),
            (schemas.SHOTS, self.repeat(shots + refetched)),
            (
                schemas.LEAGUE_LOG,
                self.repeat([self.listing(*player_game) for player_game in self.lines]),
            ),
            (schemas.TEAM_GAMES, self.repeat(team_games)),
            (schemas.GAME_SCHEDULE, self.repeat([self.fixture(n) for n in range(40)])),
            (
                schemas.PLAYERS,
                [self.registration(player_id) for player_id in PLAYERS[1:]],
            ),
            (schemas.API_RESPONSES, [self.response(n) for n in range(120)]),
            (schemas.EVENTS, self.repeat([self.event() for _ in range(500)])),
        ]

    def some(self, items: list, fraction: float) -> list:
        return [item for item in items if self.random.random() < fraction]

    def repeat(self, records: list[Record]) -> list[Record]:
        with_duplicates = records + self.some(records, 0.1)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def damage(self, record: Record) -> Record:
        for name in self.some(
            [name for name in record if name not in NON_NULLABLE_COLUMNS], 0.08
        ):
            if name == "game_date":
                record[name] = self.random.choice((None, *BAD_DATES))
            elif isinstance(record[name], float):
                record[name] = self.random.choice((None, math.nan))
            else:
                record[name] = None
        return record

    def figures(self, table: schemas.Table) -> Record:
        """Generate a random value for each bigint and double column."""
        return {
            name: (
                self.random.randrange(12)
                if dtype == "bigint"
                else round(self.random.random(), 3)
            )
            for name, dtype in table.columns.items()
            if dtype in ("bigint", "double")
        }

    def line(self, game: Record, player_id: int) -> Record:
        fetch_delay = timedelta(self.random.choice((1, 1, 2, 30)))
        return {
            "player_id": player_id,
            "player_name": self.random.choice(
                (f"Zoë {player_id}", f"ZOË {player_id} ")
            ),
            "fetched_at": datetime.combine(game["day"] + fetch_delay, time(23, 30)),
            **{name: game[name] for name in ("game_id", "season_id", "season")},
        }

    def log(self, game: Record, player_id: int) -> Record:
        date_str = game["day"].strftime("%b %d, %Y")
        separator = self.random.choice(
            (" vs. ", " vs. ", " @ ", " @ ", " vs ", " VS. ")
        )
        fields = {
            "game_date": self.random.choice(
                (date_str, date_str.upper(), game["day"].isoformat())
            ),
            "matchup": separator.join(game["teams"])
            + self.random.choice(("", "", " ")),
            "minutes": float(self.random.randrange(60)),
            "pts": 7 if player_id == PLAYERS[0] else int(self.random.expovariate(0.1)),
        }
        return self.damage(
            self.figures(schemas.GAME_LOGS) | self.line(game, player_id) | fields
        )

    def shot(self, game: Record, player_id: int, event_id: int) -> Record:
        game_date = game["day"] + timedelta(self.random.random() < 0.05)
        fields = {
            "game_event_id": event_id,
            "game_date": game_date.strftime("%Y%m%d"),
            "shot_zone_basic": self.random.choice(ZONE_NAMES),
            "shot_distance": self.random.choice((0, 1, 12, 24, 25, 99)),
            "shot_attempted_flag": int(self.random.random() < 0.9),
            "shot_made_flag": self.random.randrange(2),
            "loc_x": self.random.choice((-150, 0, 150)),
            "loc_y": 40,
        }
        return self.damage(
            self.figures(schemas.SHOTS) | self.line(game, player_id) | fields
        )

    def listing(self, game: Record, player_id: int) -> Record:
        season_type = self.random.choice(
            ("Regular Season", "Regular Season", "Playoffs")
        )
        fields = {
            "season_type": season_type,
            "minutes": float(self.random.randrange(3)),
        }
        return self.damage(self.line(game, player_id) | fields)

    def team_game(self, game: Record, team_index: int) -> Record:
        team = game["teams"][team_index]
        fields = {
            "team_id": TEAMS.index(team),
            "team_abbreviation": team,
            "game_date": game["day"].isoformat(),
        }
        return self.damage(
            self.figures(schemas.TEAM_GAMES) | self.line(game, 0) | fields
        )

    def fixture(self, index: int) -> Record:
        return self.damage(
            {
                "game_id": f"{index // 2:010d}",
                "season_id": "22023",
                "game_date": str(
                    date(2024, 4, 15) + timedelta(self.random.randrange(15))
                ),
                "home_team": self.random.choice(TEAMS),
                "away_team": self.random.choice(TEAMS),
                "game_status": self.random.choice(
                    ("Scheduled", "Scheduled", "Postponed")
                ),
            }
        )

    def registration(self, player_id: int) -> Record:
        positions = ("Guard", " center-forward ", "FORWARD", "Coach", "", None)
        return {
            "player_id": player_id,
            "listed_position": positions[player_id % len(positions)],
        }

    def response(self, response_id: int) -> Record:
        game, player_id = self.random.choice(self.lines)
        endpoint = self.random.choice(("game_log", "shot_chart"))
        rows = [
            (
                self.log(game, player_id)
                if endpoint == "game_log"
                else self.shot(game, player_id, event_id)
            )
            for event_id in range(self.random.randrange(1, 5))
        ]
        columns = self.some([name for name in rows[0] if name != "fetched_at"], 0.9)
        self.random.shuffle(columns)
        result_set = {
            "headers": [
                name.title() if name != "minutes" else "MIN" for name in columns
            ],
            "rowSet": [[self.cell(row[name]) for name in columns] for row in rows[1:]],
        }
        body = json.dumps({"resultSets": [result_set]})
        payload = self.random.choice(
            (body, body, body, body[:-9], "<html>", '{"message": ""}')
        )
        fields = {
            "response_id": response_id,
            "endpoint": endpoint,
            "http_status": self.random.choice((200, 200, 200, 429)),
            "payload": payload,
        }
        return self.damage(self.line(game, player_id) | fields)

    def cell(self, value: object) -> object:
        if not isinstance(value, int | float):
            return value
        if math.isnan(value):
            return None
        return self.random.choice((value, value, str(value), "n/a", 2.5))

    def event(self) -> Record:
        return self.damage(
            {
                "event_id": self.random.randrange(5),
                "user_id": self.random.choice((1, 1, 1, 2, 3, 4, 5)),
                "ts": datetime(2024, 1, 1)
                + timedelta(microseconds=self.random.randrange(60) ** 3),
                "value": self.random.choice(
                    (math.inf, 0.1, self.random.uniform(-5, 500))
                ),
            }
        )
