"""Shot location and accuracy features, per game and as rolling means over prior games."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from formcast.features.player import (
    DATED_GAME_KEY,
    PLAYER_TIMELINE,
    rolling_mean_features,
)
from formcast.functions.basketball import NAMED_ZONES, ZONES, map_zone
from formcast.functions.literals import literal
from formcast.operators.frames import aggregate, extend, project
from formcast.operators.history import FeatureSet
from formcast.sources.schemas import SHOTS
from formcast.sources.tables import game_date

# Expected points per attempt in each zone.
ZONE_VALUES = {"restricted_area": 1.3, "paint": 1.0, "midrange": 0.8, "three_pt": 1.1}

SHOT_FLAG_COLUMNS = {"fga": "shot_attempted_flag", "fgm": "shot_made_flag"}

# Aggregate expressions for attempts and makes per zone. The input must have a ``zone`` column.
ZONE_AGGREGATIONS = {
    f"{zone}_{stat}": f"sum(IF(zone = {literal(zone)}, coalesce({column}, 0), 0))"
    for stat, column in SHOT_FLAG_COLUMNS.items()
    for zone in ZONES
}

PROFILE_TIMELINE = replace(PLAYER_TIMELINE, has_copies=False)
PROFILE_METRICS = (
    *(f"{zone}_fga_pct" for zone in NAMED_ZONES),
    *(f"{zone}_fg_pct" for zone in NAMED_ZONES),
    "avg_shot_distance",
    "shot_quality_score",
)
PROFILE_WINDOWS = (5, 10)


def add_shot_zone(shots: DataFrame) -> DataFrame:
    return extend(shots, {"zone": map_zone("shot_zone_basic")})


def _aggregate_by_game(
    shots: DataFrame, extra_keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate shots by game, dropping unparseable dates. ``game_date`` may still be a string.

    Shots use a single date format, so it is safe to group by the string and parse once per group.
    The ``explode`` stops Catalyst from pushing the filter, and the parsing, below the aggregation.
    """
    aggregated = aggregate(
        add_shot_zone(shots), [*DATED_GAME_KEY, *extra_keys], aggregations
    )
    parsed = extend(
        aggregated, {"game_date": f"explode(array({game_date(aggregated, SHOTS)}))"}
    )
    return parsed.filter("game_date IS NOT NULL")


def aggregate_zone_totals(shots: DataFrame) -> DataFrame:
    """Sum attempts and makes by player, game, date and zone. Zones without shots have no row."""
    aggregations = {
        stat: f"coalesce(sum({column}), 0)"
        for stat, column in SHOT_FLAG_COLUMNS.items()
    }
    return _aggregate_by_game(shots, ["zone"], aggregations)


def build_game_profiles(shots: DataFrame) -> DataFrame:
    """Return ``ZONE_AGGREGATIONS`` and ``PROFILE_METRICS`` for each player, game and date.

    Shares are relative to attempts in the four named zones, while the mean distance covers all
    shots. A share or rate is 0 when there are no attempts.
    """
    zone_totals = _aggregate_by_game(
        shots, [], {**ZONE_AGGREGATIONS, "_distance": "avg(shot_distance)"}
    )
    with_total_fga = extend(
        zone_totals, {"total_fga": " + ".join(f"{zone}_fga" for zone in NAMED_ZONES)}
    )
    shares = {
        zone: _percent_or_zero(f"{zone}_fga", "total_fga") for zone in NAMED_ZONES
    }
    return project(
        with_total_fga,
        [*DATED_GAME_KEY, *ZONE_AGGREGATIONS, "total_fga"],
        {
            **{f"{zone}_fga_pct": share for zone, share in shares.items()},
            **{
                f"{z}_fg_pct": _percent_or_zero(f"{z}_fgm", f"{z}_fga")
                for z in NAMED_ZONES
            },
            "avg_shot_distance": "_distance",
            "shot_quality_score": " + ".join(
                f"{literal(value)} * ({shares[zone]})"
                for zone, value in ZONE_VALUES.items()
            ),
        },
    )


def _percent_or_zero(numerator: str, denominator: str) -> str:
    return f"100D * {numerator} / IF({denominator} = 0, 1, {denominator})"


def rolling_profile_features() -> FeatureSet:
    """Define rolling means of ``PROFILE_METRICS`` over prior ``build_game_profiles`` rows."""
    return rolling_mean_features(dict.fromkeys(PROFILE_METRICS, PROFILE_WINDOWS))
