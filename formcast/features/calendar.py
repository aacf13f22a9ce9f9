"""Season progress features. The quadratic term and phases capture the mid-season peak in form."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from formcast.functions.bins import BinSpec, cut, one_hot
from formcast.functions.dates import days_into_season
from formcast.functions.literals import literal
from formcast.functions.numbers import minmax_scale
from formcast.operators.frames import extend, project

# Season phases, binned by days since 1 October.
SEASON_PHASE_BINS = BinSpec(
    (0, 100, 180, 320), ("Early", "Peak", "Late"), include_lowest=True
)

PROGRESS_COLUMNS = ("days_into_season", "days_norm", "days_norm_sq")
PHASE_INDICATORS = one_hot("season_phase", SEASON_PHASE_BINS.labels, "phase")
CALENDAR_COLUMNS = (*PROGRESS_COLUMNS, "season_phase", *PHASE_INDICATORS)

_DAYS_INTO_SEASON = days_into_season("game_date", "season_id")


class DayBounds(NamedTuple):
    """Min-max scaling bounds for the day of the season. Both are None if there are no games."""

    low: int | None
    high: int | None


def compute_day_bounds(logs: DataFrame) -> DayBounds:
    """Return the minimum and maximum day of the season in ``logs``."""
    days = project(logs, [], {"day": _DAYS_INTO_SEASON})
    return DayBounds(*days.selectExpr("min(day)", "max(day)").first())


def add_calendar_features(games: DataFrame, bounds: DayBounds) -> DataFrame:
    """Add ``CALENDAR_COLUMNS``, min-max scaling the day of the season with ``bounds``.

    Call ``compute_day_bounds`` on the training games only to avoid leakage from the test period.
    """
    low, high = (f"int({literal(day)})" for day in bounds)
    return extend(
        games,
        {"days_into_season": _DAYS_INTO_SEASON},
        {
            "days_norm": minmax_scale("days_into_season", low, high),
            "season_phase": cut("days_into_season", SEASON_PHASE_BINS),
        },
        {"days_norm_sq": "days_norm * days_norm", **PHASE_INDICATORS},
    )
