"""SQL expressions for strict date parsing and the season calendar."""

from collections.abc import Sequence
from typing import NamedTuple

from formcast.functions.literals import literal, lookup
from formcast.functions.text import full_match


class DateFormat(NamedTuple):
    """A Spark datetime ``pattern`` and the regex (``shape``) that the input must fully match."""

    pattern: str
    shape: str


_YEAR_REGEX = "(?!0000)[0-9]{4}"
NAMED_MONTH_FORMAT = DateFormat("MMM dd, yyyy", "[A-Za-z]{3} [0-9]{2}, " + _YEAR_REGEX)
ISO_FORMAT = DateFormat("yyyy-MM-dd", _YEAR_REGEX + "-[0-9]{2}-[0-9]{2}")
COMPACT_FORMAT = DateFormat("yyyyMMdd", _YEAR_REGEX + "[0-9]{4}")

# Regular-season months in chronological order.
SEASON_MONTHS = {
    10: "Oct",
    11: "Nov",
    12: "Dec",
    1: "Jan",
    2: "Feb",
    3: "Mar",
    4: "Apr",
}


def parse_date(text: str, formats: Sequence[DateFormat]) -> str:
    """Parse ``text``, returning null unless it is a valid date in one of ``formats`` exactly."""
    cases = " ".join(
        f"WHEN {full_match(text, fmt.shape)} THEN try_to_date({text}, {literal(fmt.pattern)})"
        for fmt in formats
    )
    return f"CASE {cases} END"


def days_into_season(day: str, season_id: str) -> str:
    """Return the days since 1 October of the year in a season id such as ``22019``.

    The result is null if the id contains no year.
    """
    year = f"substring({season_id}, 2, 4)"
    season_start = f"make_date(try_cast({year} AS INT), 10, 1)"
    return f"IF({full_match(year, '[0-9]{4}')}, datediff({day}, {season_start}), NULL)"


def month_label(month: str) -> str:
    """Return a calendar month's abbreviation, ``Oct`` to ``Apr``, or null in the off-season."""
    return lookup(month, SEASON_MONTHS)


def season_month(month: str) -> str:
    """Return a calendar month's 1-based index within the season, or null in the off-season."""
    return lookup(
        month, {number: index for index, number in enumerate(SEASON_MONTHS, 1)}
    )
