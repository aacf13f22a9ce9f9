"""SQL expressions for parsing matchups, court zones and player positions."""

from formcast.functions.literals import lookup, is_in
from formcast.functions.numbers import flag
from formcast.functions.text import ascii_lower

# Maps the stats API's zone names to the coarser zones used by the features.
ZONE_MAPPING = {
    "Restricted Area": "restricted_area",
    "In The Paint (Non-RA)": "paint",
    "Mid-Range": "midrange",
    "Above the Break 3": "three_pt",
    "Left Corner 3": "three_pt",
    "Right Corner 3": "three_pt",
}
NAMED_ZONES = ("restricted_area", "paint", "midrange", "three_pt")
OTHER_ZONE = "other"
ZONES = (*NAMED_ZONES, OTHER_ZONE)

POSITIONS = ("guard", "forward", "center")


def home_flag(matchup: str) -> str:
    """Return 1 for a home game (``OWN vs. OPP``), and 0 for ``OWN @ OPP`` or any other value."""
    return flag(f"contains({matchup}, 'vs.')")


def parse_team(matchup: str) -> str:
    """Extract the team (first token) from a matchup, or null if it is blank."""
    return f"nullif(substring_index(ltrim({matchup}), ' ', 1), '')"


def parse_opponent(matchup: str) -> str:
    """Extract the opponent (last token) from a matchup, or null if it is blank."""
    return f"nullif(substring_index(rtrim({matchup}), ' ', -1), '')"


def map_zone(zone_name: str) -> str:
    """Map a zone name to one of ``ZONES``. Unknown, misspelled or null names map to ``other``."""
    return lookup(zone_name, ZONE_MAPPING, OTHER_ZONE)


def parse_primary_position(listed_position: str) -> str:
    """Extract the first listed position in lowercase, or ``unknown`` if it is not recognized."""
    primary_position = ascii_lower(f"trim(substring_index({listed_position}, '-', 1))")
    return f"IF({is_in(primary_position, POSITIONS)}, {primary_position}, 'unknown')"
