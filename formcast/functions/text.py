"""SQL expressions for matching and normalising text."""

from string import ascii_lowercase, ascii_uppercase

from formcast.functions.literals import literal


def full_match(text: str, shape: str) -> str:
    """Test whether all of ``text`` matches the regular expression ``shape``."""
    anchored = rf"\A{shape}\z"
    return f"{text} RLIKE {literal(anchored)}"


def ascii_lower(text: str) -> str:
    """Lowercase only the letters A to Z, for comparing ``text`` with ASCII names.

    Avoids Spark's ``lower``, which takes seconds to load Unicode tables on first use per executor.
    """
    return f"translate({text}, {literal(ascii_uppercase)}, {literal(ascii_lowercase)})"
