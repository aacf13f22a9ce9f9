"""Render Python values as Spark SQL literals and expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | bool | int | float | date | None


def literal(value: Value) -> str:
    """Return the SQL literal for ``value``. A float becomes a double, never a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Test whether ``value`` equals one of ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def lookup(value: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Look up ``value`` in a small ``mapping`` using CASE, falling back to ``default``."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(entry)}" for key, entry in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {literal(default)} END"
