"""Reference implementations of the queries in DuckDB SQL, over views named after the raw tables.

Each statement defines a query's expected result without optimizations for scale, and the tests
compare the Spark results against it. ``{{name}}`` in a file includes another file as a subquery.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the statement in ``name.sql`` with its includes expanded."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each include in ``sql`` with the referenced statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
