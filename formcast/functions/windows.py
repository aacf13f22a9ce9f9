"""SQL window clauses and frame specifications."""

from collections.abc import Sequence

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(partition_by: Sequence[str], order: str, frame: str = "") -> str:
    """Build an OVER clause, with ``order`` as its ORDER BY expression."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {order} {frame})"
