"""Top-k selection. Each input partition is limited to k rows per group before the shuffle.

``order`` is the text of an ORDER BY clause. It should end in a unique key, so that ties are
broken deterministically regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcast.functions.windows import over
from formcast.operators.frames import extend


def top_k_rows(
    df: DataFrame,
    order: str,
    k: int,
    group_cols: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group, or overall, with a 1-based row number in ``rank``."""
    return extend(df, {rank: f"row_number() {over(group_cols, order)}"}).filter(
        f"{rank} <= {k}"
    )


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row according to ``order``."""
    return top_k_rows(df, order, 1, key_cols, rank="_rank").drop("_rank")
