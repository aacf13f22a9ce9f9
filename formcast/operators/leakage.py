"""Audit feature columns for data leakage: information not available before the observation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcast.functions.numbers import differs
from formcast.operators.frames import aggregate, to_long
from formcast.operators.history import FeatureSet, with_history_features
from formcast.operators.timeline import Timeline


def audit_leakage(
    df: DataFrame,
    timeline: Timeline,
    candidate_cols: Sequence[str],
    source_col: str,
    window_size: int,
) -> DataFrame:
    """Check that each candidate column is the mean of the entity's previous ``window_size`` values.

    Returns one row per candidate. ``mismatches`` counts observations where it differs from the
    recomputed trailing mean of ``source_col``, as happens when the current row leaks into the
    window. ``set_on_first`` counts entities whose first observation has a non-null value, which
    cannot have come from the entity's own history.
    """
    reference_exprs = {
        "past_mean": timeline.trailing_mean(source_col, window_size),
        "is_first": f"{timeline.lag(timeline.time)} IS NULL",
    }
    observations_df = with_history_features(df, timeline, FeatureSet([reference_exprs]))
    aggs = {"n_rows": "count(*)"}
    row_exprs = {}
    for name in candidate_cols:
        aggs[f"{name}_wrong"] = f"count_if({differs(name, 'past_mean')})"
        aggs[f"{name}_early"] = f"count_if(is_first AND {name} IS NOT NULL)"
        row_exprs[name] = {
            "n_rows": "n_rows",
            "mismatches": f"{name}_wrong",
            "set_on_first": f"{name}_early",
            "passed": f"{name}_wrong = 0 AND {name}_early = 0",
        }
    return to_long(aggregate(observations_df, [], aggs), [], "candidate", row_exprs)
