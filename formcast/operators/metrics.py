"""Residuals and regression metrics for any table with ``actual`` and ``predicted`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formcast.functions.numbers import percent, safe_divide
from formcast.operators.frames import aggregate, extend, project

# Column name -> (function used to both aggregate and merge it, per-row expression).
_ERROR_AGGREGATES = {
    "n": ("sum", "1L"),
    "abs_errors": ("sum", "abs(predicted - actual)"),
    "squared_errors": ("sum", "(predicted - actual) * (predicted - actual)"),
    "relative_errors": ("sum", f"abs({safe_divide('predicted - actual', 'actual')})"),
    "nonzero_actuals": ("sum", "IF(actual = 0, 0L, 1L)"),
    "actuals": ("sum", "double(actual)"),
    "squared_actuals": ("sum", "double(actual) * actual"),
    "lowest_actual": ("min", "actual"),
    "highest_actual": ("max", "actual"),
}
_UNEXPLAINED_VARIANCE_RATIO = safe_divide(
    "squared_errors", "squared_actuals - actuals * actuals / n"
)
_METRIC_EXPRS = {
    "n": "n",
    "mae": "abs_errors / n",
    "rmse": "sqrt(squared_errors / n)",
    "r2": f"IF(lowest_actual < highest_actual, 1 - {_UNEXPLAINED_VARIANCE_RATIO}, NULL)",
    "mape": percent("relative_errors", "nonzero_actuals"),
}


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add ``error``, positive when the forecast is too high, and its magnitude ``abs_error``."""
    return extend(
        predictions,
        {"error": "predicted - actual", "abs_error": "abs(predicted - actual)"},
    )


def aggregate_errors(
    predictions: DataFrame,
    group_cols: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute per-group error aggregates that can be rolled up to any coarser grouping."""
    agg_exprs = {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in _ERROR_AGGREGATES.items()
    }
    return aggregate(predictions, group_cols, {**agg_exprs, **(extra_aggs or {})})


def metrics_from_sums(error_aggs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``regression_metrics`` columns from the output of ``aggregate_errors``."""
    merge_exprs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in _ERROR_AGGREGATES.items()
    }
    return project(
        aggregate(error_aggs, group_cols, merge_exprs), group_cols, _METRIC_EXPRS
    )


def regression_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse``, ``r2``, ``mape`` and any ``extra_aggs`` per group.

    ``r2`` is null if the actual values are constant, and ``mape`` skips actual values of 0.
    """
    return project(
        aggregate_errors(predictions, group_cols, extra_aggs),
        group_cols,
        _METRIC_EXPRS | {name: name for name in extra_aggs or ()},
    )
