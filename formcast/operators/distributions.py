"""Exact summaries of numeric distributions: quantiles, histograms, box plots and density grids.

Spark's exact ``percentile`` collects a group's distinct values in a single task. These operators
use a frequency table instead, and rank its values with a running total that is distributed across
tasks for large groups. ``group_cols`` must list one or more columns that contain no nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formcast.functions.bins import equal_width_bin, bin_lower_edge
from formcast.functions.literals import array, literal
from formcast.functions.numbers import exceeds, flag, percent, safe_divide
from formcast.operators.frames import aggregate, broadcast_if_small, extend, project
from formcast.operators.history import FeatureSet, with_history_features
from formcast.operators.timeline import RunningStats, Timeline
from formcast.session import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def frequencies(df: DataFrame, value_expr: str, group_cols: Sequence[str]) -> DataFrame:
    """Build a checkpointed frequency table: the count ``n`` of each non-null value per group."""
    values_df = project(df, group_cols, {"value": f"double({value_expr})"}).filter(
        "value IS NOT NULL"
    )
    return checkpoint(aggregate(values_df, [*group_cols, "value"], {"n": "count(*)"}))


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``n_below`` (count of smaller values), ``n_group`` and ``group_mean`` to a frequency table."""
    count_below = RunningStats("below", "n")
    group_size = RunningStats("size", "n", whole=True)
    weighted_total = RunningStats("mass", "n * value", whole=True)
    features = FeatureSet(
        running=[count_below, group_size, weighted_total],
        derived={
            "n_below": count_below.sum,
            "n_group": group_size.sum,
            "group_mean": safe_divide(weighted_total.sum, group_size.sum),
        },
    )
    return with_history_features(
        counts_df, Timeline(tuple(group_cols), "value", has_copies=False), features
    )


def describe(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and ``quantiles`` per group of a frequency table."""
    squared_deviations = "sum(n * (value - group_mean) * (value - group_mean))"
    return aggregate(
        with_cumulative_counts(counts_df, group_cols),
        group_cols,
        {
            "n": "sum(n)",
            "mean_value": "max(group_mean)",
            "std_value": f"sqrt({safe_divide(squared_deviations, 'sum(n) - 1')})",
            "min_value": "min(value)",
            **{name: quantile_expr(p) for name, p in quantiles.items()},
            "max_value": "max(value)",
        },
    )


def quantile_expr(p: float) -> str:
    """Build the aggregate for a group's exact quantile ``p`` over ``with_cumulative_counts`` output.

    It interpolates linearly at position p * (n - 1) of the sorted values.
    """
    position = f"{literal(float(p))} * (n_group - 1)"
    lower = f"max(IF(n_below <= floor({position}), value, NULL))"
    upper = f"max(IF(n_below <= ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def box_stats(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group of a frequency table.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    quartiles_df = broadcast_if_small(
        describe(counts_df, group_cols).select(*group_cols, *QUARTILES)
    )
    max_whisker_length = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_inlier = f"value BETWEEN q1 - {max_whisker_length} AND q3 + {max_whisker_length}"
    return aggregate(
        counts_df.join(quartiles_df, list(group_cols)),
        group_cols,
        {
            "n": "sum(n)",
            **{quartile: f"max({quartile})" for quartile in QUARTILES},
            "whisker_lo": f"min(IF({is_inlier}, least(value, q1), q1))",
            "whisker_hi": f"max(IF({is_inlier}, greatest(value, q3), q3))",
            "n_outliers": f"sum(IF({is_inlier}, 0, n))",
        },
    )


def histogram(
    counts_df: DataFrame, group_cols: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram per group of a frequency table, including empty bins.

    Bins span the group's range. A group with one distinct value is padded by 0.5 on each side.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = broadcast_if_small(
        aggregate(
            counts_df,
            group_cols,
            {"lo": f"min(value) - {padding}", "hi": f"max(value) + {padding}"},
        )
    )
    range_key = [*group_cols, "lo", "hi"]
    bin_exprs = {"bin": equal_width_bin("value", "lo", "hi", num_bins), "n": "n"}
    binned_df = project(
        counts_df.join(ranges_df, list(group_cols)), range_key, bin_exprs
    )
    empty_bins_df = project(
        ranges_df, range_key, {"bin": f"explode(sequence(1, {num_bins}))", "n": "0L"}
    )
    return project(
        aggregate(
            binned_df.unionByName(empty_bins_df), [*range_key, "bin"], {"n": "sum(n)"}
        ),
        [*group_cols, "bin"],
        {
            "bin_lo": bin_lower_edge("bin", "lo", "hi", num_bins),
            "bin_hi": bin_lower_edge("bin + 1", "lo", "hi", num_bins),
            "n": "n",
        },
    )


def with_quantile_bins(
    df: DataFrame, value_expr: str, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Assign each row to a quantile bin within its group, adding ``bin``, ``bin_lo`` and ``bin_hi``.

    Bins include their upper edge, and the first bin also includes its lower edge. Duplicate edges
    are merged, so equal values always share a bin and a group can have fewer than ``num_bins``
    bins. ``df`` is scanned twice.
    """
    quantiles = {f"edge_{step}": step / num_bins for step in range(num_bins + 1)}
    is_distinct_edge = exceeds("edge", "get(_edges, i - 1)")
    edges_df = extend(
        describe(frequencies(df, value_expr, group_cols), group_cols, quantiles),
        {"_edges": array(quantiles)},
        {"_edges": f"filter(_edges, (edge, i) -> i = 0 OR {is_distinct_edge})"},
    ).select(*group_cols, "_edges")
    edges_below = " + ".join(
        flag(exceeds(value_expr, f"get(_edges, {i})")) for i in range(num_bins)
    )
    return extend(
        df.filter(f"{value_expr} IS NOT NULL").join(
            broadcast_if_small(edges_df), list(group_cols)
        ),
        {"bin": f"greatest({edges_below}, 1)"},
        {
            "bin_lo": "_edges[bin - 1]",
            "bin_hi": "coalesce(get(_edges, bin), _edges[bin - 1])",
        },
    ).drop("_edges")


def density_grid(
    points_df: DataFrame,
    group_cols: Sequence[str],
    grid_size: int = 30,
    min_count: int = 1,
) -> DataFrame:
    """Bin each group's ``x``, ``y`` points into a 2D histogram, a scalable scatter plot substitute.

    Cells with fewer than ``min_count`` points are dropped.
    """
    axes = ("x", "y")
    complete_df = points_df.filter("x IS NOT NULL AND y IS NOT NULL")
    range_aggs = {
        f"{a}_{bound}": f"double({bound}({a}))"
        for a in axes
        for bound in ("min", "max")
    }
    ranges_df = broadcast_if_small(aggregate(complete_df, group_cols, range_aggs))
    bin_exprs = {
        f"{a}_bin": equal_width_bin(a, f"{a}_min", f"{a}_max", grid_size) for a in axes
    }
    edge_aggs = {
        f"{a}_lo": bin_lower_edge(
            f"{a}_bin", f"min({a}_min)", f"max({a}_max)", grid_size
        )
        for a in axes
    }
    binned_df = extend(complete_df.join(ranges_df, list(group_cols)), bin_exprs)
    return aggregate(
        binned_df, [*group_cols, *bin_exprs], {**edge_aggs, "n": "count(*)"}
    ).filter(f"n >= {min_count}")


def value_counts(
    df: DataFrame, column: str, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``n``, ``share_pct`` and ``extra_aggs`` per non-null value of a categorical column.

    Shares are relative to all rows, including those with a null value. The column is assumed to
    have low cardinality, since its counts are summed in a single task.
    """
    counts_df = aggregate(df, [column], {"n": "count(*)", **(extra_aggs or {})})
    shares_df = extend(counts_df, {"share_pct": percent("n", "sum(n) OVER ()")})
    return shares_df.filter(f"{column} IS NOT NULL")
