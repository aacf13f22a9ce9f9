"""Distribution drift metrics for many columns between two sets of rows.

Each task pre-aggregates value counts per column and period, so only the counts are shuffled.
Running totals over those counts, distributed across tasks for high-cardinality columns, give the
exact Kolmogorov-Smirnov distance and each value's quantile bin. No join back to the input is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcast.functions.literals import array, literal
from formcast.functions.numbers import finite_or_null, safe_divide
from formcast.operators.frames import aggregate, extend, project
from formcast.operators.levels import rank_distinct_values

# Lower bound on bin proportions, which keeps the logarithm finite when a period has an empty bin.
MIN_BIN_PROPORTION = 1e-4

_PERIODS = ("before", "after")


def measure_distribution_shift(
    df: DataFrame, columns: Sequence[str], is_after: str, num_bins: int = 10
) -> DataFrame:
    """Compare the distribution of each column between the two periods defined by ``is_after``.

    Returns one row per ``feature`` with the count and mean for each period, ``ks`` (the maximum
    distance between the empirical CDFs) and ``psi`` (the population stability index over
    ``num_bins`` quantile bins of the earlier period). Values are binned by mid-rank, so ties share
    a bin, and values above or below a constant baseline fall into different bins from it.

    Null and non-finite values are skipped, as are rows where ``is_after`` is null. A column with
    no values in one period has null distances, and a column with no values at all is omitted. A
    large ``df`` is scanned twice.
    """
    if num_bins < 2:
        raise ValueError("the stability index needs at least two bins")
    bin_stats_df = aggregate(
        _with_bins_and_cdf_gap(
            _count_values_by_period(df, columns, is_after), num_bins
        ),
        ["place", "bin"],
        {
            **{f"n_{period}": f"sum(n_{period})" for period in _PERIODS},
            **{f"sum_{period}": f"sum(sum_{period})" for period in _PERIODS},
            **{
                f"share_{period}": safe_divide(f"sum(n_{period})", f"max(all_{period})")
                for period in _PERIODS
            },
            "gap": "max(gap)",
        },
    )
    p_before, p_after = (
        f"greatest(share_{period}, {literal(MIN_BIN_PROPORTION)})"
        for period in _PERIODS
    )
    metrics = {
        **{f"n_{period}": f"sum(n_{period})" for period in _PERIODS},
        **{
            f"mean_{period}": safe_divide(f"sum(sum_{period})", f"sum(n_{period})")
            for period in _PERIODS
        },
        "ks": "max(gap)",
        "psi": f"sum(({p_after} - {p_before}) * ln({p_after} / {p_before})) FILTER (WHERE gap IS NOT NULL)",
    }
    feature_name_expr = f"{array(map(literal, columns))}[place] AS feature"
    return aggregate(bin_stats_df, ["place"], metrics).selectExpr(
        feature_name_expr, *metrics
    )


def _count_values_by_period(
    df: DataFrame, columns: Sequence[str], is_after: str
) -> DataFrame:
    """Compute each period's count and sum per column index (``place``) and value (``level``)."""
    labeled_df = extend(df, {"_after": is_after}).filter("_after IS NOT NULL")
    value_exprs = [finite_or_null(f"double({name})") for name in columns]
    return rank_distinct_values(
        labeled_df,
        value_exprs,
        {"before": "NOT _after", "after": "_after"},
        with_mass=True,
    )


def _with_bins_and_cdf_gap(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Add the period sizes, each value's ``bin``, and the ``gap`` between the CDFs at that value."""
    cdf_before, cdf_after = (
        safe_divide(f"{period}_below + {period}", f"{period}_all")
        for period in _PERIODS
    )
    bin_position = safe_divide(
        f"(before_below + before / 2) * {num_bins}", "before_all"
    )
    return project(
        counts_df,
        ["place"],
        {
            **{f"n_{period}": f"bigint({period})" for period in _PERIODS},
            **{f"sum_{period}": f"{period}_mass" for period in _PERIODS},
            **{f"all_{period}": f"{period}_all" for period in _PERIODS},
            "bin": f"least(floor({bin_position}), {num_bins - 1})",
            "gap": f"abs({cdf_before} - {cdf_after})",
        },
    )
