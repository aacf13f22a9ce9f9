"""Pairwise-complete and rank correlations, which ``compute_moments`` does not support."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from formcast.functions.literals import array, literal
from formcast.functions.numbers import safe_divide, rounded_sort_key
from formcast.operators.distributions import with_cumulative_counts, frequencies
from formcast.operators.frames import (
    aggregate,
    broadcast_if_small,
    extend,
    from_records,
    melt,
    project,
    to_long,
)
from formcast.operators.levels import rank_distinct_values

# The average rank of a value in a cumulative frequency table, minus the group's mean rank.
_CENTRED_RANK = "(n_below + (n - n_group) / 2)"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of ``columns``.

    Each pair uses the ``n`` rows where both columns are non-null. The correlation is null if
    either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    indices = array(f"array({columns.index(a)}, {columns.index(b)})" for a, b in pairs)
    points_df = (
        df.selectExpr(f"{array(f'double({name})' for name in columns)} AS figures")
        .selectExpr("figures", f"posexplode({indices}) AS (pair, places)")
        .selectExpr("pair", "figures[places[0]] AS x", "figures[places[1]] AS y")
    )
    r = safe_divide("covar_pop(x, y)", "sqrt(var_pop(x) * var_pop(y))")
    correlations_df = aggregate(
        points_df.filter("x IS NOT NULL AND y IS NOT NULL"),
        ["pair"],
        {
            "n": "count(*)",
            "r": f"IF(min(x) < max(x) AND min(y) < max(y), greatest(-1D, least(1D, {r})), NULL)",
        },
    )
    pair_index = {
        pair: i for i, (a, b) in enumerate(pairs) for pair in ((a, b), (b, a))
    }
    matrix_df = from_records(
        df.sparkSession,
        (
            {"column_a": a, "column_b": b, "pair": pair_index[a, b]}
            for a, b in product(columns, columns)
        ),
        "column_a string, column_b string, pair int",
    )
    return project(
        matrix_df.join(correlations_df, "pair", "left"),
        ["column_a", "column_b"],
        {"n": "coalesce(n, 0)", "correlation": "r"},
    )


def spearman_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute Spearman's rho per ``feature`` and ``target``, using exact ranks averaged over ties.

    The columns must not contain nulls, and ``df`` is scanned up to three times. Only the target
    ranks are joined to the input rows. They are then summed per distinct feature value, so features
    are ranked in their frequency tables and never joined back.
    """
    target_counts_df = frequencies(
        melt(df, [], "target", targets), rounded_sort_key("value"), ["target"]
    )
    cumulative_df = with_cumulative_counts(target_counts_df, ["target"])
    target_ranks_df = broadcast_if_small(
        project(cumulative_df, ["target", "value", "n"], {"rank": _CENTRED_RANK})
    )
    rank_cols = {target: f"_{target}_rank" for target in targets}
    for target, rank_col in rank_cols.items():
        rank_lookup_df = target_ranks_df.filter(target_ranks_df["target"] == target)
        df = extend(df, {"_key": rounded_sort_key(target)})
        df = df.join(
            project(rank_lookup_df, [], {"_key": "value", rank_col: "rank"}), "_key"
        )

    feature_ranks_df = rank_distinct_values(
        df, features, {"n": "1"}, {col: col for col in rank_cols.values()}
    )
    sums_df = aggregate(
        feature_ranks_df.withColumnRenamed("n_all", "n_group"),
        ["place"],
        {
            "spread": f"sum(n * {_CENTRED_RANK} * {_CENTRED_RANK})",
            **{col: f"sum({_CENTRED_RANK} * {col})" for col in rank_cols.values()},
        },
    )
    sum_squares_df = aggregate(
        target_ranks_df, ["target"], {"spread": "sum(n * rank * rank)"}
    )
    sum_squares = dict(sum_squares_df.collect())
    rho = {
        t: safe_divide(col, f"sqrt(spread * {literal(sum_squares.get(t))})")
        for t, col in rank_cols.items()
    }
    return to_long(
        sums_df,
        [f"{array(map(literal, features))}[place] AS feature"],
        "target",
        {target: {"spearman": rho[target]} for target in targets},
    )
