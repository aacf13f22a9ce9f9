"""Distributions of player stats and the effects of rest, venue, season and form.

Reports on a player's time series deduplicate games and exclude those without a date. The other
reports use the table as is, including duplicate rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, try_divide

from formcast.features.player import (
    DATED_GAME_KEY,
    GAME_KEY,
    PLAYER_TIMELINE,
    game_context,
    hot_game_features,
)
from formcast.functions.basketball import home_flag
from formcast.functions.bins import BinSpec, cut
from formcast.functions.dates import SEASON_MONTHS, month_label, season_month
from formcast.functions.literals import literal, is_in
from formcast.functions.numbers import exceeds, percent, safe_divide, rounded_sort_key
from formcast.functions.windows import PRECEDING_ROWS_FRAME, over
from formcast.operators import distributions
from formcast.operators.correlation import correlation_matrix
from formcast.operators.distributions import frequencies
from formcast.operators.frames import (
    aggregate,
    broadcast_if_bounded,
    extend,
    from_records,
    melt,
    project,
    to_long,
)
from formcast.operators.history import FeatureSet, with_history_features
from formcast.operators.ranking import top_k_rows
from formcast.operators.timeline import RunningStats, Timeline
from formcast.session import checkpoint
from formcast.settings import TARGETS

PERFORMANCE_COLUMNS = (*TARGETS, "minutes", "fg_pct")
BOX_SCORE_COLUMNS = (
    *TARGETS,
    "minutes",
    "fga",
    "fg_pct",
    "fg3a",
    "fg3_pct",
    "fta",
    "ft_pct",
)

REST_GROUPS = BinSpec((-1, 1, 2, 3, 100), ("0-1 days", "2 days", "3 days", "4+ days"))
MINUTES_GROUPS = BinSpec(
    (0, 10, 20, 30, 48), ("<10 min", "10-20 min", "20-30 min", "30+ min")
)

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def describe_targets(logs: DataFrame, shots: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each target and shot distance."""
    values = melt(logs, [], "measure", TARGETS).union(
        melt(shots, [], "measure", ["shot_distance"])
    )
    summary = distributions.describe(
        frequencies(values, "value", ["measure"]), ["measure"]
    )
    measure_records = ({"measure": name} for name in (*TARGETS, "shot_distance"))
    measures = from_records(logs.sparkSession, measure_records, "measure string")
    return measures.join(summary, "measure", "left").fillna({"n": 0})


def target_histograms(logs: DataFrame, bins: int = 50) -> DataFrame:
    """Count games per equal-width bin of each target."""
    counts = frequencies(melt(logs, [], "target", TARGETS), "value", ["target"])
    return distributions.histogram(counts, ["target"], bins)


def box_score_correlations(logs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of ``BOX_SCORE_COLUMNS``."""
    return correlation_matrix(logs, BOX_SCORE_COLUMNS)


def _mean_aggregations(columns: Sequence[str]) -> dict[str, str]:
    return {
        "n": "count(*)",
        **{f"mean_{column}": f"avg({column})" for column in columns},
    }


def rest_impact(logs: DataFrame) -> DataFrame:
    """Compute mean performance by rest days, excluding first games and gaps over 100 days."""
    rest_features = FeatureSet(
        windows=[{"_rest": PLAYER_TIMELINE.days_since_previous()}],
        derived={"rest_group": cut("_rest", REST_GROUPS)},
    )
    games = with_history_features(logs, PLAYER_TIMELINE, rest_features).filter(
        "rest_group IS NOT NULL"
    )
    return aggregate(games, ["rest_group"], _mean_aggregations(PERFORMANCE_COLUMNS))


def monthly_profile(logs: DataFrame) -> DataFrame:
    """Compute mean performance per month from October to April, pooled across years."""
    mean_aggs = _mean_aggregations((*TARGETS, "minutes"))
    games = extend(logs, {"month": "month(game_date)"}).filter(
        is_in("month", SEASON_MONTHS)
    )
    labels = {"season_month": season_month("month"), "month_name": month_label("month")}
    return extend(aggregate(games, ["month"], mean_aggs), labels).select(
        *labels, *mean_aggs
    )


def _compare_groups(
    games: DataFrame,
    label_column: str,
    conditions: Mapping[str, str],
    groups: tuple[str, str],
) -> DataFrame:
    """Return one row per column in ``conditions``, comparing matching and non-matching games.

    Each of the two ``groups`` gets ``_n``, ``_mean`` and ``_std`` columns. ``difference`` is the
    first mean minus the second, and ``difference_pct`` is that as a percentage of the second.
    """
    aggregations, rows = {}, {}
    for column, condition in conditions.items():
        row = rows[column] = {}
        for group, predicate in zip(
            groups, (condition, f"NOT ({condition})"), strict=True
        ):
            for suffix, agg_func in (
                ("n", "count"),
                ("mean", "avg"),
                ("std", "stddev_samp"),
            ):
                alias = row[f"{group}_{suffix}"] = f"{column}_{group}_{suffix}"
                aggregations[alias] = f"{agg_func}(IF({predicate}, {column}, NULL))"
        first_mean, second_mean = (row[f"{group}_mean"] for group in groups)
        row["difference"] = f"{first_mean} - {second_mean}"
        row["difference_pct"] = percent(row["difference"], second_mean)
    return to_long(aggregate(games, [], aggregations), [], label_column, rows)


def _compare_means(
    games: DataFrame,
    label_column: str,
    conditions: Mapping[str, str],
    groups: tuple[str, str],
) -> DataFrame:
    stat_columns = [f"{group}_{suffix}" for suffix in ("n", "mean") for group in groups]
    comparison = _compare_groups(games, label_column, conditions, groups)
    return comparison.select(
        label_column, *stat_columns, "difference", "difference_pct"
    )


def back_to_back_effect(logs: DataFrame) -> DataFrame:
    """Compare performance in back-to-back games (at most one day apart) with all other games."""
    games = with_history_features(logs, PLAYER_TIMELINE, game_context())
    b2b_conditions = dict.fromkeys(PERFORMANCE_COLUMNS, "back_to_back = 1")
    stat_columns = [
        f"{group}_{suffix}"
        for group in ("normal", "b2b")
        for suffix in ("n", "mean", "std")
    ]
    comparison = _compare_groups(games, "stat", b2b_conditions, ("b2b", "normal"))
    return project(
        comparison, ["stat", *stat_columns], {"change_pct": "difference_pct"}
    )


def home_away_effect(logs: DataFrame) -> DataFrame:
    """Compare mean performance in home and away games."""
    games = extend(logs, {"is_home": home_flag("matchup")})
    return _compare_means(
        games,
        "stat",
        dict.fromkeys(PERFORMANCE_COLUMNS, "is_home = 1"),
        ("home", "away"),
    )


def hot_hand_effect(logs: DataFrame) -> DataFrame:
    """Compare each target's mean after a hot (unusually good) game with all other games."""
    games = with_history_features(logs, PLAYER_TIMELINE, hot_game_features())
    after_hot_game = {target: f"{target}_after_hot_game" for target in TARGETS}
    return _compare_means(games, "target", after_hot_game, ("hot", "normal"))


def hot_hand_histograms(logs: DataFrame, bins: int = 30) -> DataFrame:
    """Compute histograms of each target after a hot game and after a normal game."""
    games = with_history_features(logs, PLAYER_TIMELINE, hot_game_features())
    rows = {t: {"after_hot_game": f"{t}_after_hot_game", "value": t} for t in TARGETS}
    group_keys = ["target", "after_hot_game"]
    counts = frequencies(to_long(games, [], "target", rows), "value", group_keys)
    return distributions.histogram(counts, group_keys, bins)


def _targets_by_minutes(logs: DataFrame) -> DataFrame:
    binned = extend(logs, {"minutes_group": cut("minutes", MINUTES_GROUPS)})
    values = melt(binned, ["minutes_group"], "target", TARGETS)
    return values.filter("minutes_group IS NOT NULL AND value IS NOT NULL")


def variation_by_minutes(logs: DataFrame) -> DataFrame:
    """Compute each target's coefficient of variation by playing time, to gauge predictability."""
    return aggregate(
        _targets_by_minutes(logs),
        ["target", "minutes_group"],
        {
            "n": "count(*)",
            "mean_value": "avg(value)",
            "std_value": "stddev_samp(value)",
            "cv": f"IF(avg(value) > 0, {safe_divide('stddev_samp(value)', 'avg(value)')}, 0)",
        },
    )


def box_stats_by_minutes(logs: DataFrame) -> DataFrame:
    """Compute box plot statistics for each target by playing time."""
    group_keys = ["target", "minutes_group"]
    return distributions.box_stats(
        frequencies(_targets_by_minutes(logs), "value", group_keys), group_keys
    )


def scoring_zscores(logs: DataFrame) -> DataFrame:
    """Compute the z-score of each game's points relative to all of that player's games."""
    overall_stats = RunningStats("overall", "pts", whole=True)
    zscore_features = FeatureSet(
        running=[overall_stats],
        derived={
            "pts_mean": overall_stats.mean,
            "pts_std": overall_stats.std,
            "z_score": safe_divide(f"pts - {overall_stats.mean}", overall_stats.std),
        },
    )
    # Row order does not matter here, and ordering by game_id retains games with a null date.
    games = with_history_features(
        logs, Timeline(PLAYER_TIMELINE.entity, "game_id"), zscore_features
    )
    return games.selectExpr(
        *DATED_GAME_KEY, "player_name", "matchup", "pts", *zscore_features.columns
    )


def scoring_zscore_histogram(logs: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of ``scoring_zscores`` to show how heavy-tailed scoring is."""
    zscores = melt(scoring_zscores(logs), [], "measure", ["z_score"])
    counts = frequencies(zscores, "value", ["measure"])
    return distributions.histogram(counts, ["measure"], bins).drop("measure")


def scoring_outliers(
    logs: DataFrame, deviations: float = 2.0, top: int = 10
) -> DataFrame:
    """Return scoring outliers and their share of all games, ranking the ``top`` highest z-scores."""
    is_outlier = exceeds("abs(z_score)", literal(deviations))
    outliers = checkpoint(scoring_zscores(logs).filter(is_outlier))
    order_by = f"{rounded_sort_key('z_score')} DESC, player_id, game_id"
    top_outliers = top_k_rows(outliers, order_by, top, rank="top_rank").select(
        *GAME_KEY, "top_rank"
    )
    n_games = logs.select(*GAME_KEY).distinct().agg(count("*")).scalar()
    n_outliers = outliers.agg(count("*")).scalar()
    return outliers.join(
        broadcast_if_bounded(top_outliers, top), list(GAME_KEY), "left"
    ).withColumn("outlier_pct", try_divide(100.0 * n_outliers, n_games))


def autocorrelation_top_players(
    logs: DataFrame, players: int = 5, lags: int = 10
) -> DataFrame:
    """Compute each target's autocorrelation and 95% Bartlett band for the top players by minutes.

    Useful for choosing rolling window sizes. Null values are dropped rather than imputed.
    """
    games = logs.filter("game_date IS NOT NULL")
    total_minutes = aggregate(
        aggregate(games, GAME_KEY, {"minutes": "max(minutes)"}),
        ["player_id"],
        {"total": "coalesce(sum(minutes), 0)"},
    )
    top_players = top_k_rows(total_minutes, "total DESC, player_id", players).collect()
    top_player_games = games.filter(
        col("player_id").isin([row.player_id for row in top_players])
    )

    timeline = Timeline(
        ("player_id", "target"), PLAYER_TIMELINE.time, PLAYER_TIMELINE.tiebreak
    )
    overall_stats = RunningStats("overall", "value", whole=True)
    lag_offsets = range(lags + 1)
    lag_products = FeatureSet(
        windows=[{f"_lag_{k}": timeline.lag("value", k) for k in lag_offsets}],
        running=[overall_stats],
        derived={
            f"product_{k}": f"(value - {overall_stats.mean}) * (_lag_{k} - {overall_stats.mean})"
            for k in lag_offsets
        },
    )
    values = melt(top_player_games, DATED_GAME_KEY, "target", TARGETS).filter(
        "value IS NOT NULL"
    )
    product_sums = aggregate(
        with_history_features(values, timeline, lag_products),
        timeline.entity,
        {"n": "count(*)", **{name: f"sum({name})" for name in lag_products.columns}},
    )
    acf_by_lag = {
        k: {"acf": safe_divide(f"product_{k}", "product_0")} for k in lag_offsets
    }
    acf = to_long(product_sums, [*timeline.entity, "n"], "lag", acf_by_lag).filter(
        "lag < n"
    )
    prior_sum_squares = f"sum(IF(lag = 0, 0, acf * acf)) {over(timeline.entity, 'lag', PRECEDING_ROWS_FRAME)}"
    half_width = f"{literal(Z_95)} * sqrt((1 + 2 * {prior_sum_squares}) / n)"
    band = f"CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0 ELSE {half_width} END"
    return project(acf, [*timeline.entity, "lag", "n", "acf"], {"band": band})
