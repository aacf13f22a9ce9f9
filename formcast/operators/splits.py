"""Chronological train/validation/test splits that keep future data out of training."""

from datetime import timedelta

from pyspark.sql import DataFrame

from formcast.functions.literals import literal
from formcast.functions.numbers import percent
from formcast.operators.frames import aggregate, extend, to_long
from formcast.settings import SplitDates

SPLITS = ("train", "val", "test")


def split_conditions(date_col: str, split_dates: SplitDates) -> dict[str, str]:
    """Return the SQL predicate on ``date_col`` that selects each split."""
    train_end = literal(split_dates.train_end)
    val_end = literal(split_dates.val_end)
    return {
        "train": f"{date_col} < {train_end}",
        "val": f"{date_col} >= {train_end} AND {date_col} < {val_end}",
        "test": f"{date_col} >= {val_end}",
    }


def split_year_conditions(year_col: str, split_dates: SplitDates) -> dict[str, str]:
    """Return the SQL predicate on ``year_col`` that selects the years overlapping each split."""
    last_train_year, last_val_year = (
        (end - timedelta(1)).year
        for end in (split_dates.train_end, split_dates.val_end)
    )
    return {
        "train": f"{year_col} <= {last_train_year}",
        "val": f"{year_col} BETWEEN {split_dates.train_end.year} AND {last_val_year}",
        "test": f"{year_col} >= {split_dates.val_end.year}",
    }


def with_split(df: DataFrame, date_col: str, split_dates: SplitDates) -> DataFrame:
    """Add a ``split`` column: ``train``, ``val`` or ``test``, or null if the date is null."""
    conditions = split_conditions(date_col, split_dates).items()
    cases = " ".join(
        f"WHEN {condition} THEN {literal(split)}" for split, condition in conditions
    )
    return extend(df, {"split": f"CASE {cases} END"})


def summarize_splits(df: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Return the row count, entity count, row share and date range of each split, even if empty.

    ``chronological`` is false if an earlier split has a date on or after this split's first date.
    """
    per_entity = aggregate(
        df,
        ["split", entity_col],
        {"n": "count(*)", "first": f"min({date_col})", "last": f"max({date_col})"},
    )
    agg_exprs = {"all_rows": "sum(n)"}
    exprs_by_split = {}
    for i, split in enumerate(SPLITS):
        split_filter = f"FILTER (WHERE split = {literal(split)})"
        agg_exprs[f"{split}_rows"] = f"coalesce(sum(n) {split_filter}, 0)"
        agg_exprs[f"{split}_entities"] = f"count({entity_col}) {split_filter}"
        agg_exprs[f"{split}_first"] = f"min(first) {split_filter}"
        agg_exprs[f"{split}_last"] = f"max(last) {split_filter}"
        order_checks = [
            f"coalesce({earlier}_last < {split}_first, true)" for earlier in SPLITS[:i]
        ]
        exprs_by_split[split] = {
            "n_rows": f"{split}_rows",
            "n_entities": f"{split}_entities",
            "share_pct": percent(f"{split}_rows", "all_rows"),
            "first_date": f"{split}_first",
            "last_date": f"{split}_last",
            "chronological": " AND ".join(["true", *order_checks]),
        }
    return to_long(aggregate(per_entity, [], agg_exprs), [], "split", exprs_by_split)


def time_series_folds(df: DataFrame, date_col: str, n_folds: int = 3) -> DataFrame:
    """Compute expanding-window cross-validation folds that never split a date.

    In date order, the last rows form ``n_folds`` blocks of n // (n_folds + 1) rows. A fold's
    ``cut_date`` is the date on which its block starts. The fold trains on the ``fit_rows`` before
    that date and tests on the ``test_rows`` up to the next fold's ``cut_date``. The result is
    empty if there are too few rows for one per block.
    """
    # One row per calendar day, so an unpartitioned window is safe at any scale.
    daily_counts = extend(
        aggregate(df, [date_col], {"n": "count(*)"}),
        {"through": f"sum(n) OVER (ORDER BY {date_col})", "total": "sum(n) OVER ()"},
    )
    agg_exprs = {f"before_{n_folds + 1}": "max(total)"}
    exprs_by_fold = {}
    for fold in range(1, n_folds + 1):
        reached_cutoff = (
            f"through > total - {n_folds + 1 - fold} * (total DIV {n_folds + 1})"
        )
        agg_exprs[f"cut_{fold}"] = f"min(IF({reached_cutoff}, {date_col}, NULL))"
        agg_exprs[f"before_{fold}"] = f"sum(IF({reached_cutoff}, 0, n))"
        exprs_by_fold[fold] = {
            "cut_date": f"cut_{fold}",
            "fit_rows": f"before_{fold}",
            "test_rows": f"before_{fold + 1} - before_{fold}",
        }
    return to_long(
        aggregate(daily_counts, [], agg_exprs), [], "fold", exprs_by_fold
    ).filter("cut_date IS NOT NULL")
