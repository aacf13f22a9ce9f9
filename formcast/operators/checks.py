"""Data quality checks. They report results without failing the job or modifying its data.

Most checks return findings with a shared schema, so they can be unioned into one report:
``measure``, ``subject`` (empty if not applicable), ``amount``, ``pct``, ``on_date`` and ``passed``
(null for informational metrics).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formcast.functions.literals import array, literal
from formcast.functions.numbers import percent
from formcast.operators.frames import (
    Record,
    aggregate,
    extend,
    from_records,
    project,
    to_long,
)

FINDING_SCHEMA = "measure string, subject string, amount double, pct double, on_date date, passed boolean"
SCHEMA_PROBLEM_SCHEMA = (
    "column_name string, problem string, expected string, found string"
)

DATE_BOUND_COLUMNS = ("first_date", "last_date")


def finding_expr(
    measure: str,
    subject: str = "''",
    amount: str = "NULL",
    pct: str = "NULL",
    on_date: str = "NULL",
    passed: str = "NULL",
) -> str:
    """Build the struct for one finding. All arguments except ``measure`` are SQL expressions."""
    return (
        f"struct({literal(measure)} AS measure, {subject} AS subject, double({amount}) AS amount, "
        f"double({pct}) AS pct, date({on_date}) AS on_date, boolean({passed}) AS passed)"
    )


def explode_findings(
    totals_df: DataFrame, *finding_exprs: str, more: str = "array()"
) -> DataFrame:
    """Explode the single-row ``totals_df`` into one row per finding.

    ``more`` is an array expression of additional findings to append.
    """
    return totals_df.selectExpr(f"inline_outer(concat({array(finding_exprs)}, {more}))")


def _violation_finding(
    measure: str, violations: str, total: str, subject: str = ""
) -> str:
    return finding_expr(
        measure,
        literal(subject),
        violations,
        percent(violations, total),
        passed=f"{violations} = 0",
    )


def profile_table(
    df: DataFrame,
    season_col: str,
    date_col: str,
    parsed_date_expr: str,
    nullable_cols: Sequence[str] = (),
    extra_aggs: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Compute a single-row table profile in one pass, excluding key-level metrics.

    The profile contains the row count ``n``, a ``seasons`` map of row counts per season, null
    counts for ``nullable_cols``, ``first_date``, ``last_date`` and the number of ``unreadable``
    dates. ``parsed_date_expr`` parses ``date_col`` once per distinct value rather than per row.
    ``extra_aggs`` maps output names to ``(function, argument)`` pairs using sum, min or max.
    """
    base_aggs = {
        "n": ("sum", "1"),
        **{f"{name}_nulls": ("sum", f"int({name} IS NULL)") for name in nullable_cols},
        **(extra_aggs or {}),
    }
    date_aggs = {
        "first_date": ("min", "_day"),
        "last_date": ("max", "_day"),
        "unreadable": ("sum", f"IF({date_col} IS NOT NULL AND _day IS NULL, n, 0)"),
    }

    def build_partial_aggs(aggs: Mapping[str, tuple[str, str]]) -> dict[str, str]:
        return {
            name: f"{function}({value})" for name, (function, value) in aggs.items()
        }

    def build_merge_aggs(aggs: Mapping[str, tuple[str, str]]) -> dict[str, str]:
        return {
            name: (
                f"coalesce(sum({name}), 0)"
                if function == "sum"
                else f"{function}({name})"
            )
            for name, (function, _) in aggs.items()
        }

    daily_df = extend(
        aggregate(df, [season_col, date_col], build_partial_aggs(base_aggs)),
        {"_day": parsed_date_expr, "_season": f"coalesce(string({season_col}), '')"},
    )
    season_df = aggregate(
        daily_df,
        ["_season"],
        build_merge_aggs(base_aggs) | build_partial_aggs(date_aggs),
    )
    season_map_agg = {"seasons": "map_from_entries(collect_list((_season, n)))"}
    return aggregate(
        season_df, [], season_map_agg | build_merge_aggs(base_aggs | date_aggs)
    )


def profile_keys(
    df: DataFrame, key: Sequence[str], parent_key: Sequence[str]
) -> DataFrame:
    """Count rows (``n``) and duplicates on ``key`` (``extra``) for each ``parent_key``.

    The first row of each key is not a duplicate. ``parent_key`` must be a subset of ``key``, and
    nulls compare as equal.
    """
    key_counts_df = aggregate(df, key, {"copies": "count(*)"})
    return aggregate(
        key_counts_df, parent_key, {"n": "sum(copies)", "extra": "sum(copies - 1)"}
    )


def build_key_report(
    keys_df: DataFrame,
    distinct_cols: Mapping[str, str],
    parent_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Report ``duplicates`` and distinct ID counts from the output of ``profile_keys``.

    ``distinct_cols`` maps measure names to the columns to count. If ``parent_keys_df`` is given,
    keys missing from it are reported as ``orphans``.
    """
    aggs = {
        measure: f"count(DISTINCT {column})"
        for measure, column in distinct_cols.items()
    }
    findings = [finding_expr(measure, amount=measure) for measure in aggs]
    aggs |= {"n": "sum(n)", "extra": "coalesce(sum(extra), 0)"}
    findings.append(_violation_finding("duplicates", "extra", "n"))
    if parent_keys_df is not None:
        known_keys_df = extend(parent_keys_df.distinct(), {"_known": "true"})
        keys_df = keys_df.join(known_keys_df, parent_keys_df.columns, "left")
        aggs |= {"n_keys": "count(*)", "orphans": "count(*) - count(_known)"}
        findings.append(_violation_finding("orphans", "orphans", "n_keys"))
    return explode_findings(aggregate(keys_df, [], aggs), *findings)


def null_findings(columns: Sequence[str]) -> list[str]:
    """Build the row count and per-column null count findings for a ``profile_table`` result."""
    null_exprs = (
        _violation_finding("nulls", f"{name}_nulls", "n", subject=name)
        for name in columns
    )
    return [finding_expr("rows", amount="n"), *null_exprs]


def season_findings(seasons: Sequence[str] = ()) -> str:
    """Build an array of row count findings for ``seasons``, defaulting to all seasons present."""
    seasons_expr = array(map(literal, seasons)) if seasons else "map_keys(seasons)"
    row_count_finding = finding_expr(
        "season_rows", "season", "coalesce(seasons[season], 0)"
    )
    return f"transform({seasons_expr}, season -> {row_count_finding})"


def date_findings() -> list[str]:
    """Build the unparseable date and first/last date findings for a ``profile_table`` result."""
    bound_findings = (
        finding_expr(bound, on_date=bound) for bound in DATE_BOUND_COLUMNS
    )
    return [_violation_finding("unreadable_dates", "unreadable", "n"), *bound_findings]


def date_range_findings(parent_col: str) -> list[str]:
    """Build findings that check the first and last dates fall within the parent's date range.

    ``parent_col`` is a struct with the fields in ``DATE_BOUND_COLUMNS``.
    """
    in_range = f"BETWEEN {parent_col}.first_date AND {parent_col}.last_date"
    return [
        finding_expr(bound, on_date=bound, passed=f"{bound} {in_range}")
        for bound in DATE_BOUND_COLUMNS
    ]


def find_schema_problems(
    df: DataFrame, required_cols: Sequence[str], expected_types: Mapping[str, str]
) -> list[Record]:
    """Return a record for each expected column that is ``missing`` or has the ``wrong_type``."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    return [
        {
            "column_name": name,
            "problem": "wrong_type" if name in actual_types else "missing",
            "expected": expected_types.get(name),
            "found": actual_types.get(name),
        }
        for name in dict.fromkeys([*required_cols, *expected_types])
        if name not in actual_types
        or actual_types[name] != expected_types.get(name, actual_types[name])
    ]


def build_schema_report(
    df: DataFrame, required_cols: Sequence[str], expected_types: Mapping[str, str]
) -> DataFrame:
    """Report the ``missing_columns`` and ``wrong_types`` counts as findings."""
    problem_types = [
        problem["problem"]
        for problem in find_schema_problems(df, required_cols, expected_types)
    ]
    counts = {
        "missing_columns": problem_types.count("missing"),
        "wrong_types": problem_types.count("wrong_type"),
    }
    records = (
        {"measure": measure, "subject": "", "amount": float(n), "passed": n == 0}
        for measure, n in counts.items()
    )
    return from_records(df.sparkSession, records, FINDING_SCHEMA)


def null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and percentage, plus the mean percentage across columns."""
    null_aggs = {f"{name}_nulls": f"count(*) - count({name})" for name in columns}
    totals_df = aggregate(df, [], {"n": "count(*)", **null_aggs})
    overall_pct = percent(" + ".join(null_aggs), f"n * {len(columns)}")
    row_exprs = {name: {"n_null": f"{name}_nulls"} for name in columns}
    return project(
        to_long(
            extend(totals_df, {"overall": overall_pct}),
            ["n", "overall"],
            "column_name",
            row_exprs,
        ),
        ["column_name", "n_null"],
        {"null_pct": percent("n_null", "n"), "mean_null_pct": "overall"},
    )


def flag_summary(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Return the set count, unset count and percentage set for each 0/1 flag column."""
    totals_df = aggregate(
        df, [], {"n": "count(*)", **{f"n_{f}": f"count_if({f} = 1)" for f in flag_cols}}
    )
    row_exprs = {
        f: {
            "n_set": f"n_{f}",
            "n_unset": f"n - n_{f}",
            "set_pct": percent(f"n_{f}", "n"),
        }
        for f in flag_cols
    }
    return to_long(totals_df, [], "flag", row_exprs)
