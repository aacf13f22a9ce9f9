"""Exact per-entity window features that tolerate data skew.

All features in a call share one shuffle by entity. A hot entity (see ``segments``) is split
across tasks, and each of its segments receives two kinds of helper rows from the other segments:

* *lookback* rows, copies of the immediately preceding observations, which fill the trailing frames;
* *carry* rows with the other segments' totals, which complete the running statistics.

Both kinds are dropped once the windows are computed.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcast.functions.windows import ALL_ROWS_FRAME, PRECEDING_ROWS_FRAME, over
from formcast.operators.frames import (
    aggregate,
    broadcast_if_small,
    extend,
    project,
    union_batches,
)
from formcast.operators.segments import SegmentPlan, plan_segments
from formcast.operators.timeline import (
    POSITION_COLUMN,
    SEGMENT_COLUMN,
    RunningStats,
    Timeline,
    TrailingExpr,
    reach,
)
from formcast.operators.trailing import IS_MAIN, PAIRED, TrailingMeasure, WindowSweep

_IS_OBSERVATION = "_own"


@dataclass(frozen=True)
class FeatureSet:
    """Feature columns to compute over a timeline. Combine feature sets with ``+``.

    Attributes:
        windows: Steps of named ``Timeline`` expressions; each step can reference earlier steps.
        running: Statistics of input columns over an entity's full history.
        derived: Row-level expressions that can reference all of the above.

    Names that start with an underscore are intermediate columns and are not returned.
    """

    windows: Sequence[Mapping[str, str]] = ()
    running: Sequence[RunningStats] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        steps = (*self.windows, self.derived)
        return [name for step in steps for name in step if not name.startswith("_")]

    @property
    def lookback(self) -> int:
        """The maximum number of preceding observations that the chained ``windows`` depend on."""
        return sum(max(map(reach, step.values()), default=0) for step in self.windows)

    def __add__(self, other: "FeatureSet") -> "FeatureSet":
        steps = zip_longest(self.windows, other.windows, fillvalue={})
        return FeatureSet(
            windows=[{**left, **right} for left, right in steps],
            running=list(dict.fromkeys((*self.running, *other.running))),
            derived={**self.derived, **other.derived},
        )


def with_history_features(
    df: DataFrame, timeline: Timeline, features: FeatureSet
) -> DataFrame:
    """Return one row per observation with ``features`` added, dropping rows with a null time.

    The entity columns are sampled eagerly to detect hot entities; everything else is lazy.
    """
    return with_segmented_history(
        df, timeline, features, plan_segments(df, timeline)
    ).drop(SEGMENT_COLUMN)


def with_segmented_history(
    df: DataFrame,
    timeline: Timeline,
    features: FeatureSet,
    segments: SegmentPlan | None,
) -> DataFrame:
    """Like ``with_history_features``, but use the given ``segments`` and keep ``SEGMENT_COLUMN``.

    Tables split with the same segment plan are co-partitioned, ready to be joined.
    """
    features_df = extend(
        _apply_windows(df, timeline, features, segments), features.derived
    )
    return features_df.filter(_IS_OBSERVATION).selectExpr(
        *dict.fromkeys([*df.columns, *features.columns, SEGMENT_COLUMN])
    )


class HistorySpec(NamedTuple):
    """A table of observations, its timeline and the features to compute for it."""

    rows: DataFrame
    timeline: Timeline
    features: FeatureSet


def paired_history(
    main: HistorySpec,
    side: HistorySpec,
    segments: SegmentPlan | None,
    keep: Sequence[str],
) -> DataFrame:
    """Compute history features for two tables with the same key, one row per ``main`` observation.

    Returns the columns in ``keep``, the features of both tables, and ``PAIRED``. Where ``side`` has
    no matching observation, ``PAIRED`` is false and the ``side`` features are null. All ``side``
    features must be plain trailing means, standard deviations or slopes. These statistics are
    computed in one ``WindowSweep`` over both tables, so the wide result is neither shuffled nor
    sorted. This is worthwhile when there are dozens of them.
    """
    main_sweep_features = _select_sweep_features(main.features)
    side_sweep_features = _select_sweep_features(side.features)
    if side.timeline.key != main.timeline.key or set(side.features.columns) - set(
        side_sweep_features
    ):
        raise ValueError(
            "the side needs the key of the main table, and trailing statistics only"
        )
    partition_cols = (*main.timeline.entity, SEGMENT_COLUMN)
    order_cols = main.timeline.order
    main_df = _apply_windows(*main, segments, main_sweep_features)
    side_df = _apply_windows(*side, segments, side_sweep_features)
    required_cols = {
        *keep,
        *main.features.columns,
        *_extract_identifiers(main.features.derived.values()),
    }
    passthrough_cols = [name for name in main_df.columns if name in required_cols]
    main_inputs, main_measures = _build_sweep_measures(main_sweep_features)
    side_inputs, side_measures = _build_sweep_measures(side_sweep_features)

    common_cols = [*partition_cols, *order_cols, _IS_OBSERVATION]
    combined_df = union_batches(
        [
            project(
                main_df,
                [*dict.fromkeys([*common_cols, *passthrough_cols])],
                {IS_MAIN: "true", **main_inputs},
            ),
            project(side_df, common_cols, {IS_MAIN: "false", **side_inputs}),
        ]
    ).filter(f"{main.timeline.time} IS NOT NULL")
    dtypes = (
        dict(combined_df.dtypes)
        | dict.fromkeys([*main_sweep_features, *side_sweep_features], "double")
        | {PAIRED: "boolean"}
    )
    schema = ", ".join(
        f"{name} {dtypes[name]}"
        for name in (
            *passthrough_cols,
            *main_sweep_features,
            *side_sweep_features,
            PAIRED,
        )
    )
    sweep = WindowSweep(
        partition_cols,
        order_cols,
        POSITION_COLUMN,
        _IS_OBSERVATION,
        passthrough_cols,
        main_measures,
        side_measures,
    )
    sorted_df = combined_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *order_cols, IS_MAIN
    )
    history_df = extend(
        sorted_df.mapInArrow(sweep.apply, schema), main.features.derived
    )
    return history_df.selectExpr(
        *keep, *main.features.columns, *side.features.columns, PAIRED
    )


def _extract_identifiers(expressions: Iterable[str]) -> set[str]:
    return set(re.findall(r"\w+", " ".join(expressions)))


def _select_sweep_features(features: FeatureSet) -> dict[str, TrailingExpr]:
    """Return the plain trailing statistics that no other window depends on."""
    windows = {name: expr for step in features.windows for name, expr in step.items()}
    referenced_names = _extract_identifiers(
        [*windows.values(), *(statistic.value for statistic in features.running)]
    )
    trailing_exprs = (
        (name, expr) for name, expr in windows.items() if isinstance(expr, TrailingExpr)
    )
    return {name: expr for name, expr in trailing_exprs if name not in referenced_names}


def _build_sweep_measures(
    sweep_features: Mapping[str, TrailingExpr],
) -> tuple[dict[str, str], dict[str, TrailingMeasure]]:
    """Return a sweep's input columns and measures. Inputs are numbered so both tables share them."""
    distinct_exprs = dict.fromkeys(
        trailing.value for trailing in sweep_features.values()
    )
    aliases = {expr: f"_value_{i}" for i, expr in enumerate(distinct_exprs)}
    input_exprs = {alias: f"double({expr})" for expr, alias in aliases.items()}
    if any(trailing.statistic == "slope" for trailing in sweep_features.values()):
        input_exprs[POSITION_COLUMN] = f"double({POSITION_COLUMN})"
    return input_exprs, {
        name: TrailingMeasure(t.statistic, aliases[t.value], t.n, t.min_periods)
        for name, t in sweep_features.items()
    }


def _apply_windows(
    df: DataFrame,
    timeline: Timeline,
    features: FeatureSet,
    segments: SegmentPlan | None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Add running totals and the windows not in ``exclude``, keeping the lookback and carry rows."""
    has_time = f"{timeline.time} IS NOT NULL"
    rows_df = extend(df, {SEGMENT_COLUMN: "0", _IS_OBSERVATION: has_time})
    if segments:
        rows_df = _segment_rows(rows_df, timeline, features, segments)
    window = timeline.over()
    is_duplicate = (
        f"row_number() {window} > rank() {window}" if timeline.has_copies else "false"
    )
    rows_df = extend(
        rows_df,
        {
            POSITION_COLUMN: f"dense_rank() {window}",
            "_copy": f"{has_time} AND {is_duplicate}",
        },
    )
    total_exprs = _running_total_exprs(
        timeline, features.running, carried=segments is not None
    )
    steps = (
        {k: v for k, v in step.items() if k not in exclude} for step in features.windows
    )
    return extend(rows_df.filter("NOT _copy"), *steps, total_exprs)


def _segment_rows(
    df: DataFrame, timeline: Timeline, features: FeatureSet, segments: SegmentPlan
) -> DataFrame:
    """Assign each row to a segment, and append the lookback and carry rows for hot entities."""
    if segments.has_hot_copies and timeline.has_copies:
        df = df.dropDuplicates(list(timeline.key))
    df = df.withColumn(SEGMENT_COLUMN, segments.number)
    hot_df = df.filter(segments.is_hot)
    lookback_dfs = (
        [_build_lookback_rows(hot_df, timeline, features.lookback)]
        if features.lookback
        else []
    )
    scopes = dict.fromkeys(statistic.within for statistic in features.running)
    carry_dfs = [
        _build_carry_rows(
            hot_df,
            timeline,
            scope_cols,
            [s for s in features.running if s.within == scope_cols],
        )
        for scope_cols in scopes
    ]
    return union_batches(
        [
            df,
            *(
                extend(helper_df, {_IS_OBSERVATION: "false"})
                for helper_df in (*lookback_dfs, *carry_dfs)
            ),
        ]
    )


def _build_lookback_rows(
    hot_df: DataFrame, timeline: Timeline, lookback: int
) -> DataFrame:
    """Replicate into each segment the ``lookback`` observations that precede it.

    Only the last ``lookback`` rows of a segment (its tail) can be needed. With all tails in time
    order, each tail row is replicated to the segments of the next ``lookback`` tail rows, which
    also handles segments shorter than ``lookback``.
    """
    newest_first = ", ".join(f"{name} DESC" for name in timeline.order)
    recency_rank = (
        f"dense_rank() {over((*timeline.entity, SEGMENT_COLUMN), newest_first)}"
    )
    tails_df = extend(hot_df, {"_age": recency_rank}).filter(
        f"_age <= {lookback} AND {_IS_OBSERVATION}"
    )
    following_frame = f"ROWS BETWEEN 1 FOLLOWING AND {lookback} FOLLOWING"
    next_segments = f"collect_set({SEGMENT_COLUMN}) {over(timeline.entity, ', '.join(timeline.order), following_frame)}"
    return extend(
        tails_df.dropDuplicates([*timeline.entity, SEGMENT_COLUMN, "_age"]),
        {"_needed_by": f"array_remove({next_segments}, {SEGMENT_COLUMN})"},
        {SEGMENT_COLUMN: "explode(_needed_by)"},
    ).drop("_age", "_needed_by")


def _build_carry_rows(
    hot_df: DataFrame,
    timeline: Timeline,
    scope_cols: Sequence[str],
    running_stats: Sequence[RunningStats],
) -> DataFrame:
    """Compute the other segments' contribution to the totals, per segment and ``scope_cols`` value."""
    group_cols = (*timeline.entity, *scope_cols)
    addends, carry_exprs = {}, {}
    for statistic in running_stats:
        for total_col, addend in statistic.addends.items():
            addends[total_col] = f"IF({_IS_OBSERVATION}, {addend}, NULL)"
            carry_exprs[f"_carried{total_col}"] = (
                f"sum({total_col}) {over(group_cols, SEGMENT_COLUMN, ALL_ROWS_FRAME)} - {total_col}"
                if statistic.whole
                else f"sum({total_col}) {over(group_cols, SEGMENT_COLUMN, PRECEDING_ROWS_FRAME)}"
            )
    observations_df = project(
        hot_df, (*group_cols, SEGMENT_COLUMN, *timeline.order), addends
    )
    if timeline.has_copies:
        observations_df = observations_df.dropDuplicates(
            [*group_cols, SEGMENT_COLUMN, *timeline.order]
        )
    sum_aggs = {total_col: f"coalesce(sum({total_col}), 0)" for total_col in addends}
    return project(
        aggregate(observations_df, (*group_cols, SEGMENT_COLUMN), sum_aggs),
        (*group_cols, SEGMENT_COLUMN),
        carry_exprs,
    )


def _running_total_exprs(
    timeline: Timeline, running_stats: Sequence[RunningStats], carried: bool
) -> dict[str, str]:
    total_exprs = {}
    for statistic in running_stats:
        full_window = timeline.over(ALL_ROWS_FRAME, statistic.within)
        window = (
            full_window
            if statistic.whole
            else timeline.over(PRECEDING_ROWS_FRAME, statistic.within)
        )
        for total_col, addend in statistic.addends.items():
            total_exprs[total_col] = (
                f"coalesce(sum(IF({_IS_OBSERVATION}, {addend}, NULL)) {window}, 0)"
            )
            if carried:
                total_exprs[
                    total_col
                ] += f" + coalesce(sum(_carried{total_col}) {full_window}, 0)"
    return total_exprs


def count_in_previous_days(
    df: DataFrame, timeline: Timeline, days: int, output_col: str
) -> DataFrame:
    """Return each observation's key and its entity's observation count over the previous ``days``.

    Observations on the same day are excluded. Hot entities are pre-aggregated to daily counts,
    so the window task processes at most one row per day for each of them.
    """
    frame = f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
    window = over(timeline.entity, f"unix_date({timeline.time})", frame)

    def count_over_window(rows_df: DataFrame) -> DataFrame:
        return extend(
            rows_df.repartition(*timeline.entity).distinct(),
            {output_col: f"count(*) {window}"},
        )

    segments = plan_segments(df, timeline)
    keys_df = df.select(*timeline.key).filter(f"{timeline.time} IS NOT NULL")
    if not segments:
        return count_over_window(keys_df)

    daily_key = [*timeline.entity, timeline.time]
    hot_df = keys_df.filter(segments.is_hot).distinct()
    daily_df = project(
        hot_df.groupBy(*daily_key).count(),
        daily_key,
        {output_col: f"coalesce(sum(count) {window}, 0)"},
    )
    hot_counts_df = hot_df.join(broadcast_if_small(daily_df), daily_key)
    return count_over_window(keys_df.filter(~segments.is_hot)).unionByName(
        hot_counts_df
    )


def sort_by_entity_and_time(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Sort by entity, then time. Range partitioning lets a large entity span many tasks."""
    return df.orderBy(*timeline.key)
