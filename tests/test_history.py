"""Tests for per-entity window features, with and without hot-key segmentation."""

from collections import Counter
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id, when

from formcast.operators.frames import extend
from formcast.operators.history import (
    FeatureSet,
    with_segmented_history,
    with_history_features,
)
from formcast.operators.leakage import audit_leakage
from formcast.operators.segments import MIN_HOT_ROWS_SETTING, SegmentPlan, plan_segments
from formcast.operators.timeline import RunningStats, Timeline
from formcast.session import session_settings
from tests.helpers import assert_same_rows, column, make_df

PANEL = Timeline(("entity",), "step")
SCHEMA = "entity int, step int, season int, x int"

EARLIER = RunningStats("earlier", "x")
OVERALL = RunningStats("overall", "x", whole=True)
SEASON_RUNNING_AGG = RunningStats("season", within=("season",))
FEATURES = FeatureSet(
    windows=[
        {
            "mean_3": PANEL.trailing_mean("x", 3),
            "_gap": f"coalesce(step - {PANEL.lag('step')}, 9)",
        },
        {"gap_2": PANEL.trailing_mean("_gap", 2)},
    ],
    running=[EARLIER, OVERALL, SEASON_RUNNING_AGG],
    derived={
        "so_far": EARLIER.mean,
        "overall": OVERALL.mean,
        "in_season": SEASON_RUNNING_AGG.count,
    },
)
RESULT_SCHEMA = f"{SCHEMA}, mean_3 double, gap_2 double, so_far double, overall double, in_season bigint"


def mean(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def reference_features(rows):
    for entity in {row[0] for row in rows}:
        entity_rows = sorted(
            {row for row in rows if row[0] == entity and row[1] is not None}
        )
        values = [row[3] for row in entity_rows]
        gaps = [9] + [
            curr[1] - prev[1]
            for prev, curr in zip(entity_rows, entity_rows[1:], strict=False)
        ]
        for i, row in enumerate(entity_rows):
            season_count = sum(prev[2] == row[2] for prev in entity_rows[:i])
            trailing_means = mean(values[:i][-3:]), mean(gaps[:i][-2:])
            yield (*row, *trailing_means, mean(values[:i]), mean(values), season_count)


@st.composite
def panels(draw):
    keys = st.tuples(
        st.sampled_from([None, 1, 1, 1, 2]), st.none() | st.integers(0, 30)
    )
    values = st.tuples(st.integers(0, 1), st.none() | st.integers(0, 50))
    values_by_key = draw(st.dictionaries(keys, values, min_size=12, max_size=40))
    rows = [(*key, *value) for key, value in values_by_key.items()]
    return draw(
        st.permutations(rows + draw(st.lists(st.sampled_from(rows), max_size=10)))
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=panels(),
    cuts=st.sets(st.integers(0, 30), min_size=1),
    merge_first=st.booleans(),
)
def test_matches_reference_for_any_segment_boundaries(spark, rows, cuts, merge_first):
    is_hot = expr("NOT entity <=> 2")
    segment_id = expr(" + ".join(f"IF(step >= {boundary}, 1, 0)" for boundary in cuts))
    segment_plan = SegmentPlan(
        is_hot, when(is_hot, segment_id).otherwise(0), merge_first
    )
    result_df = with_segmented_history(
        make_df(spark, SCHEMA, rows), PANEL, FEATURES, segment_plan
    )
    expected_df = make_df(spark, RESULT_SCHEMA, reference_features(rows))
    assert_same_rows(result_df.select(expected_df.columns), expected_df)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=panels())
def test_matches_reference_without_segmentation(spark, rows):
    result_df = with_history_features(
        make_df(spark, SCHEMA, rows).repartition(3), PANEL, FEATURES
    )
    assert_same_rows(result_df, make_df(spark, RESULT_SCHEMA, reference_features(rows)))


def test_lookback_accumulates_across_chained_windows():
    assert FEATURES.lookback == 5
    assert FeatureSet([{"now": PANEL.inclusive_mean("x", 4)}]).lookback == 3
    assert FeatureSet(running=[EARLIER]).lookback == 0


def make_skewed_panel(spark, step="id"):
    """Return a 60,000-row DataFrame in which entity 0 has a third of the rows."""
    return spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000 + 1) AS entity",
        f"{step} AS step",
        "0 AS season",
        "1 AS x",
    )


@pytest.fixture
def sixteen_tasks(spark):
    overrides = {
        MIN_HOT_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


@pytest.mark.usefixtures("sixteen_tasks")
def test_hot_key_is_spread_across_partitions(spark):
    result_df = with_history_features(make_skewed_panel(spark), PANEL, FEATURES)
    arrow_table = result_df.select(
        "entity", "in_season", spark_partition_id().alias("task")
    ).toArrow()
    assert max(Counter(arrow_table["task"].to_pylist()).values()) < 60_000 / 6
    running_counts = [
        row["in_season"] for row in arrow_table.to_pylist() if row["entity"] == 0
    ]
    assert sorted(running_counts) == list(range(20_000))


@pytest.mark.usefixtures("sixteen_tasks")
def test_only_skewed_tables_are_segmented(spark):
    assert plan_segments(make_skewed_panel(spark).filter("entity > 0"), PANEL) is None
    assert not plan_segments(make_skewed_panel(spark), PANEL).has_hot_copies


@pytest.mark.usefixtures("sixteen_tasks")
def test_heavily_duplicated_row_is_detected_and_deduplicated(spark):
    df = make_skewed_panel(spark, step="IF(id % 3 = 0, 0, id)")
    assert plan_segments(df, PANEL).has_hot_copies
    assert with_history_features(df, PANEL, FEATURES).count() == 40_001


def make_series_df(spark, *series):
    rows = [
        (entity, step, 0, x)
        for entity, values in enumerate(series)
        for step, x in enumerate(values)
    ]
    return make_df(spark, SCHEMA, rows)


def feature(df, expression):
    result_df = with_history_features(df, PANEL, FeatureSet([{"feature": expression}]))
    return column(result_df, "feature", "entity", "step")


def test_trailing_mean_excludes_current_row(spark):
    df = make_series_df(spark, [10, 10, 100, 10, 10])
    assert feature(df, PANEL.trailing_mean("x", 3))[2] == 10
    assert feature(df, PANEL.inclusive_mean("x", 3))[2] == 40


def test_trailing_mean_is_null_for_first_row(spark):
    assert feature(
        make_series_df(spark, [20, 25, 30]), PANEL.trailing_mean("x", 3)
    ) == [None, 20, 22.5]


def test_windows_do_not_cross_entity_boundaries(spark):
    df = make_series_df(spark, [10, 10, 10], [30, 30, 30])
    assert feature(df, PANEL.trailing_mean("x", 3)) == [None, 10, 10, None, 30, 30]


def test_trailing_slope_preserves_null_positions(spark):
    slopes = feature(
        make_series_df(spark, [1, None, 5, 0]), PANEL.trailing_slope("x", 5)
    )
    assert slopes == [None, None, None, 2.0]


def test_leakage_audit_flags_only_leaky_columns(spark):
    candidates = {
        "sound": PANEL.trailing_mean("x", 2),
        "peeks": PANEL.inclusive_mean("x", 2),
    }
    df = with_history_features(
        make_series_df(spark, [1, 2, 3], [7, 7]), PANEL, FeatureSet([candidates])
    )
    df = extend(df, {"borrows": "IF(entity = 1 AND step = 0, 2.5D, sound)"})
    audit_df = audit_leakage(df, PANEL, ["sound", "peeks", "borrows"], "x", 2)
    assert {tuple(row) for row in audit_df.collect()} == {
        ("sound", 5, 0, 0, True),
        ("peeks", 5, 4, 2, False),
        ("borrows", 5, 1, 1, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        with_history_features(make_df(spark, SCHEMA, []), PANEL, FEATURES).collect()
        == []
    )
