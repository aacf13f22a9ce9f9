"""Test that ``paired_history`` over two tables matches the equivalent window expressions."""

import math
import random
from dataclasses import replace

import pytest

from formcast.operators.history import (
    FeatureSet,
    HistorySpec,
    paired_history,
    with_segmented_history,
)
from formcast.operators.segments import plan_segments
from formcast.operators.timeline import RunningStats, Timeline
from formcast.operators.trailing import PAIRED
from formcast.queries import features
from formcast.session import session_settings
from tests.helpers import FORCE_SKEW_SPLIT_CONF, assert_same_rows, make_df

PANEL = Timeline(("entity",), "step", ("name",))
SCHEMA = "entity int, step int, name string, x double"
RUNNING_AGG = RunningStats("so_far", "x")
MAIN_FEATURES = FeatureSet(
    windows=[
        {
            "mean_4": PANEL.trailing_mean("x", 4, min_periods=2),
            "std_3": PANEL.trailing_std("x", 3),
            "slope_5": PANEL.trailing_slope("x", 5),
            "_inner": PANEL.trailing_mean("step", 2),
            "before": PANEL.lag("x"),
        },
        {"nested": PANEL.trailing_mean("_inner", 2)},
    ],
    running=[RUNNING_AGG],
    derived={"gain": f"mean_4 - {RUNNING_AGG.count}"},
)
SECONDARY_FEATURES = FeatureSet([{"side_3": PANEL.trailing_mean("x", 3)}])


def make_observations(seed, fraction):
    """Generate rows with skewed entity sizes, nulls in every column and a few infinite values."""
    rng = random.Random(seed)
    return [
        (
            entity,
            step,
            name,
            rng.choices([rng.uniform(-9, 9), None, math.inf], [30, 9, 1])[0],
        )
        for entity, size in ((None, 9), (1, 1), (2, 60), (3, 4), (seed + 4, 12))
        for step in (None, *range(size))
        for name in (None, "a")
        if rng.random() < fraction
    ]


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SKEW_SPLIT_CONF], ids=["whole", "split_over_tasks"]
)
def test_matches_window_functions_with_small_arrow_batches(spark, settings):
    rows = make_observations(0, 0.8)
    main = HistorySpec(make_df(spark, SCHEMA, rows + rows[::7]), PANEL, MAIN_FEATURES)
    secondary = HistorySpec(
        make_df(spark, SCHEMA, make_observations(1, 0.4)),
        replace(PANEL, has_copies=False),
        SECONDARY_FEATURES,
    )
    with session_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        segments = plan_segments(main.rows, PANEL)
        actual = paired_history(main, secondary, segments, PANEL.key).toArrow()
    assert bool(segments) == bool(settings)

    main_df = with_segmented_history(*main, None)
    secondary_df = with_segmented_history(*secondary, None)
    secondary_df = secondary_df.selectExpr(
        "struct(entity, step, name) AS key", "side_3"
    )
    joined_df = main_df.selectExpr("*", "struct(entity, step, name) AS own_key")
    joined_df = joined_df.join(
        secondary_df, joined_df.own_key == secondary_df.key, "left"
    )
    expected = joined_df.selectExpr(
        *PANEL.key, *MAIN_FEATURES.columns, "side_3", f"key IS NOT NULL {PAIRED}"
    )
    assert_same_rows(actual, expected)


def test_rejects_non_trailing_secondary_features(spark):
    spec = HistorySpec(make_df(spark, SCHEMA, []), PANEL, MAIN_FEATURES)
    with pytest.raises(ValueError, match="trailing statistics only"):
        paired_history(spec, spec, None, PANEL.key)


def test_feature_plan_uses_map_in_arrow_instead_of_sliding_window_frames(
    spark, league_dir
):
    plan = (
        features.build_features(spark, league_dir)._jdf.queryExecution().optimizedPlan()
    )
    assert "RowFrame, -5, -1" not in plan.toString() and "MapInArrow" in plan.toString()
