"""Test the scans and shuffles in each job's physical plan with broadcast joins disabled."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from formcast.features import opponents
from formcast.operators import frames
from formcast.operators.moments import compute_moments
from formcast.queries import collection, features, training
from formcast.session import METHOD_LIMIT_SETTING, checkpoint, session_settings
from formcast.sources.schemas import TEAM_GAMES
from tests.helpers import FORCE_SKEW_SPLIT_CONF, make_typed_df
from tests.league import POOLED_PLAYER


@pytest.fixture(autouse=True)
def as_at_scale(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys_below(plan, node):
    """Return the hash partitioning columns of the first shuffle below a plan node."""
    return re.search(rf"{node}.*?hashpartitioning\((.*?), \d+\)", plan, re.DOTALL)[1]


def test_opponent_join_is_not_skewed_by_a_single_opponent(spark):
    logs = spark.range(8000).selectExpr(
        "id AS player_id",
        "'g' AS game_id",
        "date_add(DATE '2024-01-01', int(id % 400)) AS game_date",
        "'22023' AS season_id",
        "'AAA @ BBB' AS matchup",
    )
    context_df = opponents.opponent_context(
        checkpoint(logs), make_typed_df(spark, TEAM_GAMES, [])
    )
    assert (
        get_shuffle_keys_below(get_physical_plan(context_df), "LeftOuter")
        == "opponent, season_id, game_date"
    )
    partition_counts = context_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 8000 / 4


def test_validation_scans_each_table_twice(spark, data_dir):
    def get_scanned_tables(query):
        return sorted(
            re.findall(
                r"FileScan.*?/(\w+)\.parquet", get_physical_plan(query(spark, data_dir))
            )
        )

    assert get_scanned_tables(collection.validate_game_logs) == ["game_logs"] * 2
    assert (
        get_scanned_tables(collection.validate_shots)
        == ["game_logs"] * 2 + ["shots"] * 2
    )


def test_extra_scans_for_hot_key_push_down_player_filter(spark, league_dir):
    with session_settings(spark, FORCE_SKEW_SPLIT_CONF):
        plan = get_physical_plan(features.build_features(spark, league_dir))
    filters = re.findall(r"PushedFilters: .*", plan)
    assert (
        len(filters) > 2 == sum(str(POOLED_PLAYER) not in pushed for pushed in filters)
    )


def test_split_prunes_partitions_by_year(model_data):
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2024", get_physical_plan(model_data.split("test"))
    )


def test_grid_search_materializes_features_once(spark, league_dir, monkeypatch):
    plans = []

    def capture_plans_and_abort(data, *_):
        plans.extend(get_physical_plan(data.split(name)) for name in ("train", "val"))
        raise InterruptedError

    monkeypatch.setattr(training.trees, "tune", capture_plans_and_abort)
    with pytest.raises(InterruptedError):
        training.tune_leaf_capped_boosting(spark, league_dir)
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (1, 0)
    ] * 2


def test_wide_scans_limit_codegen_method_size(spark, monkeypatch):
    input_df, limits = spark.range(9), []
    original_to_arrow = type(input_df).toArrow

    def spy_to_arrow(df):
        limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        return original_to_arrow(df)

    monkeypatch.setattr(type(input_df), "toArrow", spy_to_arrow)
    assert compute_moments(input_df, ["id"]).mean.tolist() == [4]
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    with session_settings(spark, {METHOD_LIMIT_SETTING: "20000"}):
        compute_moments(input_df, ["id"])
    assert limits == ["8000", "20000"]
