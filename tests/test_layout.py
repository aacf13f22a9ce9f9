"""Tests that training partitions scale with the data and models are independent of cluster size."""

import json
import subprocess
import sys
import threading
import uuid
from pathlib import Path

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from formcast.models import boosting
from formcast.models.boosting import BoostingParams, Fit, TreeTrainer
from formcast.models.clustering import assign_clusters
from formcast.models.layout import (
    MAX_TASK_ROWS,
    PARTITIONS_SETTING,
    build_deterministic_layout,
    partitions_for,
)
from formcast.models.scoring import score_models
from formcast.models.store import load_model, save_model
from formcast.session import session_settings, storage_bytes
from tests.helpers import column
from tests.planted import FEATURES, make_games_df


def test_partition_count_scales_with_rows_and_respects_max_task_rows():
    row_counts = [0, 6_000, 60_000, 600_000, 6_000_000, 60_000_000, 6 * 10**9]
    assert list(map(partitions_for, row_counts)) == [1, 1, 3, 12, 38, 240, 24_000]
    assert all(
        3**power <= MAX_TASK_ROWS * partitions_for(3**power) for power in range(25)
    )


def test_skewed_player_is_spread_evenly_across_partitions(spark):
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS player_id", "id AS game_id"
    )
    layout = build_deterministic_layout(df.coalesce(1), ["player_id", "game_id"])
    partition_sizes = column(
        layout.rows.groupBy(spark_partition_id()).count(), "count", "count"
    )
    assert (layout.n_rows, layout.partitions) == (150_000, 6)
    assert partition_sizes == pytest.approx([25_000] * 6, rel=0.03)


def test_config_overrides_computed_partition_count(spark):
    with session_settings(spark, {PARTITIONS_SETTING: "5"}):
        assert (
            build_deterministic_layout(
                spark.range(10), ["id"]
            ).rows.rdd.getNumPartitions()
            == 5
        )


@pytest.mark.parametrize(
    ("n_games", "tasks"), [(20_000, 2), (100_000, 5), (400_000, 10)]
)
def test_boosting_task_count_scales_with_rows_and_is_saved_with_model(
    spark, tmp_path, n_games, tasks
):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    trainer = TreeTrainer(make_games_df(spark, n_games), FEATURES)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    model = trainer.fit("pts", BoostingParams(2, 2, 0.1))
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) == tasks
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).partitions == tasks


@pytest.mark.parametrize(("memory", "most"), [(0, 1), (100_000, 2), (10**9, 5)])
def test_concurrent_fits_are_limited_by_storage_memory(
    spark, monkeypatch, memory, most
):
    thread_ids = set()

    def fake_boost(*_):
        thread_ids.add(threading.get_ident())
        threading.Event().wait(0.5)

    assert storage_bytes(spark) > 10**8
    trainer = TreeTrainer(make_games_df(spark, 100), FEATURES)
    monkeypatch.setattr("formcast.models.layout.storage_bytes", lambda _: memory)
    monkeypatch.setattr(boosting, "_boost", fake_boost)
    assert (
        len(
            trainer.fit_all(
                {n: Fit("pts", BoostingParams(1, 1, 0.1, seed=n)) for n in range(5)}
            )
        )
        == 5
    )
    assert len(thread_ids) == most


def test_clustering_partition_count_scales_with_rows(spark, monkeypatch):
    original_fit, partition_counts = KMeans.fit, []

    def spy_fit(estimator, points_df):
        partition_counts.append(points_df.rdd.getNumPartitions())
        return original_fit(estimator, points_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    for n_points in (100, 70_000):
        assign_clusters(
            spark.range(n_points).selectExpr("id", "id % 3 AS x"), "id", ["x"], 3, 1
        )
    assert partition_counts == [1, 4]


def seeded_results(spark):
    """Fit a subsampled model and k-means on 60,000 games and return results for the first 50."""
    games_df = make_games_df(spark, 60_000)
    predicate = "player_id < 50"
    model = TreeTrainer(games_df, FEATURES).fit(
        "pts", BoostingParams(3, 3, 0.5, 0.8, 0.6)
    )
    scored_df = score_models(
        games_df.filter(predicate), {("pts", "sampled"): model}, ["player_id"]
    )
    clustered_df = assign_clusters(games_df, "player_id", ["pts"], 5, starts=1).filter(
        predicate
    )
    return [
        *column(scored_df, "predicted", "player_id"),
        *column(clustered_df, "cluster", "player_id"),
    ]


def test_seeded_models_are_reproducible_on_single_core(spark):
    script = (
        "from formcast.session import create_session;"
        "from tests.test_layout import seeded_results;"
        "print(seeded_results(create_session('local[1]')))"
    )
    single_core_output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert seeded_results(spark) == pytest.approx(
        json.loads(single_core_output), rel=1e-12
    )
