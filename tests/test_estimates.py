"""Error-bound tests for queries whose results are approximate or not unique."""

import math

import numpy as np
import pytest

from formcast.queries import errors, exploration, sql
from formcast.reports import shooting
from formcast.reports.shooting import CENTROID_COLUMNS, ZONE_SHARE_COLUMNS
from formcast.sources.schemas import GAME_LOGS, SHOTS
from tests.helpers import assert_same_rows, run_sql, make_typed_df


def assert_is_near_quantile(estimate, values, p, slack):
    sorted_values, n = np.sort(values), len(values)
    min_rank = min(max(math.floor((p - slack) * n), 1), n)
    max_rank = min(max(math.ceil((p + slack) * n), 1), n)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    scored = run_sql(sql.load_statement("parts/scored_games"), data_dir).to_pandas()
    groups = scored.groupby(["season_id", "target"]).abs_error
    rows = errors.approx_error_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.season_id, row.target))
        assert (row.n, row.max_abs_error) == (len(values), pytest.approx(values.max()))
        for estimate, p in ((row.p50, 0.5), (row.p90, 0.9), (row.p95, 0.95)):
            assert_is_near_quantile(estimate, values, p, slack=0.001)


def test_bootstrap_interval_is_close_to_normal_approximation(spark, data_dir):
    scored = run_sql(sql.load_statement("parts/scored_tests"), data_dir).to_pandas()
    rows = errors.bootstrap_mae_interval(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        values = scored.abs_error[scored.target == row.target]
        std_error = values.std(ddof=0) / math.sqrt(len(values))
        assert (row.n, row.mae) == (
            len(values),
            pytest.approx(values.mean(), rel=1e-12),
        )
        expected = (row.mae - 1.96 * std_error, row.mae + 1.96 * std_error)
        assert (row.ci_lo, row.ci_hi) == pytest.approx(expected, abs=0.5 * std_error)


def test_approx_shot_overview_is_within_tolerance(spark, data_dir):
    shots = run_sql("SELECT * FROM shots", data_dir).to_pandas()
    rows = exploration.approx_shot_overview(spark, data_dir).collect()
    assert sorted(row.season for row in rows) == [*sorted(shots.season.unique()), "all"]
    for row in rows:
        group = shots if row.is_total else shots[shots.season == row.season]
        player_games = group[["player_id", "game_id"]].drop_duplicates()
        exact_counts = (
            player_games.player_id.nunique(),
            player_games.game_id.nunique(),
            len(player_games),
        )
        assert row.n_rows == len(group)
        assert (row.n_players, row.n_games, row.n_player_games) == pytest.approx(
            exact_counts, 0.05, 2
        )
        for quartile in (1, 2, 3):
            estimate = row[f"distance_q{quartile}"]
            assert_is_near_quantile(
                estimate, group.shot_distance.dropna(), quartile / 4, slack=0.01
            )


@pytest.mark.parametrize("n", [0, 1])
def test_approx_shot_overview_handles_missing_distances(spark, n):
    shots_df = make_typed_df(
        spark, SHOTS, [{"player_id": 1, "game_id": "", "season": "all"}] * n
    )
    rows = {tuple(row) for row in shooting.approx_shot_overview(shots_df).collect()}
    assert rows == {
        ("all", is_total, n, n, n, n, None, None, None) for is_total in (True, not n)
    }


def reference_kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 3, replace=False)
    ]
    for _ in range(50):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = sq_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return sq_distances.min(axis=1).sum()


def test_archetypes_are_near_optimal_ordered_and_deterministic(spark, data_dir):
    archetypes_df = exploration.shot_archetypes(spark, data_dir)
    assert_same_rows(exploration.shot_archetypes(spark, data_dir), archetypes_df)
    players = archetypes_df.toPandas().sort_values("player_id")
    points = players[list(ZONE_SHARE_COLUMNS)].to_numpy()
    clusters = players.groupby("cluster_id")
    centroids = clusters[list(ZONE_SHARE_COLUMNS)].mean().to_numpy()
    assert players[list(CENTROID_COLUMNS)].to_numpy() == pytest.approx(
        centroids[players.cluster_id]
    )
    assert (np.diff(centroids[:, 0]) < 0).all()
    assert (
        players.cluster_size.tolist() == clusters.player_id.transform("size").tolist()
    )
    assert players.is_example.tolist() == (clusters.cumcount() < 3).tolist()

    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sq_distances.argmin(axis=1).tolist() == players.cluster_id.tolist()
    assert sq_distances.min(axis=1).sum() <= 1.02 * min(
        reference_kmeans_cost(points, seed) for seed in range(100)
    )

    profiles = (
        shooting.archetype_profiles(archetypes_df).toPandas().set_index("cluster_id")
    )
    named_examples = (
        players[players.is_example].dropna(subset="player_name").groupby("cluster_id")
    )
    assert (
        profiles.examples.to_dict()
        == named_examples.player_name.agg("; ".join).to_dict()
    )


@pytest.mark.parametrize(
    ("zones", "clusters"),
    [
        ([], []),
        (["Mid-Range"], [0]),
        (["Mid-Range", "Restricted Area", "Mid-Range"], [1, 0, 1]),
    ],
)
def test_fewer_distinct_profiles_than_k_get_one_cluster_each(spark, zones, clusters):
    shots = (
        {"player_id": player_id, "shot_zone_basic": zone}
        for player_id, zone in enumerate(zones)
    )
    empty_logs_df = make_typed_df(spark, GAME_LOGS, [])
    result_df = shooting.shot_archetypes(
        make_typed_df(spark, SHOTS, shots), empty_logs_df
    )
    assert [
        row.cluster_id for row in result_df.orderBy("player_id").collect()
    ] == clusters
