import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.centroids import NearestCentroidAssigner, cluster_vectors
from formcast.llm.corpus import read_table
from tests.llm.embeddings import (
    sha256_digest,
    make_embeddings_df,
    floors,
    reference_kmeans,
    make_invalid_and_duplicate_rows,
    make_valid_rows,
)


def reference_clusters(rows):
    rows = sorted(
        rows, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()
    )
    centroids, nearest, distances = reference_kmeans(floors(rows), 40, 5)
    inertias = [
        distances[nearest == cluster].sum() for cluster in range(len(centroids))
    ]
    return sorted(
        (
            row[0],
            cluster,
            distance,
            inertias[cluster],
            sum(inertias),
            sha256_digest(centroids[cluster]),
        )
        for row, cluster, distance in zip(rows, nearest, distances, strict=True)
    )


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 5, 1000, 2**28]))
def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_index(seed, k, bound):
    rng = np.random.default_rng(seed)
    vectors, centroids = (rng.integers(-bound, bound, (n, 3)) for n in (600, k))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        NearestCentroidAssigner(centroids).winners(vectors) == distances.argmin(axis=1)
    ).all()


def test_assignment_is_exact_beyond_double_precision():
    large_value = 2**28
    assigner = NearestCentroidAssigner(np.array([[large_value, 1], [-large_value, 0]]))
    assert assigner.winners(np.array([[0, 0], [0, 1]])).tolist() == [1, 0]


def test_empty_cluster_keeps_its_centroid(spark):
    rows = [(vec_id, [-0.001, 0.5], None) for vec_id in range(3)]
    clustering = cluster_vectors(
        make_embeddings_df(spark, rows), k=2, rounds=1, dimension=2
    )
    assert clustering.clusters.collect() == [(0, [-1, 128], 3, 0), (1, [-1, 128], 0, 0)]


@pytest.mark.parametrize("n_rows", [3, None])
def test_ignores_invalid_and_duplicate_rows(spark, tmp_path, n_rows):
    rows = make_valid_rows()[:n_rows]
    make_embeddings_df(spark, make_invalid_and_duplicate_rows() + rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(
        queries.centroid_clusters(spark, str(tmp_path)).collect()
    ) == reference_clusters(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [None] * 64, 0)]])
def test_returns_no_clusters_without_valid_vectors(spark, tmp_path, rows):
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.centroid_clusters(spark, str(tmp_path)).isEmpty()


def test_raises_when_bisectors_exceed_task_size_limit(spark):
    with pytest.raises(ValueError, match="bisectors"):
        cluster_vectors(make_embeddings_df(spark, []), k=513)


def test_query_matches_reference_on_sample_embeddings(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").collect()
    result_df = queries.centroid_clusters(spark, data_dir)
    assert sorted(result_df.collect()) == reference_clusters(rows)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
