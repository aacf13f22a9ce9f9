from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries, vector_codes
from formcast.llm.corpus import read_table
from formcast.llm.vector_codes import quantize_vectors
from tests.llm.embeddings import (
    sha256_digest,
    make_embeddings_df,
    floors,
    reference_kmeans,
    make_invalid_and_duplicate_rows,
    make_valid_rows,
)


def reference_codes(rows):
    rows = sorted(rows)
    subspace_fits = [
        reference_kmeans(subvectors, 64, 2)
        for subvectors in np.split(floors(rows), 16, axis=1)
    ]
    codebooks, codes, distances = map(np.array, zip(*subspace_fits, strict=True))
    errors = distances.sum(axis=0).tolist()
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors, strict=True):
        error_by_label[label] += error
    codebook_digest = sha256_digest(codebooks.ravel())
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], codebook_digest)
        for (vec_id, _, label), code, error in zip(
            rows, codes.T.tolist(), errors, strict=True
        )
    ]


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 5, 1000, 2**28]))
def test_reassign_finds_nearest_centroid_from_any_initial_assignment(
    seed, n_centroids, spread
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (n, 2)) for n in (40, n_centroids)
    )
    nearest, min_distances = vector_codes.reassign(
        points, rng.integers(0, n_centroids, 40), centroids
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_stable_region_is_skipped_and_each_annulus_adds_one_candidate():
    centroids = np.array([[0], [40], [-10], [100]])
    points = np.array([0, -4, 5, 19, 20, 49])
    annuli = vector_codes.iter_candidates(np.zeros(6, int), points**2, centroids)
    actual = [
        (points[members].tolist(), set(candidates)) for members, candidates in annuli
    ]
    assert actual == [([5, 19, 20, 49], {2}), ([20, 49], {1})]


def test_means_round_down_and_empty_cluster_keeps_its_centroid(spark):
    rows = [(1, [0, 9], 0), (2, [0, 1], 0), (3, [-0.5, 4], 0)]
    quantized = quantize_vectors(
        make_embeddings_df(spark, rows), parts=2, entries=2, rounds=1, scale=1
    )
    assert quantized.codebooks.tolist() == [[[-1], [0]], [[9], [2]]]
    codes = sorted(quantized.codes.collect())
    assert codes == [(1, b"\1\0", 0), (2, b"\1\1", 1), (3, b"\0\1", 4)]
    assert sorted(quantized.decoded().collect()) == [
        (1, [0, 9]),
        (2, [0, 2]),
        (3, [-1, 2]),
    ]


@pytest.mark.parametrize("n_rows", [3, None])
def test_invalid_and_duplicate_rows_are_ignored(spark, tmp_path, n_rows):
    rows = make_valid_rows()[:n_rows]
    make_embeddings_df(spark, make_invalid_and_duplicate_rows() + rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(
        queries.vector_codes(spark, str(tmp_path)).collect()
    ) == reference_codes(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [None] * 64, 0)]])
def test_query_is_empty_without_valid_vectors(spark, tmp_path, rows):
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("options", [{"entries": 257}, {"parts": 0}, {"dimension": 65}])
def test_rejects_invalid_codebook_shapes(spark, options):
    with pytest.raises(ValueError, match="codebook"):
        quantize_vectors(make_embeddings_df(spark, []), **options)


def test_query_matches_reference_on_sample_embeddings(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").collect()
    result_df = queries.vector_codes(spark, data_dir)
    assert sorted(result_df.collect()) == reference_codes(rows)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
