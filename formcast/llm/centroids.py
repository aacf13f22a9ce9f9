"""k-means in exact integer arithmetic, using bisecting hyperplanes to find the nearest centroid.

A vector x is closer to centroid b than to a if 2 (b - a) . x > |b|^2 - |a|^2. The normal and
threshold of this test are precomputed for every pair. Each centroid is compared with the current
best, so k - 1 sign tests find the nearest, and only that centroid's distance is computed.

Vectors are never shuffled: each iteration scans them in place and collects per-task partial sums.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2

from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.vectors import (
    SCALE,
    take_vectors,
    to_fixed_point_vectors,
    map_vector_batches,
    batch_to_matrix,
    update_centroids,
    squared_norms,
)
from formcast.operators.frames import from_records

# Each task holds one normal per centroid pair. This limit allows 512 centroids of dimension 64.
MAX_NORMAL_BYTES = 128 << 20

_CLUSTER_SCHEMA = (
    "cluster int, centroid array<bigint>, size bigint, inertia decimal(38)"
)
# Chunk size at which the vectors and the normals they are tested against fit in a core's cache.
_CACHED_VECTORS = 512


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    Attributes:
        assignments: One row per vector, with ``vec_id``, ``cluster`` and squared ``distance``.
        clusters: One row per ``cluster``, including empty ones, with its integer ``centroid``,
            ``size`` and ``inertia`` (the sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class NearestCentroidAssigner:
    """Assigns vectors to their nearest centroid.

    Only ``centroids`` is serialised to tasks, which compute the bisectors lazily.
    """

    centroids: np.ndarray

    @cached_property
    def bisectors(self) -> tuple[np.ndarray, np.ndarray]:
        """The hyperplane normals and thresholds, indexed by [candidate, current best] centroid."""
        sq_norms = squared_norms(self.centroids)
        return (
            2 * (self.centroids[:, None] - self.centroids),
            sq_norms[:, None] - sq_norms,
        )

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid. Ties go to the lowest index."""
        normals, thresholds = self.bisectors
        labels = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), _CACHED_VECTORS):
            chunk, best = (
                array[start : start + _CACHED_VECTORS] for array in (vectors, labels)
            )
            for candidate in range(1, len(self.centroids)):
                dot_products = np.einsum(
                    "ij,ij->i", chunk, normals[candidate].take(best, axis=0)
                )
                best[dot_products > thresholds[candidate][best]] = candidate
        return labels


def cluster_vectors(
    embeddings_df: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dimension: int = 64,
    seed: int = 2,
    scale: int = SCALE,
) -> ClusteringResult:
    """Group the ``embedding`` vectors into ``k`` clusters by squared Euclidean distance.

    Each component x is quantised to floor(``scale`` * x). Centroids are initialised to the vectors
    with the smallest SHA-256 of ``seed:vec_id``, in hash order. Each of the ``rounds`` iterations
    updates every centroid to the floor of its cluster's mean; empty clusters keep their centroid.
    Ties go to the lowest cluster id.

    Rows with a null id are dropped, as are vectors that are null, do not match ``dimension``, are
    too large for exact arithmetic (see ``to_fixed_point_vectors``) or have a null or non-finite
    component. Rows are deduplicated by id, and other columns are ignored. With fewer than ``k``
    vectors there are as many clusters as vectors, and empty input produces none.
    """
    if 8 * k * k * dimension > MAX_NORMAL_BYTES:
        raise ValueError(
            f"the bisectors of {k} centroids exceed {MAX_NORMAL_BYTES} bytes"
        )
    with ScratchDirectory(embeddings_df.sparkSession, "centroids") as scratch:
        vectors_df = to_fixed_point_vectors(embeddings_df, dimension, scale, scratch)
        sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        centroids = take_vectors(vectors_df, sort_key, k, dimension)
        for _ in range(rounds):
            find_nearest = partial(
                _find_nearest_centroids, tournament=NearestCentroidAssigner(centroids)
            )
            centroids = update_centroids(
                vectors_df.select("vector"), find_nearest, centroids
            )
        assign = partial(
            _assign_clusters, tournament=NearestCentroidAssigner(centroids)
        )
        assignments_df = map_vector_batches(
            vectors_df, assign, "vec_id bigint, cluster int, distance bigint"
        )
        assignments_df = materialize(assignments_df, "clusters")
    return ClusteringResult(
        assignments_df, _summarize_clusters(assignments_df, centroids)
    )


def _find_nearest_centroids(
    batch: pa.RecordBatch, tournament: NearestCentroidAssigner
) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch_to_matrix(batch)
    return vectors, tournament.winners(vectors)


def _assign_clusters(
    batch: pa.RecordBatch, tournament: NearestCentroidAssigner
) -> pa.RecordBatch:
    vectors, labels = _find_nearest_centroids(batch, tournament)
    distances = squared_norms(vectors - tournament.centroids[labels])
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"],
            "cluster": labels.astype(np.int32),
            "distance": distances,
        }
    )


def _summarize_clusters(assignments_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    clusters = [
        {"cluster": cluster_id, "centroid": centroid, "size": 0, "inertia": 0}
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    stats_df = assignments_df.groupBy("cluster").agg(
        count("*").alias("size"),
        F.sum(col("distance").cast("decimal(38)")).alias("inertia"),
    )
    for row in stats_df.collect():
        clusters[row.cluster] |= row.asDict()
    return from_records(assignments_df.sparkSession, clusters, _CLUSTER_SCHEMA)
