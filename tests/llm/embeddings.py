"""Small synthetic embedding tables with edge cases, and a reference k-means implementation."""

import hashlib
import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

Embedding = tuple[int | None, list[float | None] | None, int | None]

CONFLICTING_COLUMNS = (
    "centre cluster code count distance error inertia n row salt vector".split()
)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Embedding]) -> DataFrame:
    df = make_df(spark, "vec_id bigint, embedding array<float>, label int", rows)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


def make_valid_rows() -> list[Embedding]:
    """Generate Gaussian vectors, a coarse grid with many distance ties, and one outlier.

    One vector is repeated in a third of all rows to introduce skew.
    """
    rng = np.random.default_rng(3)
    gaussian = rng.normal(0, 0.15, (150, 64))
    grid = rng.integers(-1, 2, (150, 64)) / 256
    vectors = np.vstack([gaussian, grid, gaussian[[0] * 150], [[-1e6] + [-1e-9] * 63]])
    ids = [-(2**63), 2**63 - 1, *(rng.permutation(len(vectors) - 2) - 20).tolist()]
    labels = rng.choice([0, 1, 7, None], len(vectors)).tolist()
    return list(zip(ids, vectors.astype(np.float32).tolist(), labels, strict=True))


def make_invalid_and_duplicate_rows() -> list[Embedding]:
    """Return rows that must not affect results.

    These are invalid rows with small IDs and duplicates of rows from ``make_valid_rows``.
    """
    corrupted = [
        [0.0] * 63 + [value] for value in (None, math.nan, math.inf, -math.inf, 3e38)
    ]
    vectors = [None, [], [0.5] * 63, [0.5] * 80, *corrupted]
    invalid_rows = [(-100 - i, vector, 1) for i, vector in enumerate(vectors)]
    return [*invalid_rows, (None, [0.5] * 64, 1), (5, None, 9), *make_valid_rows()[:3]]


def floors(rows: Sequence[Embedding]) -> np.ndarray:
    return np.array([[math.floor(256 * x) for x in vector] for _, vector, _ in rows])


def reference_kmeans(
    points: np.ndarray, k: int, n_iterations: int
) -> tuple[np.ndarray, ...]:
    """Run integer k-means with the first ``k`` points as the initial centroids.

    Return the centroids, each point's cluster assignment and its squared distance to the centroid.
    """
    centroids = points[:k].copy()
    for remaining in range(n_iterations, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if remaining else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return centroids, nearest, distances.min(axis=1)


def sha256_digest(values: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
