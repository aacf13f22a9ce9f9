"""k-means with restarts."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from formcast.models.layout import (
    VECTOR_COLUMN,
    assemble_features,
    build_deterministic_layout,
)
from formcast.operators.frames import extend
from formcast.session import run_concurrently
from formcast.settings import SEED

MAX_ITERATIONS = 300


def assign_clusters(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    starts: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost of ``starts`` k-means runs on the unscaled columns.

    With fewer than ``k`` distinct points, each forms its own cluster. The partition count depends
    only on the number of points, so the result is independent of row order and core count.
    """
    points, n_points, _ = build_deterministic_layout(
        assemble_features(df, columns), [key]
    )
    if not n_points:
        return extend(points.drop(VECTOR_COLUMN), {"cluster": "0"})

    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            featuresCol=VECTOR_COLUMN,
            predictionCol="cluster",
            k=k,
            maxIter=MAX_ITERATIONS,
            seed=seed + run_index,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
        ).fit(points)

    models = run_concurrently(df.sparkSession, fit, range(starts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop(VECTOR_COLUMN)
    )
