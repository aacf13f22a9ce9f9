"""Assemble features and partition training data for Spark ML's iterative learners.

Learners sample by row position, so the partition count affects the fitted model just as the seed
does. It depends only on the row count, so the same data gives the same model on any cluster.
"""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from formcast.session import (
    checkpoint,
    persisted,
    storage_bytes,
    limit_codegen_method_size,
)

VECTOR_COLUMN = "_vector"

# Overrides ``partitions_for``, for example to retrain a saved model with its original layout.
PARTITIONS_SETTING = "spark.formcast.learnerPartitions"
# Scheduling a task and merging its result costs about as much as a pass over this many rows.
TASK_OVERHEAD_ROWS = 4_000
# A fit caches about 100 MB for this many rows of 81 features.
MAX_TASK_ROWS = 250_000
# Target rows per task when a hyperparameter search runs many fits concurrently.
FOLD_TASK_ROWS = 150_000
# Fewer tasks per fold would skew the load across executors.
MIN_FOLD_TASKS = 3
# A boosted fit caches one bin index per feature, plus each row's label and recent predictions.
CACHED_BYTES_PER_FEATURE = 4
CACHED_BYTES_PER_ROW = 220
# A pass only needs execution memory for its histograms, so the cache can borrow most of the rest.
# This fraction leaves headroom for an executor that is assigned 50% more rows than average.
SAFE_CACHE_FRACTION = 2 / 3


class PartitionLayout(NamedTuple):
    """An evenly partitioned, checkpointed DataFrame with its row and partition counts."""

    rows: DataFrame
    n_rows: int
    partitions: int


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``VECTOR_COLUMN``, a vector of the unscaled ``features`` in the given order."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COLUMN).transform(
        df
    )


def partitions_for(n_rows: int) -> int:
    """Return the partition count for a learner that makes many short passes over ``n_rows``.

    A pass with p tasks costs n / p + p * ``TASK_OVERHEAD_ROWS``, which is minimised at
    p = sqrt(n / ``TASK_OVERHEAD_ROWS``). Above about 16 million rows, the ``MAX_TASK_ROWS`` limit
    dominates and the partition count grows linearly with the row count.
    """
    return max(
        1, math.isqrt(n_rows // TASK_OVERHEAD_ROWS), math.ceil(n_rows / MAX_TASK_ROWS)
    )


def get_fold_partition_count(spark: SparkSession, n_rows: int, whole: int) -> int:
    """Return the partition count for a fold of ``n_rows`` from a dataset of ``whole`` partitions.

    The concurrent fits of a search already saturate the cores, so extra tasks do not speed up a
    pass. Each one adds overhead for deserialisation, cache size estimation and histogram shuffles.
    """
    if spark.conf.get(PARTITIONS_SETTING, None):
        return whole
    return min(whole, max(MIN_FOLD_TASKS, round(n_rows / FOLD_TASK_ROWS)))


def max_concurrent_fits(spark: SparkSession, n_rows: int, n_features: int) -> int:
    """Return how many boosted fits can cache their rows in memory at once (at least one).

    Each fit caches its own copy. A copy that spills to disk is reread for each level of each tree.
    """
    bytes_per_fit = n_rows * (
        CACHED_BYTES_PER_ROW + CACHED_BYTES_PER_FEATURE * n_features
    )
    return max(1, int(SAFE_CACHE_FRACTION * storage_bytes(spark) / bytes_per_fit))


def build_deterministic_layout(
    df: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> PartitionLayout:
    """Hash-partition ``df`` by its unique ``key`` and sort each partition by that key.

    Row positions are then independent of input order and core count, and are reproducible after
    executor loss. If ``n_rows`` is not given, the input is first cached and counted.
    """
    partitions_override = df.sparkSession.conf.get(PARTITIONS_SETTING, None)
    source_context = persisted(df) if n_rows is None else nullcontext(df)
    with limit_codegen_method_size(df.sparkSession), source_context as source_df:
        n_rows = source_df.count() if n_rows is None else n_rows
        partitions = (
            int(partitions_override) if partitions_override else partitions_for(n_rows)
        )
        return PartitionLayout(
            repartition_deterministically(source_df, key, partitions),
            n_rows,
            partitions,
        )


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition ``rows`` by ``key``, sort within partitions and checkpoint the result."""
    return checkpoint(rows.repartition(partitions, *key).sortWithinPartitions(*key))
