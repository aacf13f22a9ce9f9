"""Embeddings as exact integers, and the step that every k-means shares: moving the centres.

Integer sums do not depend on their order, so a clustering comes out the same on any cluster and
after any retry. Only the centres, whose size is checked, pass through the driver.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from formcast.llm.arrays import RaggedArray
from formcast.llm.corpus import deduplicate_by_key
from formcast.llm.scratch import ScratchDirectory
from formcast.llm.tasks import Batches, map_batches

SCALE = 256
# Up to this squared length, distances and dot products of integer vectors fit in 64 bits.
MAX_SQUARED_NORM = 2**58
# The most components of all centres together. Each is one row to the driver in every round.
MAX_CENTROID_COMPONENTS = 1 << 20

# Gives the points of a batch, and the number of the centre that each belongs to.
AssignmentFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def to_fixed_point_vectors(
    embeddings: DataFrame,
    dimension: int,
    scale: int,
    scratch: ScratchDirectory,
    *carried: str,
) -> DataFrame:
    """Store ``vec_id``, the ``carried`` columns and each usable ``embedding`` as ``vector``.

    A component x becomes floor(``scale`` * x), as a little-endian 32-bit integer. A row is usable
    if it has an id and ``dimension`` components, none of them null or non-finite, and if its
    integers are within ``MAX_SQUARED_LENGTH``: at the usual scale, a length of two million. Of
    usable rows that share an id, the greatest counts.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        *carried,
        "CAST(embedding AS array<double>) AS vector",
    ).filter(f"size(vector) = {dimension}")
    schema = f"{rows.drop('vector').schema.toDDL()}, vector binary"
    floored = map_vector_batches(
        rows, partial(_to_fixed_point_batch, dimension=dimension, scale=scale), schema
    )
    return deduplicate_by_key(scratch.store(floored, "vectors"), "vec_id")


def map_vector_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to every batch that has rows."""
    return map_batches(rows, lambda batches: map(work, filter(len, batches)), schema)


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The ``vector`` column of a batch that has rows."""
    components = RaggedArray.from_binary(batch["vector"], np.int32).values
    return components.reshape(len(batch), -1).astype(np.int64)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def take_vectors(
    vectors: DataFrame, order: Column, count: int, dimension: int
) -> np.ndarray:
    """The first ``count`` of ``integer_vectors`` in some order, or all if there are fewer."""
    if not 0 < count * dimension <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"centres must have 1 to {MAX_CENTROID_COMPONENTS} components together"
        )
    rows = vectors.orderBy(order).limit(count).select("vector").collect()
    components = np.frombuffer(b"".join(row.vector for row in rows), np.int32)
    return components.reshape(len(rows), dimension).astype(np.int64)


def update_centroids(
    rows: DataFrame, members: AssignmentFn, centres: np.ndarray
) -> np.ndarray:
    """Each of ``centres`` as the floor of its members' mean. One without members stays.

    A task adds up its own members first, so a centre with most of the rows is no hot key.
    """
    add_up = partial(_sum_by_centroid, members=members, shape=centres.shape)
    totals = (
        map_batches(rows, add_up, "centre bigint, n bigint, sums array<bigint>")
        .select("centre", "n", posexplode("sums").alias("place", "total"))
        .groupBy("centre", "place")
        .agg(F.sum(col("total").cast("decimal(38)")), F.sum("n"))
    )
    moved = centres.copy()
    for centre, place, total, n_members in totals.collect():
        moved[centre, place] = int(total) // n_members
    return moved


def sha256_digest(components: np.ndarray) -> str:
    """The digest of integers in decimal, joined by commas, by which two runs can be compared."""
    return hashlib.sha256(
        ",".join(map(str, components.ravel().tolist())).encode()
    ).hexdigest()


def _to_fixed_point_batch(
    batch: pa.RecordBatch, dimension: int, scale: int
) -> pa.RecordBatch:
    """Null components arrive as NaN, and fail the test of length as the infinities do."""
    components = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        floors = np.floor(components.reshape(-1, dimension) * scale)
        usable = squared_norms(floors) <= MAX_SQUARED_NORM
    vectors = RaggedArray.from_matrix(floors[usable].astype(np.int32)).to_binary()
    return (
        batch.drop_columns("vector")
        .filter(pa.array(usable))
        .append_column("vector", vectors)
    )


def _sum_by_centroid(
    batches: Batches, members: AssignmentFn, shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    n_centres, width = shape
    counts = np.zeros(n_centres, np.int64)
    sums = np.zeros((width, n_centres), np.int64)
    for points, centres in map(members, filter(len, batches)):
        counts += np.bincount(centres, minlength=n_centres)
        for totals, components in zip(sums, points.T, strict=True):
            np.add.at(totals, centres, components)
    used = np.flatnonzero(counts)
    totals = RaggedArray.from_matrix(sums.T[used]).to_list()
    yield pa.record_batch({"centre": used, "n": counts[used], "sums": totals})
