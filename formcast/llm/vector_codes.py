"""Product quantization to one byte per subvector, trained with ball k-means (Xia et al., 2020).

Each cluster is a ball around its centroid (a codebook entry). A subvector can move to another
centroid only if the midpoint between the two centroids lies within the ball's radius, which makes
that centroid a neighbour. The midpoint distances divide the ball into a stable region, whose
subvectors need no comparisons, and rings: a subvector in the m-th ring can move only to the m
nearest neighbours. The result is identical to a brute-force search over all centroids.

Vectors are never shuffled. Each iteration stores them with their codes, which are the next
iteration's starting assignments, and tasks emit only partial sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, mode, size

from formcast.llm.arrays import RaggedArray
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

_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class QuantizationResult:
    """The result of ``quantize_vectors``.

    Attributes:
        codes: One row per vector, with ``vec_id``, the passthrough columns, its ``code`` (one byte
            per subvector) and its squared reconstruction ``error``.
        codebooks: Fixed-point centroids, indexed by subvector, entry and component.
        scale: The fixed-point scale factor applied to the components.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self) -> DataFrame:
        """Return each ``vec_id`` with the ``embedding`` reconstructed from its code."""
        decode = partial(_decode_batch, codebooks=self.codebooks / self.scale)
        schema = "vec_id bigint, embedding array<double>"
        return map_vector_batches(self.codes.select("vec_id", "code"), decode, schema)


def quantize_vectors(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    dimension: int | None = None,
    scale: int = SCALE,
    carried: Sequence[str] = (),
) -> QuantizationResult:
    """Split each ``embedding`` into ``parts`` equal subvectors and encode each as its nearest centroid.

    Each component x is converted to floor(``scale`` * x). The codebooks are initialized from the
    vectors with the smallest ``vec_id``. Each of the ``rounds`` iterations updates every centroid
    to the floored mean of its subvectors, leaving centroids of empty clusters unchanged. Ties go
    to the lower centroid index.

    ``dimension`` defaults to the most common length divisible by ``parts``, preferring the shorter
    on a tie. Rows with a null id are dropped, as are vectors that are null, have another length,
    have a norm too large for exact arithmetic (see ``to_fixed_point_vectors``) or contain a null or
    non-finite component. Rows are deduplicated by id, and extra columns are ignored unless listed
    in ``carried``. With fewer vectors than ``entries`` the codebooks are smaller, and empty input
    gives empty codebooks and no rows.
    """
    if not 1 <= entries <= 256 or parts < 1 or (dimension or 0) % parts:
        raise ValueError(
            "a codebook has 1 to 256 entries, and the parts must be of one length"
        )
    dimension = dimension or _infer_dimension(embeddings, parts)
    with ScratchDirectory(embeddings.sparkSession, "vector-codes") as scratch:
        vectors = to_fixed_point_vectors(
            embeddings, dimension, scale, scratch, *carried
        )
        schema = f"{vectors.schema.toDDL()}, code binary, error bigint"
        seeds = take_vectors(vectors, col("vec_id"), entries, dimension)
        codebooks = seeds.reshape(len(seeds), parts, dimension // parts).swapaxes(0, 1)
        for _ in range(rounds):
            encoded_df = map_vector_batches(
                vectors, partial(_encode_batch, codebooks=codebooks), schema
            )
            vectors = scratch.replace_all(encoded_df, "coded")
            centroids = codebooks.reshape(-1, dimension // parts)
            assignment_fn = partial(_get_subvector_assignments, shape=codebooks.shape)
            updated_centroids = update_centroids(
                vectors.select("vector", "code"), assignment_fn, centroids
            )
            codebooks = updated_centroids.reshape(codebooks.shape)
        encoded_df = map_vector_batches(
            vectors, partial(_encode_batch, codebooks=codebooks), schema
        )
        return QuantizationResult(
            materialize(encoded_df.drop("vector"), "vector-codes"), codebooks, scale
        )


def reassign(
    points: np.ndarray, balls: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, given prior assignments ``balls``."""
    distances = squared_norms(points - entries[balls])
    nearest = balls.copy()
    min_distances = distances.copy()
    for indices, candidates in iter_candidates(balls, distances, entries):
        new_dist = squared_norms(points[indices] - entries[candidates])
        best_dist = min_distances[indices]
        is_better = (new_dist < best_dist) | (
            (new_dist == best_dist) & (candidates < nearest[indices])
        )
        nearest[indices[is_better]], min_distances[indices[is_better]] = (
            candidates[is_better],
            new_dist[is_better],
        )
    return nearest, min_distances


def iter_candidates(
    balls: np.ndarray, distances: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each ring, yield the indices of points in or beyond it and their next candidate centroids.

    All distances are squared, so the distance to a midpoint is a quarter of that between the two
    centroids. A point exactly on a ring's inner boundary is included, because a tie may reassign it.
    """
    radii = np.zeros(len(entries), np.int64)
    np.maximum.at(radii, balls, distances)
    midpoint_distances = (squared_norms(entries[:, None] - entries) + 3) // 4
    is_neighbour = (midpoint_distances <= radii[:, None]) & ~np.eye(
        len(entries), dtype=bool
    )
    midpoint_distances[~is_neighbour] = _MAX_DISTANCE
    neighbours = np.argsort(midpoint_distances).T
    inner_radii = np.sort(midpoint_distances).T

    indices = np.arange(len(balls))
    for ring in range(is_neighbour.sum(axis=1).max()):
        indices = indices[distances[indices] >= inner_radii[ring][balls[indices]]]
        yield indices, neighbours[ring][balls[indices]]


def _initial_balls(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the initial assignments and squared distances by brute-force search."""
    nearest = (squared_norms(entries) - 2 * points @ entries.T).argmin(axis=1)
    return nearest, squared_norms(points - entries[nearest])


def _infer_dimension(embeddings: DataFrame, parts: int) -> int:
    lengths = embeddings.select(size("embedding").alias("n")).filter(
        f"n > 0 AND n % {parts} = 0"
    )
    return lengths.agg(mode("n", deterministic=True)).first()[0] or parts


def _unpack_codes(batch: pa.RecordBatch) -> np.ndarray:
    return (
        RaggedArray.from_binary(batch["code"])
        .values.reshape(len(batch), -1)
        .astype(np.int64)
    )


def _encode_batch(batch: pa.RecordBatch, codebooks: np.ndarray) -> pa.RecordBatch:
    """Add or update the batch's ``code`` and ``error`` columns.

    Ball radii are computed per batch, which is still exact and leaves fewer neighbours to check.
    """
    subvectors = (
        batch_to_matrix(batch)
        .reshape(len(batch), len(codebooks), -1)
        .swapaxes(0, 1)
        .copy()
    )
    if "code" in batch.schema.names:
        assignments = map(
            reassign, subvectors, _unpack_codes(batch).T.copy(), codebooks
        )
    else:
        assignments = map(_initial_balls, subvectors, codebooks)
    nearest, distances = zip(*assignments, strict=True)
    columns = {name: batch[name] for name in batch.schema.names}
    code = RaggedArray.from_matrix(
        np.column_stack(nearest).astype(np.uint8)
    ).to_binary()
    return pa.record_batch(columns | {"code": code, "error": sum(distances)})


def _get_subvector_assignments(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all subvectors and the index of each one's centroid in the flattened codebooks."""
    parts, entries, subvector_dim = shape
    return (
        batch_to_matrix(batch).reshape(-1, subvector_dim),
        (_unpack_codes(batch) + entries * np.arange(parts)).ravel(),
    )


def _decode_batch(batch: pa.RecordBatch, codebooks: np.ndarray) -> pa.RecordBatch:
    vectors = codebooks[np.arange(len(codebooks)), _unpack_codes(batch)].reshape(
        len(batch), -1
    )
    embeddings = RaggedArray.from_matrix(vectors).to_list()
    return pa.record_batch({"vec_id": batch["vec_id"], "embedding": embeddings})
