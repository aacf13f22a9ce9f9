"""Single-pass means and co-moments of many columns.

These are sufficient statistics for Pearson correlations and linear models, so dozens of models can
be fitted from one scan. Tasks reduce their Arrow batches with a matrix product, a second stage
merges the partial results, and only a few columns-by-columns matrices are collected to the driver.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from formcast.session import limit_codegen_method_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE_TASKS = 64
_PARTIAL_SCHEMA = "part bigint, packed array<double>"


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, per-column mean, min and max, and the sums of centred cross-products."""

    columns: tuple[str, ...]
    n: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, columns: tuple[str, ...], rows: np.ndarray) -> "Moments":
        mean = rows.mean(axis=0)
        low = rows.min(axis=0)
        high = rows.max(axis=0)
        centred = rows - mean
        return cls(columns, len(rows), mean, low, high, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.products
            + other.products
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    def times(self, weight: float) -> "Moments":
        """Return the moments with every row weighted by ``weight``, which may be fractional."""
        return replace(self, n=self.n * weight, products=self.products * weight)

    def places(self, names: Iterable[str]) -> np.ndarray:
        """Return the indices of the named columns."""
        return np.array([self.columns.index(name) for name in names], dtype=int)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        i, j = self.places((col1, col2))
        if not (self.varies[i] and self.varies[j]):
            return None
        r = self.products[i, j] / np.sqrt(self.products[i, i] * self.products[j, j])
        return max(-1.0, min(1.0, float(r)))

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.n], self.mean, self.low, self.high, self.products.ravel()]
        )

    @classmethod
    def unpack(cls, columns: tuple[str, ...], packed: np.ndarray) -> "Moments":
        matrix = packed[1:].reshape(-1, len(columns))
        return cls(columns, int(packed[0]), matrix[0], matrix[1], matrix[2], matrix[3:])


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of ``columns``, which must be non-null. Return None for empty input."""
    return compute_moments_by_group(df, columns, "0").get(0)


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_expr: str,
    merge_tasks: int = MERGE_TASKS,
) -> dict[int, Moments]:
    """Compute the moments for each value of ``group_expr``, a low-cardinality integer expression.

    Up to ``merge_tasks`` matrices per group are collected to the driver.
    """
    names = tuple(columns)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(_merge_partials(_compute_partial_moments(names, batches)))

    def reduce_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(_merge_partials(_from_batches(names, batches)))

    partials = (
        df.selectExpr(
            f"bigint({group_expr}) AS _part",
            *(f"double({name}) AS {name}" for name in names),
        )
        .mapInArrow(reduce_rows, _PARTIAL_SCHEMA)
        .repartition("part", pmod(F.hash("packed"), merge_tasks))
        .mapInArrow(reduce_partials, _PARTIAL_SCHEMA)
    )
    with limit_codegen_method_size(df.sparkSession):
        return _merge_partials(_from_batches(names, partials.toArrow().to_batches()))


def _compute_partial_moments(
    columns: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        group_ids, *values = (column.to_numpy() for column in batch.columns)
        rows = np.column_stack(values)
        for group_id in np.unique(group_ids):
            yield int(group_id), Moments.of(columns, rows[group_ids == group_id])


def _merge_partials(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    merged: dict[int, Moments] = {}
    for group_id, partial in partials:
        merged[group_id] = merged[group_id] + partial if group_id in merged else partial
    return merged


def _to_batches(moments_by_group: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
    for group_id, partial in moments_by_group.items():
        yield pa.record_batch({"part": [group_id], "packed": [partial.pack()]})


def _from_batches(
    columns: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group_id, packed in zip(
            batch["part"].to_pylist(), batch["packed"], strict=True
        ):
            yield group_id, Moments.unpack(columns, packed.values.to_numpy())
