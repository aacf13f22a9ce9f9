"""NumPy views of Arrow columns, and the index arithmetic that tasks do on them."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def factorize(values: pa.Array) -> np.ndarray:
    """A number per value, equal for equal values, counting from 0 in order of appearance."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """``codes_of`` for the rows of a matrix."""
    return factorize(RaggedArray.from_matrix(matrix).to_binary())


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths, held end to end in ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """The contents of a string or binary column without nulls, not copied."""
        large = column.type in (pa.large_string(), pa.large_binary())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64 if large else np.int32)
        bounds = bounds[column.offset : column.offset + len(column) + 1].astype(
            np.int64
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """The sum of each row, 0 for an empty one."""
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        filled = self.lengths > 0
        sums = np.zeros(len(self), dtype)
        sums[filled] = np.add.reduceat(self.values, self.starts[filled], dtype=dtype)
        return sums

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths[rows]
        return self.from_lengths(
            self.values[concat_ranges(self.starts[rows], lengths)], lengths
        )

    def windows(self, size: int) -> Self:
        """For each row, the positions in ``values`` from which it has ``size`` more values."""
        counts = np.maximum(self.lengths - size + 1, 0)
        return self.from_lengths(concat_ranges(self.starts, counts), counts)

    def to_binary(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """The bytes of each row as one value."""
        bounds = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            data_type, len(self), [None, bounds.buffers()[1], data]
        )

    def to_list(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def unnest(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row, and the integer fields, of every element of a column of struct lists."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    elements = column.flatten()
    fields = {
        f.name: elements.field(f.name).to_numpy().astype(np.int64)
        for f in elements.type
    }
    return np.repeat(np.arange(len(column)), lengths), fields


def nest(
    owners: np.ndarray, n_rows: int, fields: Mapping[str, np.ndarray]
) -> pa.ListArray:
    """The reverse of ``unnest``, for elements in the order of their rows."""
    bounds = pa.array(np.searchsorted(owners, np.arange(n_rows + 1)), pa.int32())
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds, elements)


class Spans(NamedTuple):
    """Half-open ranges, each counted from the start of the row that owns it."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def merged(self) -> "Spans":
        """The maximal runs that the ranges cover, in order."""
        order = np.lexsort((self.starts, self.owners))
        owners, starts, ends = (part[order] for part in self)
        shift = owners.astype(np.int64) << 32
        reach = np.maximum.accumulate(shift + ends)
        opens = np.ones(len(order), bool)
        opens[1:] = (shift + starts)[1:] > reach[:-1]
        return Spans(owners[opens], starts[opens], (reach - shift)[np.roll(opens, -1)])

    def totals(self, n_rows: int) -> np.ndarray:
        """The length of each row's ranges together."""
        return np.bincount(self.owners, self.ends - self.starts, n_rows).astype(
            np.int64
        )

    def cut_from(self, rows: RaggedArray) -> RaggedArray:
        """``rows`` without the ranges, which must be ``merged``."""
        bounds = (
            np.column_stack([self.starts, self.ends]) + rows.starts[self.owners, None]
        )
        parts = np.diff(bounds.ravel(), prepend=0, append=len(rows.values))
        kept = np.repeat(np.arange(len(parts)) % 2 == 0, parts)
        return RaggedArray.from_lengths(
            rows.values[kept], rows.lengths - self.totals(len(rows))
        )

    def to_lists(self, n_rows: int) -> pa.ListArray:
        return nest(self.owners, n_rows, {"start": self.starts, "end": self.ends})


class DisjointSets:
    """Classes of the numbers below ``size``, each known by its least member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while ((higher := self._parents[roots]) != roots).any():
            self._parents[members] = roots = higher
        return roots

    def unite_where(
        self, linked: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        """Join the members of a row and a column wherever a matrix, or a stack of them, is set.

        Each step follows one link of every row and column to another class, so that even a full
        matrix is never turned into pairs.
        """
        while True:
            above = self.find(columns)
            beside = self.find(rows)
            linked = linked & (beside[..., :, None] != above[..., None, :])
            if not linked.any():
                return
            for own, others, axis in ((beside, above, -1), (above, beside, -2)):
                met = linked.any(axis)
                ends = (
                    own[met],
                    np.take_along_axis(others, linked.argmax(axis), -1)[met],
                )
                np.minimum.at(self._parents, np.maximum(*ends), np.minimum(*ends))
