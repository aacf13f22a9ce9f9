"""Delta-encoded blocks of similar shingle sets, with exact pairwise intersection sizes.

A block stores the shingles found in most of its documents once, as its base, and stores only the
removed and added shingles for each document. Each set is then the base plus a sparse vector of -1
and +1, so all intersection sizes between two blocks come from one matrix product of those vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from formcast.llm.arrays import RaggedArray, lengths_to_offsets

_MATMUL_BLOCK_COLUMNS = 2048


@dataclass(frozen=True)
class Block:
    """Delta-encoded shingle sets of documents, sorted by id. All fields are int64 arrays.

    Attributes:
        doc_ids: The id of each document.
        n_copies: For each document, the number of documents with identical text.
        base: The shingles present in more than half of the documents.
        changes: The shingles in which each document differs from the base, concatenated.
        n_changes: The number of entries in ``changes`` for each document.
    """

    doc_ids: np.ndarray
    n_copies: np.ndarray
    base: np.ndarray
    changes: np.ndarray
    n_changes: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, n_copies: np.ndarray, sets: RaggedArray) -> Self:
        shingles, codes, doc_freq = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_majority = 2 * doc_freq > len(sets)
        rows = sets.owners()
        base = shingles[is_majority]
        in_base = is_majority[codes]
        is_missing = np.ones((len(sets), len(base)), bool)
        is_missing[rows[in_base], (np.cumsum(is_majority) - 1)[codes[in_base]]] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        change_rows = np.append(missing_rows, rows[~in_base])
        changes = np.append(base[missing_cols], sets.values[~in_base])[
            np.argsort(change_rows, stable=True)
        ]
        return cls(
            doc_ids,
            n_copies,
            base,
            changes,
            np.bincount(change_rows, minlength=len(sets)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        values = np.frombuffer(data, np.int64)
        n_fields = len(cls.__dataclass_fields__)
        return cls(
            *np.split(values[n_fields:], lengths_to_offsets(values[:n_fields])[1:-1])
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of field lengths followed by the field values."""
        fields = vars(self).values()
        return np.concatenate(
            [list(map(len, fields)), *fields], dtype=np.int64
        ).tobytes()

    def sizes(self) -> np.ndarray:
        return len(self.base) + self._by_document(self._signs(self.changes)).sums()

    def overlaps(self, other: "Block") -> np.ndarray:
        """Return the number of shingles each document shares with each document in ``other``.

        If ``other`` is this same block, the diagonal is not fully computed and should be ignored.
        """
        base_overlap = len(np.intersect1d(self.base, other.base, assume_unique=True))
        shared = (base_overlap + self._gain_on(other.base))[:, None] + other._gain_on(
            self.base
        )
        if other is self:
            shingles, doc_freq = np.unique(self.changes, return_counts=True)
            columns = shingles[doc_freq > 1]
        else:
            columns = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(columns), _MATMUL_BLOCK_COLUMNS):
            chunk = columns[start : start + _MATMUL_BLOCK_COLUMNS]
            shared += (self._vectors(chunk) @ other._vectors(chunk).T).astype(np.int64)
        return shared

    def _by_document(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray.from_lengths(values, self.n_changes)

    def _signs(self, changes: np.ndarray) -> np.ndarray:
        return np.where(_isin_sorted(changes, self.base), -1, 1)

    def _gain_on(self, base: np.ndarray) -> np.ndarray:
        """Return each document's overlap with ``base`` minus the overlap of this block's base."""
        return self._by_document(
            self._signs(self.changes) * _isin_sorted(self.changes, base)
        ).sums()

    def _vectors(self, columns: np.ndarray) -> np.ndarray:
        mask = _isin_sorted(self.changes, columns)
        changes = self.changes[mask]
        rows = self._by_document(self.changes).owners()[mask]
        vectors = np.zeros((len(self.doc_ids), len(columns)), np.float32)
        vectors[rows, np.searchsorted(columns, changes)] = self._signs(changes)
        return vectors


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
