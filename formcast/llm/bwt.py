"""Column-wise construction of a multi-string Burrows-Wheeler transform (BWT) and LCP array.

Each pass inserts a row for the next longer suffix of every string (Bauer, Cox and Rosone, 2013;
LCP extension by Cox et al., 2016). A row stores the symbol preceding its suffix and the length of
the longest common prefix (LCP) with the previous row. Each pass reads the previous pass's file and
writes a new one, sequentially and block by block, without ever comparing suffixes. Strings are
left-aligned, so short strings are inserted in later passes and rewritten less often.
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formcast.llm.arrays import RaggedArray
from formcast.llm.tasks import resolve_filesystem

# Sentinel preceding each string's first symbol. This byte never occurs in valid UTF-8.
NO_SYMBOL = 0xFF
MAX_LCP = 255
BLOCK_ROWS = 1 << 17


class _LcpUpdates(NamedTuple):
    """The LCP values a pass sets, sorted by row, with the string id of new rows (else -1)."""

    rows: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


def compute_longest_repeats(strings: RaggedArray, folder: str) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Matches do not cross string boundaries, and lengths are capped at ``MAX_LCP``.
    """
    symbols, lcp = transform(strings, folder)
    max_neighbour_lcp = np.maximum(lcp, np.roll(lcp, -1))
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols)) + len(
        strings
    )

    repeat_lengths = np.zeros(len(strings.values), np.uint8)
    rows = np.arange(len(strings))
    positions = strings.ends
    starts = strings.starts
    while (active := positions > starts).any():
        rows = lf_mapping[rows[active]]
        positions = positions[active] - 1
        starts = starts[active]
        repeat_lengths[positions] = max_neighbour_lcp[rows]
    return repeat_lengths


def transform(
    strings: RaggedArray, folder: str, block_rows: int = BLOCK_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and LCP array of ``strings``.

    Equal suffixes are ordered by string index. Uses two temporary files in ``folder``.
    """
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    source, sink = (f"{path}/{uuid.uuid4().hex}" for _ in range(2))
    file_system.open_output_stream(source).close()

    lengths, empty = strings.lengths, np.arange(0)
    updates = _LcpUpdates(empty, empty, empty)
    padded = np.insert(strings.values, strings.starts, NO_SYMBOL)
    padded_starts = strings.starts + np.arange(len(strings))
    counts = np.zeros(256, np.int64)
    for column in range(lengths.max(initial=0), -1, -1):
        # The empty suffixes of the strings active in this column occupy the first rows.
        active = np.flatnonzero(lengths >= column)
        new_rows = np.flatnonzero(lengths[active] == column)
        updates = _LcpUpdates(
            *map(np.append, (new_rows, 0 * new_rows, active[new_rows]), updates)
        )
        symbols = padded[padded_starts[updates.strings[updates.strings >= 0]] + column]
        counts += np.bincount(symbols, minlength=256)
        merge = _MergePass(
            updates, symbols, (lengths >= column - 1).sum() + np.cumsum(counts) - counts
        )
        with file_system.open_input_stream(source) as reader:
            with file_system.open_output_stream(sink) as writer:
                updates = merge.run(reader, writer, counts.sum(), block_rows)
        source, sink = sink, source

    with file_system.open_input_stream(source) as result_file:
        symbols, lcp = (
            np.frombuffer(result_file.read(), np.uint8).reshape(-1, 2).T.copy()
        )
    file_system.delete_file(source)
    file_system.delete_file(sink)
    return symbols, lcp


class _MergePass:
    """Merges one column into the partial BWT and computes the updates for the next column.

    By LF mapping, a suffix preceded by symbol c extends to the next free row among those starting
    with c. Its LCP there is one more than the minimum LCP since the previous row with symbol c.
    """

    def __init__(
        self, updates: _LcpUpdates, symbols: np.ndarray, first_rows: np.ndarray
    ) -> None:
        self._changes = updates
        self._new_rows = updates.rows[updates.strings >= 0]
        self._new_strings = updates.strings[updates.strings >= 0]
        self._new_symbols = symbols
        self._next_row = first_rows
        self._least_since = np.full(256, -1, np.int16)

    def run(
        self, reader: pa.NativeFile, writer: pa.NativeFile, n_rows: int, block_rows: int
    ) -> _LcpUpdates:
        block_updates = []
        for low in range(0, n_rows, block_rows):
            block, strings = self._merged_block(
                reader, low, min(low + block_rows, n_rows)
            )
            writer.write(block)
            block_updates.append(self._extend(*block.T.copy(), strings))
        if not block_updates:
            return self._changes
        symbols, *fields = map(np.concatenate, zip(*block_updates, strict=True))
        row_order = np.argsort(symbols, kind="stable")
        return _LcpUpdates(*(field[row_order] for field in fields))

    def _merged_block(
        self, reader: pa.NativeFile, low: int, high: int
    ) -> tuple[np.ndarray, ...]:
        """Return rows ``low`` to ``high`` as (symbol, LCP) byte pairs, and their string ids.

        The string id is -1 for rows that were not inserted in this pass.
        """
        inserted = slice(*np.searchsorted(self._new_rows, [low, high]))
        positions = self._new_rows[inserted] - low
        strings = np.full(high - low, -1, np.int32)
        strings[positions] = self._new_strings[inserted]
        block = np.empty((high - low, 2), np.uint8)
        existing_rows = np.frombuffer(
            reader.read(2 * (len(block) - len(positions))), np.uint16
        )
        block.view(np.uint16).ravel()[strings < 0] = existing_rows
        block[:, 0][positions] = self._new_symbols[inserted]
        updated = slice(*np.searchsorted(self._changes.rows, [low, high]))
        block[:, 1][self._changes.rows[updated] - low] = self._changes.prefixes[updated]
        return block, strings

    def _extend(
        self, symbols: np.ndarray, lcp: np.ndarray, strings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the symbol and LCP update for each new row and its successor in the next pass.

        A symbol's first row may follow a new row from an earlier block, so it is always included.
        """
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        alphabet = np.flatnonzero(np.diff(bounds))
        is_new = (strings >= 0)[order[: bounds[NO_SYMBOL]]]
        needs_update = is_new | np.roll(is_new, 1)
        needs_update[bounds[alphabet]] = True

        sorted_idx = np.flatnonzero(needs_update)
        rows = order[sorted_idx]
        prev_rows = order[sorted_idx - 1]
        first_idx = np.searchsorted(sorted_idx, bounds[alphabet])
        prev_rows[first_idx] = -1
        lcp = np.append(lcp, np.full(2, MAX_LCP, np.uint8))
        min_lcp = _range_minima(lcp, prev_rows + 1, rows + 1).astype(np.int16)
        min_lcp[first_idx] = np.minimum(min_lcp[first_idx], self._least_since[alphabet])
        row_symbols = symbols[rows]
        target_rows = (self._next_row - bounds)[row_symbols] + sorted_idx

        last_rows = order[bounds[alphabet + 1] - 1]
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[alphabet] = _range_minima(
            lcp, last_rows + 1, len(symbols) + 1
        )
        self._next_row[:NO_SYMBOL] += np.diff(bounds)
        return row_symbols, target_rows, np.minimum(min_lcp + 1, MAX_LCP), strings[rows]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts, ends
    return np.minimum.reduceat(values, bounds)[::2]
