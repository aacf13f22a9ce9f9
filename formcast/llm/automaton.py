"""An array-backed Aho-Corasick automaton over all sliding windows of integer sequences.

With overlapping windows, a pointer-based trie would need about a dozen nodes per symbol, so nodes
are implicit here. A state is a substring of the sequences, identified by the position of its first
occurrence and its depth. The transition that continues that occurrence is read directly from the
sequences; only branching transitions are stored, at most one per position. The trie also includes
substrings truncated by the end of a sequence, so a state's failure link is simply its substring
without the first symbol. Memory use is about 35 bytes per symbol, regardless of window size.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formcast.llm.arrays import RaggedArray, concat_ranges

# Delimits sequences. In scanned input, it also represents any out-of-vocabulary symbol.
SEPARATOR = -1
MAX_WINDOW = 64

_LANE_SIZE = 64


class Matches(NamedTuple):
    """Each match's end offset in the input, its length, and the state id of its pattern."""

    ends: np.ndarray
    lengths: np.ndarray
    patterns: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """Matcher for every n-gram of length ``window``. Shorter sequences are matched in full.

    Attributes:
        window: The maximum trie depth.
        symbols: The concatenated sequences, each delimited by ``SEPARATOR`` on both sides.
            Position 0 represents the root.
        shared: Per position, the length of the longest prefix that also occurs earlier.
        earlier: Per position, the first occurrence of that prefix.
        branches: The sorted (state, symbol) keys of the branching transitions, where a position
            diverges from all earlier ones.
        branch_places: The target position of each branching transition.
        endings: Per position, a bitmask with bit n - 1 set if the n symbols before it are a pattern.
        patterns: The sorted state ids of all patterns, one entry per occurrence.
        sources: The sequence index of each entry in ``patterns``.
    """

    window: int
    symbols: np.ndarray
    shared: np.ndarray
    earlier: np.ndarray
    branches: np.ndarray
    branch_places: np.ndarray
    endings: np.ndarray
    patterns: np.ndarray
    sources: np.ndarray

    @classmethod
    def build(cls, sequences: RaggedArray, window: int) -> Self:
        """Build the trie level by level. Symbol values must be less than the total symbol count."""
        if not 1 <= window <= MAX_WINDOW:
            raise ValueError(f"a window has 1 to {MAX_WINDOW} words")
        symbols = np.insert(
            sequences.values.astype(np.int32), sequences.offsets, SEPARATOR
        )
        lcp = np.zeros(len(symbols), np.uint8)
        lcp_pos = np.zeros(len(symbols), np.int32)
        output_masks = np.zeros(len(symbols), np.min_scalar_type(2**window - 1))
        separator_counts = np.cumsum(symbols == SEPARATOR, dtype=np.int32)

        positions = np.flatnonzero(symbols != SEPARATOR)
        first_pos = np.zeros_like(positions)
        patterns = []
        sources = []
        for depth in range(1, window + 1):
            transitions = first_pos * len(symbols) + symbols[positions + depth - 1]
            _, first_idx, inverse = np.unique(
                transitions, return_index=True, return_inverse=True
            )
            first_pos = positions[first_idx][inverse]
            seen = first_pos < positions
            lcp[positions[seen]], lcp_pos[positions[seen]] = depth, first_pos[seen]

            has_next = symbols[positions + depth] != SEPARATOR
            is_complete = ((symbols[positions - 1] == SEPARATOR) & ~has_next) | (
                depth == window
            )
            is_pattern = np.isin(first_pos, first_pos[is_complete], kind="table")
            output_masks[positions[is_pattern] + depth] |= 1 << depth - 1
            patterns.append(_encode_states(first_pos[is_complete], depth))
            sources.append(separator_counts[positions[is_complete]] - 1)
            positions = positions[has_next]
            first_pos = first_pos[has_next]

        positions = np.flatnonzero(lcp < window)
        positions = positions[symbols[positions + lcp[positions]] != SEPARATOR]
        keys = _encode_states(lcp_pos[positions], lcp[positions]) * len(symbols)
        keys += symbols[positions + lcp[positions]]
        # Append a maximal sentinel key so searchsorted always returns a valid index.
        branches = _sort_by_key(
            np.append(keys, np.iinfo(np.int64).max), np.append(positions, 0)
        )
        pattern_index = _sort_by_key(np.concatenate(patterns), np.concatenate(sources))
        return cls(
            window, symbols, lcp, lcp_pos, *branches, output_masks, *pattern_index
        )

    def scan(self, stream: np.ndarray) -> Matches:
        """Find all pattern matches in ``stream``.

        A state depends only on the last ``window`` symbols, so the stream is split into lanes that
        overlap by ``window - 1``, and all lanes advance together in each vectorised step.
        """
        overlap = self.window - 1
        padded = np.pad(
            stream,
            (overlap, _LANE_SIZE - len(stream) % _LANE_SIZE),
            constant_values=SEPARATOR,
        )
        lanes = sliding_window_view(padded, overlap + _LANE_SIZE)[::_LANE_SIZE]
        state = np.zeros((2, len(lanes)), np.int32)
        history = np.empty((2, *lanes.shape), np.int32)
        for step, inputs in enumerate(lanes.T):
            self._advance(*state, inputs)
            history[:, :, step] = state
        positions, depths = history[:, :, overlap:].reshape(2, -1)

        candidates = np.flatnonzero(self.endings[positions + depths])
        ends = (positions + depths)[candidates]
        depths = depths[candidates]
        bits = np.arange(self.window, dtype=self.endings.dtype)
        rows, cols = np.nonzero(
            (self.endings[ends, None] >> bits & 1) * (bits < depths[:, None])
        )
        lengths = cols + 1
        patterns = _encode_states(
            self._first_places(ends[rows] - lengths, lengths), lengths
        )
        return Matches(candidates[rows] + 1, lengths, patterns)

    def sources_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the sequences that produced any of ``patterns``."""
        distinct = np.unique(patterns)
        starts, ends = (
            np.searchsorted(self.patterns, distinct, side) for side in ("left", "right")
        )
        return np.unique(self.sources[concat_ranges(starts, ends - starts)])

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, inputs: np.ndarray
    ) -> None:
        """Advance each state in place, following failure links until a transition matches."""
        in_vocab = inputs != SEPARATOR
        positions *= in_vocab
        depths *= in_vocab
        pending = np.flatnonzero(in_vocab)
        while len(pending):
            targets = self._edges(positions[pending], depths[pending], inputs[pending])
            matched = pending[targets > 0]
            unmatched = pending[targets == 0]
            positions[matched] = targets[targets > 0]
            depths[matched] += 1
            pending = unmatched[depths[unmatched] > 0]
            depths[pending] -= 1
            positions[pending] = self._first_places(
                positions[pending] + 1, depths[pending]
            )

    def _edges(
        self, positions: np.ndarray, depths: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Return the next state's position for each input, or 0 if there is no transition."""
        keys = _encode_states(positions, depths) * len(self.symbols) + inputs
        indices = np.searchsorted(self.branches, keys)
        branch_targets = self.branch_places[indices] * (self.branches[indices] == keys)
        is_continuation = (self.symbols[positions + depths] == inputs) & (
            depths < self.window
        )
        return np.where(is_continuation, positions, branch_targets)

    def _first_places(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the first occurrence of each substring of length ``depths`` at ``positions``."""
        positions = positions * (depths > 0)
        while (
            has_earlier := (self.shared[positions] >= depths) & (positions > 0)
        ).any():
            positions[has_earlier] = self.earlier[positions[has_earlier]]
        return positions


def _encode_states(positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    return positions.astype(np.int64) * (MAX_WINDOW + 1) + depths


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.int32)
