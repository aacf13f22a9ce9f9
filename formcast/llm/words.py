"""Vectorized word splitting on the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formcast.llm.arrays import RaggedArray
from formcast.llm.hashing import value_hashes

WHITESPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``members``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(members)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words in ``texts``, where each text has a newline appended.

    ``offsets`` holds the index of each text's first word, followed by the total word count.
    """

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def by_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values into one row per text."""
        return RaggedArray(values, self.offsets)

    def hashes(self) -> RaggedArray:
        return self.by_text(value_hashes(self.spellings()))

    def spellings(self) -> pa.Array:
        return self._bytes_up_to(self.ends)

    def spaced(self) -> RaggedArray:
        """Return one row per word, holding its bytes and a trailing space."""
        words = RaggedArray.from_binary(self._bytes_up_to(self.ends + 1))
        values = words.values.copy()
        values[words.ends - 1] = ord(" ")
        return RaggedArray(values, words.offsets)

    def _bytes_up_to(self, ends: np.ndarray) -> pa.Array:
        bounds = np.append(np.column_stack([self.starts, ends]), len(self.texts.values))
        words_and_gaps = RaggedArray(self.texts.values, bounds).to_binary()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_words(column: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Split each text into words on ``separators``, which must include the newline byte."""
    raw_texts = RaggedArray.from_binary(column)
    texts = RaggedArray.from_lengths(
        np.insert(raw_texts.values, raw_texts.ends, ord("\n")), raw_texts.lengths + 1
    )
    boundaries = np.flatnonzero(
        np.diff(is_any_of(texts.values, separators), prepend=True)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(texts, starts, ends, np.searchsorted(starts, texts.offsets))
