"""A token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first, with one chunk per level it needs. A
level stores its chunks, a continuation bitmap marking the ids that extend to the next level, and
a rank directory counting the set bits before each bitmap block. The rank of an id's bit is its
index on the next level, so random access takes three small reads per level and does not decode
neighbouring ids.

File layout (all integers are little-endian)::

    "TOKENDAC", number of documents, number of levels    8 bytes each
    bit width and number of chunks, for each level       8 bytes each
    document ids, then token counts per document         8 bytes each
    for each level: chunks, bitmap and directory         the last level has chunks only
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from formcast.llm.arrays import RaggedArray

MAGIC = b"TOKENDAC"
BLOCK_BITS = 256
PAGE_BYTES = 512

_HEADER_BYTES = len(MAGIC) + 16
_BLOCK_BYTES = BLOCK_BITS // 8
_RANK = np.dtype("<u4")
_CONTINUATION_COST_BITS = 1 + 8 * _RANK.itemsize / BLOCK_BITS


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the level widths that minimise the encoded size of ``ids``, by dynamic programming."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    n_longer_than = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bits) for bits in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [max_bits])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                n_longer_than[low]
                * (high - low + (high < max_bits) * _CONTINUATION_COST_BITS)
                + cost,
                [low, *splits],
            )
            for high, (cost, splits) in best.items()
        )
    return [high - low for low, high in pairwise(best[0][1])]


def encode(doc_ids: np.ndarray, token_ids: RaggedArray) -> bytes:
    """Serialise documents and their unsigned 32-bit token ids to the DAC file format."""
    widths = find_optimal_widths(token_ids.values)
    header, sections, remaining = [len(token_ids), len(widths)], [], token_ids.values
    for level, width in enumerate(widths, start=1):
        header += [width, len(remaining)]
        sections.append(_pack_bits(remaining & (1 << width) - 1, width))
        if level < len(widths):
            has_next = remaining >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(remaining) % BLOCK_BITS)), bitorder="little"
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            )
            sections += [
                bitmap,
                (np.cumsum(block_popcounts) - block_popcounts).astype(_RANK),
            ]
            remaining = remaining[np.flatnonzero(has_next)] >> width
    metadata = np.concatenate([header, doc_ids, token_ids.lengths]).astype("<i8")
    return b"".join(
        [MAGIC, metadata.tobytes(), *(section.tobytes() for section in sections)]
    )


@dataclass(frozen=True)
class _Level:
    """A level's bit width, chunk count, and the byte offsets of its sections in the file."""

    width: int
    count: int
    chunks: int

    @property
    def bitmap(self) -> int:
        return self.chunks + -(-self.count // 8) * self.width

    @property
    def directory(self) -> int:
        return self.bitmap + -(-self.count // BLOCK_BITS) * _BLOCK_BYTES

    @property
    def end(self) -> int:
        return self.directory + -(-self.count // BLOCK_BITS) * _RANK.itemsize


class Reader:
    """Reader for an open DAC file, supporting full decoding and random access."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self._n_documents, n_levels = (
            self._bytes(len(MAGIC), _HEADER_BYTES).view("<i8").tolist()
        )
        self._documents = _HEADER_BYTES + 16 * n_levels
        level_sizes = (
            self._bytes(_HEADER_BYTES, self._documents).view("<i8").reshape(-1, 2)
        )
        self._levels: list[_Level] = []
        offset = self._documents + 16 * self._n_documents
        for width, count in level_sizes.tolist():
            self._levels.append(_Level(width, count, offset))
            offset = self._levels[-1].end

    def documents(self) -> tuple[np.ndarray, RaggedArray]:
        """Decode the whole file into the document ids and token ids passed to ``encode``."""
        ids = None
        for level in reversed(self._levels):
            chunks = _unpack_bits(self._bytes(level.chunks, level.bitmap), level.width)[
                : level.count
            ]
            if ids is not None:
                bits = np.unpackbits(
                    self._bytes(level.bitmap, level.directory), bitorder="little"
                )
                chunks[np.flatnonzero(bits.view(bool))] |= ids << level.width
            ids = chunks
        doc_table = self._bytes(self._documents, self._levels[0].chunks).view("<i8")
        return doc_table[: self._n_documents], RaggedArray.from_lengths(
            ids, doc_table[self._n_documents :]
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, reading only the pages needed."""
        indices = np.asarray(positions, np.int64)
        if np.any((indices < 0) | (indices >= self._levels[0].count)):
            raise IndexError("a position lies outside the file")
        ids = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            byte_offsets, bit_offsets = np.divmod(indices * level.width, 8)
            words = self._gather(level.chunks + byte_offsets, 8).view("<i8").ravel()
            ids[pending] |= (words >> bit_offsets & (1 << level.width) - 1) << shift
            shift += level.width
            if level is not self._levels[-1]:
                has_next, ranks = self._bits_and_ranks(level, indices)
                indices = ranks[has_next]
                pending = pending[has_next]
        return ids

    def _bits_and_ranks(
        self, level: _Level, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_indices, bit_offsets = np.divmod(indices, BLOCK_BITS)
        block_ranks = self._gather(
            level.directory + block_indices * _RANK.itemsize, _RANK.itemsize
        )
        blocks = self._gather(level.bitmap + block_indices * _BLOCK_BYTES, _BLOCK_BYTES)
        bits = np.unpackbits(blocks, axis=1, bitorder="little").view(bool)
        local_ranks = (bits & (np.arange(BLOCK_BITS) < bit_offsets[:, None])).sum(
            axis=1
        )
        return (
            bits[np.arange(len(indices)), bit_offsets],
            block_ranks.view(_RANK).ravel() + local_ranks,
        )

    def _gather(self, offsets: np.ndarray, size: int) -> np.ndarray:
        """Read ``size`` bytes at each offset, coalescing reads that start on the same page."""
        page_starts, page_indices = np.unique(
            offsets // PAGE_BYTES * PAGE_BYTES, return_inverse=True
        )
        buffers = np.zeros((len(page_starts), PAGE_BYTES + size), np.uint8)
        for buffer, page_start in zip(buffers, page_starts.tolist(), strict=True):
            content = self._bytes(page_start, page_start + len(buffer))
            buffer[: len(content)] = content
        return buffers[
            page_indices[:, None], offsets[:, None] % PAGE_BYTES + np.arange(size)
        ]

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(end - start, start), np.uint8)


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight chunks into ``width`` bytes, using 64-bit lanes."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    lanes = np.zeros((-(-width // 8), len(groups)), "<u8")
    for i in range(8):
        lane, bit = divmod(i * width, 64)
        column = groups[:, i].astype(np.uint64)
        lanes[lane] |= column << bit
        if bit + width > 64:
            lanes[lane + 1] |= column >> 64 - bit
    return np.ascontiguousarray(lanes.T).view(np.uint8)[:, :width]


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    lanes = np.pad(packed.reshape(-1, width), ((0, 0), (0, -width % 8))).view("<u8").T
    groups = np.empty((lanes.shape[1], 8), np.uint32)
    for i in range(8):
        lane, bit = divmod(i * width, 64)
        column = lanes[lane] >> bit
        if bit + width > 64:
            column |= lanes[lane + 1] << 64 - bit
        groups[:, i] = column & (1 << width) - 1
    return groups.ravel()
