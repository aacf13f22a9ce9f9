"""Vectorised hashing of many spans of a sequence.

``span_hashes`` and ``window_hashes`` are polynomial hashes, so one prefix sum covers spans of any
length. Adversarial text can force them to collide, so use them only for candidate generation. When
a hash replaces the text in a comparison, use ``value_hashes``, ``ngram_hashes`` or ``span_digests``.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

# The odd integer nearest to 2**64 divided by the golden ratio, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIN_POWERS = 1 << 21


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit keys to slots in a hash table of size 2 ** ``bits``."""
    slots = keys.view(np.uint64) * np.uint64(_BASE)
    slots >>= 64 - bits
    return slots.view(np.int64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of ``values[start:end]`` for each span."""
    sums, inverses = _prefix_sums(values)
    return mix_hashes(
        (sums[ends] - sums[starts]) * inverses[starts]
        + (ends - starts).astype(np.uint64)
    )


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a rolling hash of each window of ``size`` values. Only the high bits are well mixed."""
    sums, inverses = _prefix_sums(values)
    hashes = sums[size:] - sums[:-size]
    hashes *= inverses[: len(hashes)]
    return hashes


def value_hashes(values: pa.Array) -> np.ndarray:
    """Return the 64-bit xxHash of each binary value, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each n-gram of ``size`` consecutive hashes.

    The state is mixed after each element, so inputs cannot be arranged to make differences cancel.
    """
    state = np.full(max(len(hashes) - size + 1, 0), _BASE, np.uint64)
    for offset in range(size):
        state += hashes[offset : offset + len(state)]
        state ^= state >> 32
        state *= np.uint64(_BASE)
    return mix_hashes(state)


def span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each byte span."""
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans], pa.binary()
    )


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = _powers(max(_MIN_POWERS, len(values) + 1))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[1 : len(sums)], out=sums[1:])
    return np.cumsum(sums, out=sums), inverses


@lru_cache(maxsize=1)
def _powers(count: int) -> np.ndarray:
    factors = np.repeat(np.array([[_BASE], [_BASE_INVERSE]], np.uint64), count, axis=1)
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)
