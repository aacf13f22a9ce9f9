"""Link all 64-bit fingerprints within a Hamming radius, using exact tiled comparison.

Fingerprints are sorted by popcount and split into tiles. Two tiles are compared pairwise with XOR
and popcount. Tile pairs whose popcounts differ by more than the radius are pruned, because flipping
r bits changes a popcount by at most r.

Popcount pruning alone leaves about half of all pairs, so tiles are built within buckets. By the
pigeonhole principle, two fingerprints within radius r match on at least one of any r + 1 disjoint
bit fields. Each fingerprint is therefore assigned to one bucket per field, and buckets too large
for one task are split recursively on the remaining bits. There are no false negatives, and every
match is verified by a tile comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from formcast.llm.arrays import (
    DisjointSets,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)
from formcast.llm.groups import find_skewed_keys
from formcast.llm.scratch import ScratchDirectory
from formcast.llm.tasks import Batches, map_batches, rebatch_by_key
from formcast.operators.frames import union_batches

FINGERPRINT_BITS = 64
BUCKET_FINGERPRINTS = 1 << 13
TILE_SIZE = 16
# With fields narrower than four bits, splitting a bucket would increase the number of comparisons.
MAX_RADIUS = 15

_BATCH_FINGERPRINTS = 1 << 15
_TILE_PAIRS_PER_BATCH = 256


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchDirectory,
    bucket_size: int = BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return ``high``-to-``low`` edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` has one ``id`` per distinct ``fingerprint``. A task emits at most one edge per
    input row, regardless of how many matching pairs it finds.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    bucketed_df = assign_buckets(fingerprints, radius, scratch, bucket_size)
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_df,
        partial(_link_within_buckets, radius=radius),
        "high bigint, low bigint",
    )


def assign_buckets(
    fingerprints: DataFrame, radius: int, scratch: ScratchDirectory, bucket_size: int
) -> DataFrame:
    """Replicate rows so that any two within ``radius`` share a ``bucket``.

    Buckets with more than ``bucket_size`` rows are split for as long as enough bits remain.
    """
    width = FINGERPRINT_BITS // (radius + 1)
    initial_df = fingerprints.selectExpr(
        "id", "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    df = _divided(initial_df, radius, width)
    remaining_bits = FINGERPRINT_BITS - width
    final_dfs = []
    while width := remaining_bits // (radius + 1):
        oversized_df = find_skewed_keys(df, "bucket", bucket_size, scratch)
        if oversized_df is None:
            break
        final_dfs.append(df.join(oversized_df, "bucket", "left_anti"))
        df = _divided(df.join(oversized_df, "bucket", "left_semi"), radius, width)
        remaining_bits -= width
    return union_batches([*final_dfs, df]).drop("rest")


def build_tiles(buckets: np.ndarray, popcounts: np.ndarray) -> np.ndarray:
    """Return the row indices of each tile, sorted by bucket and popcount.

    Each bucket's last tile is padded by repeating its last row.
    """
    sizes = np.bincount(buckets)
    offsets = lengths_to_offsets(sizes)
    n_tiles = np.where(sizes > 1, -(-sizes // TILE_SIZE), 0)
    tile_starts = np.repeat(offsets[:-1], n_tiles) + TILE_SIZE * concat_ranges(
        np.zeros_like(sizes), n_tiles
    )
    last_indices = np.repeat(offsets[1:] - 1, n_tiles)
    indices = np.minimum(
        tile_starts[:, None] + np.arange(TILE_SIZE), last_indices[:, None]
    )
    return np.lexsort((popcounts, buckets))[indices]


def find_candidate_tile_pairs(
    tiles: np.ndarray, buckets: np.ndarray, popcounts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each tile with itself and later tiles in its bucket with popcounts within ``radius``."""
    sort_keys = buckets.astype(np.int64) * 2 * FINGERPRINT_BITS + popcounts
    min_keys = sort_keys[tiles[:, 0]]
    max_keys = sort_keys[tiles[:, -1]]
    tile_ids = np.arange(len(tiles))
    n_candidates = np.searchsorted(min_keys, max_keys + radius, "right") - tile_ids
    return np.repeat(tile_ids, n_candidates), concat_ranges(tile_ids, n_candidates)


def _divided(df: DataFrame, radius: int, width: int) -> DataFrame:
    """Emit one row per bit field, hashing the field into ``bucket`` and removing it from ``rest``."""
    rest, replicas = col("rest"), []
    for field in range(radius + 1):
        shifted = shiftrightunsigned(rest, field * width)
        bucket = xxhash64(
            "bucket", lit(field), shiftleft(shifted, FINGERPRINT_BITS - width)
        )
        high_bits = shiftleft(shiftrightunsigned(shifted, width), field * width)
        low_bits = rest.bitwiseAND((1 << field * width) - 1)
        replicas.append(
            struct(bucket.alias("bucket"), high_bits.bitwiseOR(low_bits).alias("rest"))
        )
    return df.select("id", "fingerprint", inline(array(*replicas)))


def _link_within_buckets(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _BATCH_FINGERPRINTS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        buckets = factorize(batch["bucket"])
        ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
        popcounts = np.bitwise_count(fingerprints)
        components = DisjointSets(len(ids))
        tiles = build_tiles(buckets, popcounts)
        tiled_fingerprints = fingerprints[tiles]
        tiled_nodes = nodes[tiles]
        pairs = find_candidate_tile_pairs(tiles, buckets, popcounts, radius)
        for start in range(0, len(pairs[0]), _TILE_PAIRS_PER_BATCH):
            left, right = (
                side[start : start + _TILE_PAIRS_PER_BATCH] for side in pairs
            )
            diff_bits = (
                tiled_fingerprints[left, :, None] ^ tiled_fingerprints[right, None, :]
            )
            is_match = np.bitwise_count(diff_bits) <= radius
            has_match = is_match.any(axis=(1, 2))
            left_nodes = tiled_nodes[left[has_match]]
            right_nodes = tiled_nodes[right[has_match]]
            components.unite_where(is_match[has_match], left_nodes, right_nodes)
        root_ids = ids[components.find(np.arange(len(ids)))]
        yield pa.record_batch(
            {"high": ids[ids > root_ids], "low": root_ids[ids > root_ids]}
        )
