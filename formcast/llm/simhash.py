"""Near-duplicate detection by SimHash (Charikar, 2002).

A text's 64-bit fingerprint is the bitwise majority vote of its shingle hashes, so similar texts
get fingerprints with a small Hamming distance. Texts are read once, where they are stored. All
later steps, including the comparisons in ``hamming``, process only a few bytes per document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from formcast.llm.arrays import RaggedArray, concat_ranges
from formcast.llm.corpus import prepare_texts
from formcast.llm.groups import connected_components, salted_join
from formcast.llm.hamming import BUCKET_FINGERPRINTS, find_spanning_edges
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tasks import map_text_batches
from formcast.llm.words import split_words

SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def compute_fingerprints(
    docs: DataFrame, shingle: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every window of ``shingle`` words,
    including duplicates, is joined with spaces and hashed with XXH64. A bit is set if it is set in
    more than half of those hashes, so ties resolve to 0. A text with fewer than ``shingle`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    func = partial(_fingerprint_batch, shingle=shingle, seed=seed)
    return map_text_batches(
        prepare_texts(docs), func, "doc_id bigint, fingerprint bigint"
    )


def cluster_by_simhash(
    docs: DataFrame,
    radius: int = 4,
    shingle: int = 4,
    seed: int = SEED,
    bucket_size: int = BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of ``radius``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected
    component. Fingerprints are deduplicated before comparison. ``bucket_size`` limits how many are
    compared in one bucket and does not affect the result.

    Null and empty texts have fingerprint 0 and are clustered like any other. Long texts are not
    truncated and need about 25 times their size in memory. Rows with a null id are dropped, rows
    are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    with ScratchDirectory(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.store(
            compute_fingerprints(docs, shingle, seed), "fingerprints"
        )
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("count")
        )
        distinct = scratch.store(distinct, "distinct")
        components = connected_components(
            find_spanning_edges(distinct, radius, scratch, bucket_size), scratch
        )
        clusters = distinct.join(
            components.withColumnRenamed("high", "id"), "id", "left"
        ).select("fingerprint", coalesce("low", "id").alias("component_id"))
        clustered = salted_join(
            fingerprints, clusters, "fingerprint", "doc_id", sizes=distinct
        )
        return materialize(
            clustered.select("doc_id", "fingerprint", "component_id"), "components"
        )


def _fingerprint_batch(
    batch: pa.RecordBatch, shingle: int, seed: int
) -> pa.RecordBatch:
    fingerprints = _majority_vote_bits(_hash_shingles(batch["text"], shingle, seed))
    return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _hash_shingles(texts: pa.Array, shingle_size: int, seed: int) -> RaggedArray:
    words = split_words(pc.ascii_lower(texts))
    spaced = words.spaced()
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = spaced.offsets[first_words]
    ends = spaced.offsets[first_words + np.repeat(widths, counts)] - 1
    shingles = map(
        spaced.values.tobytes().__getitem__, map(slice, starts.data, ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(ends)
    )
    return RaggedArray.from_lengths(hashes, counts)


def _majority_vote_bits(hashes: RaggedArray) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, using a histogram per byte position."""
    bin_offsets = 256 * hashes.owners()
    fingerprints = np.empty((len(hashes), 8), np.uint8)
    for byte_index, values in enumerate(hashes.values.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(hashes)
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            2 * (histogram @ _BYTE_TO_BITS) > hashes.lengths[:, None]
        )
    return fingerprints.view(np.int64).ravel()
