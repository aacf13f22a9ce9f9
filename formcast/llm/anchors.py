"""Prefilter a corpus to candidate duplicate spans, with no false negatives.

A window's anchor is its fixed-length substring with the smallest hash (a minimizer; Roberts et
al., 2004). Identical windows have identical anchors, and adjacent windows usually share one. A
single small record can therefore represent a span of consecutive windows, and a span whose anchor
is unique in the corpus cannot contain a duplicate window.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from formcast.llm.arrays import RaggedArray
from formcast.llm.hashing import mix_hashes, window_hashes
from formcast.llm.tasks import map_text_batches

SymbolEncoder = Callable[[pa.Array], RaggedArray]

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SCHEMA = (
    "key bigint, weight int, doc_id bigint, start int, count smallint, lead smallint"
)


def find_shared_anchor_spans(
    texts_df: DataFrame, symbols: SymbolEncoder, window: int, anchor: int
) -> DataFrame:
    """Return the documents with a repeated anchor, listing the matching spans in ``stretches``.

    ``symbols`` encodes texts into the units in which ``window`` and ``anchor`` are measured. A
    span covers ``count`` windows beginning at ``start``, with their anchor at ``start + lead``.

    Each batch emits one record keyed by each distinct anchor. Further occurrences in the batch are
    known duplicates and get salted keys, so even a passage in every document causes no key skew.
    """
    extract = partial(
        _extract_anchor_spans, symbols=symbols, window=window, anchor=anchor
    )
    shared_spans_df = (
        map_text_batches(texts_df, extract, _SCHEMA)
        .withColumn("total", F.sum("weight").over(Window.partitionBy("key")))
        .filter("total > 1 OR weight = 0")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "count", "lead")).alias("stretches"))
    )
    return texts_df.join(shared_spans_df, "doc_id")


def _extract_anchor_spans(
    batch: pa.RecordBatch, symbols: SymbolEncoder, window: int, anchor: int
) -> pa.RecordBatch:
    sequences = symbols(batch["text"])
    hashes = window_hashes(sequences.values, anchor)
    minimizers = _sliding_minima(hashes, window - anchor + 1)

    limits = sequences.ends - window + 1
    has_window = sequences.lengths >= window
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[sequences.starts[has_window]] = is_boundary[limits[has_window]] = True
    bounds = np.flatnonzero(is_boundary)
    row_ids = sequences.owners_of(bounds[:-1])
    valid = bounds[:-1] < limits[row_ids]
    flat_starts = bounds[:-1][valid]
    counts = np.diff(bounds)[valid]
    row_ids = row_ids[valid]

    anchor_positions = (minimizers[flat_starts] & _POSITION_MASK).astype(np.int64)
    doc_ids = batch["doc_id"].to_numpy()[row_ids]
    starts = flat_starts - sequences.starts[row_ids]
    anchors, first_idx, occurrences = np.unique(
        hashes[anchor_positions], True, return_counts=True
    )
    keys = mix_hashes(mix_hashes(doc_ids.view(np.uint64)) + starts.view(np.uint64))
    weights = np.zeros(len(keys), np.int32)
    keys[first_idx], weights[first_idx] = anchors, occurrences
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "weight": weights,
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "count": counts.astype(np.int16),
            "lead": (anchor_positions - flat_starts).astype(np.int16),
        }
    )


def _sliding_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost minimum of each sliding window of ``window_size`` hashes.

    Each result packs the hash's upper 32 bits with its position in the lower 32 bits.
    """
    minima = hashes & ~_POSITION_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima
