"""Exact substring deduplication of long byte sequences using suffix sorting.

A single suffix array over the corpus would have to pass through one machine. Instead, only the
candidate spans that share an anchor are extracted as "pieces" and partitioned by anchor. Each task
suffix-sorts many thousands of pieces at a time with ``bwt``. Equal windows align on their anchor,
so the anchor's bytes are replaced with a short id, which keeps the number of passes low.

The longest common prefixes (LCP) from that transform determine every removal. Each distinct piece
is included once, or twice if it has duplicates, and the result is joined back to all its
occurrences. A skewed anchor, with more distinct pieces than fit in one transform, is extended until
they fit. Each task also extends all its anchors in the same way, so the id replaces 185 bytes of a
200-byte window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from formcast.llm.anchors import find_shared_anchor_spans
from formcast.llm.arrays import RaggedArray, Spans, factorize, concat_ranges, unnest
from formcast.llm.bwt import compute_longest_repeats
from formcast.llm.corpus import prepare_texts
from formcast.llm.groups import find_skewed_keys, salted_join
from formcast.llm.hashing import span_digests
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tasks import Batches, map_batches, map_text_batches, rebatch_by_key

# Bytes in a window besides its anchor. A larger value gives fewer anchors but longer pieces.
CONTEXT_BYTES = 63
# Every pass rewrites all previous rows, so sort cost is quadratic in piece length.
SORTED_CONTEXT_BYTES = 15
PIECES_PER_COLLECTION = 1 << 14

# Placeholder for the anchor in a piece; never occurs in UTF-8. The anchor id is three 7-bit digits.
_ANCHOR_MARKER = 0xF8
_ANCHOR_ID_SHIFTS = np.array([0, 7, 14])

# The piece digest, the anchor digest, and the context bytes before and after the anchor.
_PIECE_COLUMNS = ("piece", "anchor", "before", "after")
# Offsets of a piece's first and last repeated windows. Together they cover any windows in between.
_REPEAT_SCHEMA = "piece binary, first int, last int"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, anchor_pieces: int = PIECES_PER_COLLECTION
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least ``min_bytes`` UTF-8 bytes.

    Repeats are detected on the original input. They may overlap or occur within one document, but
    never cross document boundaries. ``anchor_pieces`` limits how many pieces must be co-located in
    one task, and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, and
    the ``kept`` bytes. A removal may split a multi-byte character.

    Nothing is removed from null, empty or short texts, even if they have duplicates. Very long
    texts are processed whole, using about 45 times their size in memory. Rows with a null id are
    dropped, rows with the same id count as one document rather than a repeat, extra columns are
    ignored, and empty input produces no rows.
    """
    texts = prepare_texts(docs)
    context = min(CONTEXT_BYTES, min_bytes // 2)
    with ScratchDirectory(docs.sparkSession, "repeated-bytes") as scratch:
        candidates = find_shared_anchor_spans(
            texts, RaggedArray.from_binary, min_bytes, min_bytes - context
        )
        pieces = map_text_batches(
            scratch.store(candidates, "suspects"),
            partial(_extract_pieces, window=min_bytes, anchor=min_bytes - context),
            "doc_id bigint, start bigint, "
            + ", ".join(f"{name} binary" for name in _PIECE_COLUMNS),
        )
        pieces = scratch.replace_all(pieces, "pieces").withColumn("count", lit(1))
        repeated_spans = (
            _find_repeated_pieces(
                pieces, struct("doc_id", "start"), context, anchor_pieces, scratch
            )
            .selectExpr(
                "doc_id", "start + first AS start", f"start + last + {min_bytes} AS end"
            )
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end")).alias("cuts"))
        )
        repeated_spans = materialize(repeated_spans, "repeated-windows")
    return map_text_batches(
        texts.join(repeated_spans, "doc_id", "left"),
        _remove,
        "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary",
    )


def _find_repeated_pieces(
    pieces: DataFrame,
    place: Column,
    context: int,
    anchor_pieces: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the ``pieces`` with repeated windows, adding the ``first`` and ``last`` offsets.

    Each row represents ``count`` occurrences. ``place`` distinguishes rows with identical pieces.
    """
    distinct = pieces.groupBy(*_PIECE_COLUMNS).agg(F.sum("count").alias("count"))
    distinct = scratch.store(distinct, "distinct").withColumn("skipped", lit(0))
    skewed_keys = find_skewed_keys(distinct, "anchor", anchor_pieces, scratch)
    if skewed_keys is None:
        matches = _find_repeats_by_suffix_sort(distinct, context, scratch)
    else:
        subpieces = (
            _halve_context(distinct.join(skewed_keys, "anchor", "left_semi"), context)
            .withColumnRenamed("piece", "whole")
            .withColumn(
                "piece", expr("unhex(sha2(concat(anchor, before, X'FF', after), 256))")
            )
        )
        submatches = _find_repeated_pieces(
            subpieces, col("whole"), context // 2, anchor_pieces, scratch
        )
        matches = _find_repeats_by_suffix_sort(
            distinct.join(skewed_keys, "anchor", "left_anti"), context, scratch
        )
        matches = matches.union(
            submatches.selectExpr("whole", "skipped + first", "skipped + last")
        )
    repeats = matches.groupBy("piece").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return salted_join(
        pieces, scratch.store(repeats, "repeats"), "piece", place, sizes=distinct
    )


def _find_repeats_by_suffix_sort(
    distinct: DataFrame, context: int, scratch: ScratchDirectory
) -> DataFrame:
    """Repartition pieces by anchor, then shorten and suffix-sort them within each partition."""
    pieces = distinct.repartition("anchor")
    while context > SORTED_CONTEXT_BYTES:
        pieces = _halve_context(pieces, context)
        context = context // 2
    sort_fn = partial(
        _sort_suffixes, context=context, folder=f"{scratch.folder}/passes"
    )
    return map_batches(pieces.sortWithinPartitions("anchor"), sort_fn, _REPEAT_SCHEMA)


def _halve_context(pieces: DataFrame, context: int) -> DataFrame:
    """Split each piece's windows across two rows, each with half the context.

    Every window has at least half its context on one side of the anchor, and the anchor is extended
    by that half. Equal windows extend in the same direction, so they still share an anchor. Once no
    context remains, all rows for an anchor are identical. ``skipped`` is the offset of the row's
    first window within the original piece.
    """
    remaining = context // 2
    extension = context - remaining
    extend_left = f"""struct(
        length(before) >= {extension} AS reaches,
        concat(anchor, X'00', substring(before, -{extension})) AS anchor,
        substring(before, 1, length(before) - {extension}) AS before,
        substring(after, 1, {remaining}) AS after,
        skipped)"""
    extend_right = f"""struct(
        length(after) >= {extension} AS reaches,
        concat(anchor, X'01', substring(after, 1, {extension})) AS anchor,
        substring(before, greatest(length(before) - {extension - 1}, 0) + 1) AS before,
        substring(after, {extension + 1}) AS after,
        skipped + greatest(length(before) - {extension - 1}, 0) AS skipped)"""
    subpieces = pieces.selectExpr(
        "piece", "count", f"inline(array({extend_left}, {extend_right}))"
    )
    return subpieces.filter(
        f"reaches AND length(before) + length(after) >= {remaining}"
    ).drop("reaches")


def _extract_pieces(batch: pa.RecordBatch, window: int, anchor: int) -> pa.RecordBatch:
    texts = RaggedArray.from_binary(batch["text"])
    row_idx, spans = unnest(batch["stretches"])
    starts = texts.starts[row_idx] + spans["start"]
    anchor_starts = starts + spans["lead"]
    ends = starts + spans["count"] + window - 1

    def slice_bytes(lows: np.ndarray, highs: np.ndarray) -> pa.Array:
        lengths = highs - lows
        return RaggedArray.from_lengths(
            texts.values[concat_ranges(lows, lengths)], lengths
        ).to_binary()

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": spans["start"],
            "piece": span_digests(texts.values, starts, ends),
            "anchor": span_digests(texts.values, anchor_starts, anchor_starts + anchor),
            "before": slice_bytes(starts, anchor_starts),
            "after": slice_bytes(anchor_starts + anchor, ends),
        }
    )


def _sort_suffixes(
    batches: Batches, context: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets of each piece's first and last repeated windows.

    A window is repeated if the LCP of its suffix and a neighbour in sorted order covers all of it.
    """
    for pieces in rebatch_by_key(batches, "anchor", PIECES_PER_COLLECTION):
        tagged = _tag_with_anchor_ids(pieces).dictionary_encode()
        uniques = tagged.dictionary
        codes = tagged.indices.to_numpy()
        duplicates = uniques.filter(np.bincount(codes, pieces["count"].to_numpy()) > 1)
        lcp = compute_longest_repeats(
            RaggedArray.from_binary(pa.concat_arrays([uniques, duplicates])), folder
        )
        repeat_starts = np.flatnonzero(lcp > context + len(_ANCHOR_ID_SHIFTS))

        starts, ends = RaggedArray.from_binary(uniques).offsets[[codes, codes + 1]]
        lows, highs = np.searchsorted(repeat_starts, [starts, ends])
        match_idx = np.flatnonzero(highs > lows)
        base_offsets = (starts - pieces["skipped"].to_numpy())[match_idx]
        first, last = (
            repeat_starts[[lows[match_idx], highs[match_idx] - 1]] - base_offsets
        ).astype(np.int32)
        yield pa.record_batch(
            {"piece": pieces["piece"].take(match_idx), "first": first, "last": last}
        )


def _tag_with_anchor_ids(pieces: pa.RecordBatch) -> pa.Array:
    """Encode each piece's anchor as a marker and id, so only pieces with the same anchor match."""
    digits = factorize(pieces["anchor"])[:, None] >> _ANCHOR_ID_SHIFTS & 0x7F
    tags = RaggedArray.from_matrix(
        np.insert(digits, 0, _ANCHOR_MARKER, axis=1).astype(np.uint8)
    )
    before, after = (pieces[side].cast(pa.binary()) for side in ("before", "after"))
    return pc.binary_join_element_wise(before, tags.to_binary(), after, b"")


def _remove(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = RaggedArray.from_binary(batch["text"])
    row_idx, removals = unnest(batch["cuts"])
    spans = Spans(row_idx, removals["start"], removals["end"]).merged()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.lengths,
            "spans": spans.to_lists(len(batch)),
            "kept": spans.cut_from(texts).to_binary(),
        }
    )
