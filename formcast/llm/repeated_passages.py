"""Passage deduplication using a compacted de Bruijn graph of words, keeping first occurrences.

A window of k words is an edge from its first k - 1 words to its last k - 1. Edges that occur more
than once form the repeated subgraph. Joins compact that subgraph into non-branching paths, each
of which is a passage that is always duplicated in full. Every occurrence of a path (a "visit") is
then verified against the actual words at its position before anything is removed.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lead,
    struct,
)

from formcast.llm.anchors import find_shared_anchor_spans
from formcast.llm.arrays import RaggedArray, Spans, concat_ranges, unnest
from formcast.llm.corpus import prepare_texts
from formcast.llm.groups import (
    find_exact_duplicates,
    add_group_aggregates,
    drop_exact_duplicates,
)
from formcast.llm.hashing import span_digests, ngram_hashes
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tasks import map_text_batches
from formcast.llm.words import split_words

WINDOW_WORDS = 20
END_OF_TEXT = 2**31 - 1
_EDGE_KEY = ["tail", "head"]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, carried: Sequence[str] = ()
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id, then by position. Repeats are detected on the original input and may overlap.

    Returns ``doc_id``, the ``carried`` pass-through columns, ``n_words``, ``n_removed``, the
    maximal removed ``spans`` as half-open word ranges, and the remaining ``text``. Each word is
    removed along with its trailing whitespace, and the rest of the text is unchanged.

    Null or empty texts come back empty, and texts shorter than the window are unchanged. Very long
    texts are processed whole, using about 25 times their size in memory. Rows with a null id are
    dropped, rows with the same id count as one document rather than a repeat, extra columns are
    ignored, and empty input produces no rows.
    """
    texts = prepare_texts(docs, *carried)
    duplicate_spans = (
        find_duplicate_spans(texts.select("doc_id", "text"), window)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("cuts"))
    )
    return map_text_batches(
        texts.join(duplicate_spans, "doc_id", "left"),
        partial(_remove, window=window),
        f"{texts.drop('text').schema.toDDL()}, n_words bigint, n_removed bigint,"
        " spans array<struct<start bigint, end bigint>>, text string",
    )


def find_duplicate_spans(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find word spans that duplicate an earlier span, given the output of ``prepare_texts``.

    Returns ``doc_id``, ``start``, ``end``, ``source_id`` and ``source_start``. An exact duplicate
    of an earlier text, however short, is one span ending at ``END_OF_TEXT``. For the other texts,
    edges are built only from candidate spans that share a half-window anchor. This prefilter has
    no false negatives.
    """
    with ScratchDirectory(texts.sparkSession, "repeated-passages") as scratch:
        exact_duplicates = find_exact_duplicates(texts, scratch)
        candidates = find_shared_anchor_spans(
            drop_exact_duplicates(texts, exact_duplicates),
            _hash_words,
            window,
            (window + 1) // 2,
        )
        candidates = scratch.store(candidates, "suspects")
        occurrences = map_text_batches(
            candidates,
            partial(_extract_edge_occurrences, window=window),
            "tail bigint, head bigint, doc_id bigint, start bigint",
        )
        edges = scratch.store(find_repeated_edges(occurrences), "edges")
        paths = scratch.store(compact_paths(edges), "paths")
        visits = (
            occurrences.join(paths, _EDGE_KEY)
            .groupBy("doc_id")
            .agg(
                expr(
                    f"collect_list((start, start + n_edges + {window - 1} AS end)) AS visits"
                )
            )
        )
        visit_digests = map_text_batches(
            candidates.select("doc_id", "text").join(visits, "doc_id"),
            _spell,
            "doc_id bigint, start bigint, end bigint, digest binary",
        )
        passage_spans = _find_duplicate_visits(scratch.store(visit_digests, "visits"))
        full_text_spans = exact_duplicates.filter("doc_id > first_id").selectExpr(
            "doc_id", "0", f"{END_OF_TEXT}", "first_id", "0"
        )
        return materialize(passage_spans.union(full_text_spans), "copied-spans")


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return the edges that occur more than once, with their first occurrence as ``source``.

    ``arrivals`` and ``departures`` are checksums of the positions at which an edge is entered
    and exited.
    """
    return (
        occurrences.groupBy(*_EDGE_KEY)
        .agg(
            count("*").alias("n"),
            expr("min(struct(doc_id, start)) AS source"),
            expr("bit_xor(xxhash64(doc_id, start)) AS arrivals"),
            expr("bit_xor(xxhash64(doc_id, start + 1)) AS departures"),
        )
        .filter("n > 1")
        .drop("n")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return one row per maximal non-branching path, with its first edge and ``n_edges``.

    Two edges are chained if they share a node and the exit positions of one equal the entry
    positions of the other. Each edge therefore has at most one successor, regardless of node
    degree. A path is contiguous at its first occurrence, so it ends at the next terminal edge in
    that document, and no iteration is needed.
    """
    entries = edges.selectExpr(
        "tail AS node", "arrivals AS flow", "head", "source AS opening"
    )
    exits = edges.selectExpr("head AS node", "departures AS flow", "source AS closing")
    endpoints = (
        entries.join(exits, ["node", "flow"], "full")
        .filter("opening IS NULL OR closing IS NULL")
        .withColumn("source", coalesce("opening", "closing"))
    )
    window_spec = Window.partitionBy("source.doc_id").orderBy(
        "source.start", isnull("opening")
    )
    return (
        endpoints.withColumn("last", lead("source.start").over(window_spec))
        .filter("opening IS NOT NULL")
        .selectExpr("node AS tail", "head", "last - opening.start + 1 AS n_edges")
    )


def _find_duplicate_visits(visits: DataFrame) -> DataFrame:
    """Return the visits whose content digest matches that of an earlier visit."""
    position = struct("doc_id", "start")
    return (
        add_group_aggregates(visits, "digest", position, source=(F.min, position))
        .filter(position != col("source"))
        .selectExpr(
            "doc_id",
            "start",
            "end",
            "source.doc_id AS source_id",
            "source.start AS source_start",
        )
    )


def _hash_words(column: pa.Array) -> RaggedArray:
    return split_words(column).hashes()


def _extract_edge_occurrences(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    word_hashes = _hash_words(batch["text"])
    row_idx, spans = unnest(batch["stretches"])
    starts = concat_ranges(spans["start"], spans["count"])
    row_idx = np.repeat(row_idx, spans["count"])
    flat_starts = word_hashes.starts[row_idx] + starts
    nodes = ngram_hashes(word_hashes.values, window - 1).view(np.int64)
    return pa.record_batch(
        {
            "tail": nodes[flat_starts],
            "head": nodes[flat_starts + 1],
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts,
        }
    )


def _spell(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each visit with a digest of the actual words in its span."""
    words = split_words(batch["text"])
    spaced = words.spaced()
    row_idx, visits = unnest(batch["visits"])
    starts, ends = (
        spaced.offsets[words.offsets[row_idx] + visits[field]]
        for field in ("start", "end")
    )
    digest = span_digests(spaced.values, starts, ends)
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(row_idx), **visits, "digest": digest}
    )


def _remove(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = RaggedArray.from_binary(batch["text"])
    words = split_words(batch["text"])
    row_idx, removals = unnest(batch["cuts"])
    starts = removals["start"]
    ends = np.minimum(removals["end"], words.counts[row_idx])
    long_enough = ends - starts >= window
    spans = Spans(row_idx[long_enough], starts[long_enough], ends[long_enough]).merged()

    def to_byte_offsets(word_idx: np.ndarray) -> np.ndarray:
        """Map word indices to per-text byte offsets. One past the last word maps to the end."""
        starts = np.append(words.starts, len(words.texts.values))
        offsets = (
            starts[words.offsets[spans.owners] + word_idx]
            - words.texts.starts[spans.owners]
        )
        return np.minimum(offsets, texts.lengths[spans.owners])

    byte_spans = Spans(
        spans.owners, to_byte_offsets(spans.starts), to_byte_offsets(spans.ends)
    )
    return pa.record_batch(
        {
            **{
                name: batch[name]
                for name in batch.schema.names
                if name not in ("text", "cuts")
            },
            "n_words": words.counts,
            "n_removed": spans.totals(len(batch)),
            "spans": spans.to_lists(len(batch)),
            "text": byte_spans.cut_from(texts).to_binary(pa.string()),
        }
    )
