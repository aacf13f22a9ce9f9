"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A to Z are lowercased, and words (runs
of ASCII letters, digits and non-ASCII characters) are mapped to integer ids. The automaton contains
every word n-gram of the items. Each document is scanned once, in its own partition, and matches
are mapped back to offsets in the original text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, make_valid_utf8

from formcast.llm.arrays import Spans, nest
from formcast.llm.automaton import SEPARATOR, Automaton
from formcast.llm.corpus import prepare_texts
from formcast.llm.tasks import map_text_batches
from formcast.llm.words import CONTINUATION_BYTES, WordSpans, is_any_of, split_words

# The matcher uses about 6 bytes per benchmark byte on each worker, and about 35 while being built.
MAX_BENCHMARK_BYTES = 64 << 20

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_SPANS_TYPE = "array<struct<start_word bigint, end_word bigint, start_char bigint, end_char bigint>>"


@dataclass(frozen=True)
class _Matcher:
    """An automaton, its vocabulary, and the benchmark item id of each source sequence."""

    automaton: Automaton
    vocabulary: pa.Array
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    max_percent: float = 5,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram of a benchmark item.

    ``benchmark`` has ``item_id`` and the text columns listed in ``fields``, such as a question and
    its answer. Each field is split into n-grams of ``window`` words, or used whole if shorter.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``items``, the half-open
    ``spans`` they cover (as word and character offsets in the original text), and a
    ``contaminated`` flag that is set when at least ``max_percent`` percent of the words match.

    Null or empty texts and fields have no words and never match. Long texts are scanned whole,
    using about 20 times their size in memory. Words in overlapping n-grams and duplicate items are
    counted once. Items with a null id are matched but not listed. Documents with a null id are
    dropped, the rest are deduplicated by id, and extra columns are ignored. If the benchmark is
    empty, no document is flagged.

    Raises:
        ValueError: If the benchmark, which is broadcast to every worker, exceeds
            ``max_benchmark_bytes``. Raise the limit if worker memory allows, or split it.
    """
    matcher = _build_matcher(
        _collect_benchmark_items(benchmark, fields, max_benchmark_bytes), window
    )
    matches_df = map_text_batches(
        prepare_texts(docs),
        partial(_scan, matcher=docs.sparkSession.sparkContext.broadcast(matcher)),
        f"doc_id bigint, n_words bigint, items array<string>, spans {_SPANS_TYPE}",
    )
    n_hit_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.start_word)"
    )
    return matches_df.selectExpr(
        "doc_id", "n_words", f"{n_hit_expr} AS n_hit", "items", "spans"
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words")
    )


def _collect_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> pa.Table:
    """Collect each field's ``item_id`` and ``text`` to the driver, after checking the size limit."""
    texts = array(*(make_valid_utf8(col(name).cast("string")) for name in fields))
    items_df = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("text")
    )
    items_df = items_df.filter("text != ''").distinct()
    size_expr = "coalesce(sum(octet_length(concat_ws(' ', item_id, text))), 0)"
    if (n_bytes := items_df.selectExpr(size_expr).first()[0]) > max_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes, more than the {max_bytes} allowed"
        )
    return items_df.toArrow()


def _tokenize_words(texts: pa.Array) -> tuple[WordSpans, pa.DictionaryArray]:
    words = split_words(pc.ascii_lower(texts), _SEPARATORS)
    return words, words.spellings().dictionary_encode()


def _build_matcher(items: pa.Table, window: int) -> _Matcher:
    words, tokens = _tokenize_words(items["text"].combine_chunks())
    automaton = Automaton.build(words.by_text(tokens.indices.to_numpy()), window)
    return _Matcher(automaton, tokens.dictionary, items["item_id"].combine_chunks())


def _scan(batch: pa.RecordBatch, matcher: Broadcast) -> pa.RecordBatch:
    local_matcher: _Matcher = matcher.value
    words, tokens = _tokenize_words(batch["text"])
    vocab_ids = pc.index_in(tokens.dictionary, local_matcher.vocabulary).fill_null(
        SEPARATOR
    )
    stream = np.insert(
        vocab_ids.take(tokens.indices).to_numpy(), words.offsets[1:], SEPARATOR
    )
    matches = local_matcher.automaton.scan(stream)

    doc_offsets = words.offsets + np.arange(len(words.offsets))
    doc_indices = np.searchsorted(doc_offsets, matches.ends) - 1
    end_words = matches.ends - doc_offsets[doc_indices]
    spans = Spans(doc_indices, end_words - matches.lengths, end_words).merged()

    items = [[]] * len(batch)
    bounds = np.searchsorted(matches.ends, doc_offsets)
    for row in np.unique(doc_indices):
        sources = local_matcher.automaton.sources_of(
            matches.patterns[bounds[row] : bounds[row + 1]]
        )
        items[row] = sorted(
            local_matcher.item_ids.take(sources).drop_null().unique().to_pylist()
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "items": pa.array(items, pa.list_(pa.string())),
            "spans": _add_char_offsets(spans, words),
        }
    )


def _add_char_offsets(spans: Spans, words: WordSpans) -> pa.ListArray:
    """Return each document's word spans with their character offsets in the original text."""
    continuation_offsets = np.flatnonzero(
        is_any_of(words.texts.values, CONTINUATION_BYTES)
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    first_word = words.offsets[spans.owners]
    doc_start = to_char_offsets(words.texts.starts[spans.owners])
    fields = {
        "start_word": spans.starts,
        "end_word": spans.ends,
        "start_char": to_char_offsets(words.starts[first_word + spans.starts])
        - doc_start,
        "end_char": to_char_offsets(words.ends[first_word + spans.ends - 1])
        - doc_start,
    }
    return nest(spans.owners, len(words.texts), fields)
