"""Score documents with a byte-level PPM model and a word-level unigram baseline.

Both models grow with the corpus, so neither is broadcast. Documents are hash-partitioned into
blocks of bounded size. Each block emits its distinct words and n-grams with their training counts.
These counts are aggregated to build the models, and a join gives each block only the model entries
it needs. Even the most frequent word produces just one row per block, which limits skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from formcast.llm.arrays import RaggedArray, Spans
from formcast.llm.corpus import prepare_texts
from formcast.llm.hashing import hash_to_slots
from formcast.llm.ppm import compute_ngram_log_probs
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tasks import BATCH_BYTES, ship_library, rebatch_by_size
from formcast.llm.words import split_words

BLOCK_BYTES = 32 << 20

# Start-of-text padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_BEFORE_TEXT, _END_OF_TEXT = b"\xfe", b"\xff"
_SUM_SCHEMA = (
    "doc_id bigint, held_out boolean, n_bytes bigint, n_words bigint, n_known_words bigint,"
    " word_weight double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 4,
    escape: str = "D",
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and score every document.

    Texts are ASCII-lowercased. ``score`` is the log10 probability of a text's bytes and end marker
    under PPM with ``order`` bytes of context, and ``bits_per_byte`` is the corresponding code
    length per symbol. ``base_score`` is the log10 probability of its words and end marker under a
    unigram model with additive ``smoothing``. Counting both words and end markers, ``n_tokens`` is
    the number of tokens in the text, ``n_known`` is how many of those were seen in training, and
    ``train_tokens`` is the total in the training set.

    A null or empty text is scored on its end marker alone, and a null ``held_out`` is treated as
    false. With no training documents, every byte is equally likely. Long texts are not truncated
    and need about 35 times their size in memory, in addition to their block. Rows with a null id
    are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no
    rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    flagged = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    texts = prepare_texts(flagged, "held_out")
    n_bytes, n_train_docs = texts.selectExpr(
        "sum(octet_length(text) + 8)", "count_if(!held_out)"
    ).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes), spark.sparkContext.defaultParallelism
    )
    blocks = texts.withColumn("block", expr(f"int(pmod(xxhash64(doc_id), {n_blocks}))"))

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group with one block per task. Hash partitioning would give some tasks several."""
        return df.repartitionById(n_blocks, "block").groupBy("block")

    with ScratchDirectory(spark, "scoring") as scratch:
        block_vocab = group_by_block(blocks).applyInArrow(
            lambda block: _count_block_vocabulary(block, order),
            "word binary, n bigint, gram bigint, block int",
        )
        block_vocab = scratch.store(block_vocab, "needs")
        word_counts, ngram_counts = (
            scratch.store(
                block_vocab.filter(f"{key} IS NOT NULL")
                .groupBy(key)
                .agg(F.sum("n").alias("n")),
                key,
            )
            for key in ("word", "gram")
        )
        n_words, vocab_size = word_counts.selectExpr(
            "coalesce(sum(n), 0)", "count_if(n > 0)"
        ).first()
        model = scratch.store(
            compute_ngram_log_probs(ngram_counts, order, escape), "model"
        )
        word_lookup = block_vocab.select("block", "word").join(
            word_counts.filter("n > 0"), "word"
        )
        ngram_lookup = block_vocab.select("block", "gram").join(model, "gram")
        lookup = word_lookup.unionByName(ngram_lookup, allowMissingColumns=True)
        score_block = partial(_sum_block_scores, order=order, smoothing=smoothing)
        doc_scores = (
            group_by_block(blocks)
            .cogroup(group_by_block(lookup))
            .applyInArrow(
                lambda block, block_lookup: score_block(block, block_lookup),
                _SUM_SCHEMA,
            )
        )
        doc_scores = materialize(doc_scores, "scores")

    train_tokens = n_words + n_train_docs
    end_known = int(n_train_docs > 0)
    end_weight = math.log10(n_train_docs + smoothing)
    log_normalizer = math.log10(train_tokens + smoothing * (vocab_size + end_known + 1))
    n_tokens = col("n_words") + 1
    return doc_scores.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known_words") + end_known).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("word_weight") + end_weight - n_tokens * log_normalizer).alias(
            "base_score"
        ),
        "score",
        expr("-score / log10(2) / (n_bytes + 1) AS bits_per_byte"),
    )


def _iter_lowercase_batches(block: pa.Table) -> Iterator[pa.Array]:
    """Yield a block's texts, ASCII-lowercased, in batches of bounded size."""
    return (
        pc.ascii_lower(batch["text"])
        for batch in rebatch_by_size(block.to_batches(), BATCH_BYTES)
    )


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return the n-gram ending at each byte of each text, including its end marker."""
    padded = pc.binary_join_element_wise(
        _BEFORE_TEXT * order, texts.cast(pa.binary()), _END_OF_TEXT, b""
    )
    padded = RaggedArray.from_binary(padded)
    windows = np.ndarray(
        len(padded.values), ">u8", np.pad(padded.values, (0, 7)), strides=(1,)
    )
    ngrams = RaggedArray((windows >> 8 * (7 - order)).view(np.int64), padded.offsets)
    return Spans(
        np.arange(len(ngrams)), ngrams.lengths - order, ngrams.lengths
    ).cut_from(ngrams)


def _count_block_vocabulary(block: pa.Table, order: int) -> pa.Table:
    """Return a block's distinct words and n-grams with their counts in its training documents."""
    word_counts = _count_items(
        block, "word", lambda texts: split_words(texts).spellings()
    )
    ngram_counts = _count_items(
        block, "gram", lambda texts: _extract_ngrams(texts, order).values
    )
    pa.default_memory_pool().release_unused()
    block_vocab = pa.concat_tables(
        [word_counts, ngram_counts], promote_options="default"
    )
    return block_vocab.append_column(
        "block", pa.repeat(block["block"][0], len(block_vocab))
    )


def _count_items(
    block: pa.Table, column: str, extract: Callable[[pa.Array], Sequence]
) -> pa.Table:
    parts = []
    for held_out in (False, True):
        for texts in _iter_lowercase_batches(
            block.filter(pc.equal(block["held_out"], held_out))
        ):
            distinct, counts = pc.value_counts(extract(texts)).flatten()
            parts.append(
                pa.table(
                    {column: distinct, "n": pc.multiply(counts, int(not held_out))}
                )
            )
    totals = (
        pa.concat_tables(parts)
        .group_by(column, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"})


def _sum_block_scores(
    block: pa.Table, prices: pa.Table, order: int, smoothing: float
) -> pa.Table:
    """Score words first, then n-grams, so both lookup tables are never in memory at once."""
    columns = {"doc_id": block["doc_id"], "held_out": block["held_out"]}
    columns["n_bytes"] = pc.binary_length(block["text"]).cast(pa.int64())
    columns |= _sum_word_weights(
        block, prices.select(["word", "n"]).drop_null(), smoothing
    )
    pa.default_memory_pool().release_unused()
    columns["score"] = _sum_ngram_log_probs(
        block, prices.select(["gram", "log_prob"]).drop_null(), order
    )
    return pa.table(columns)


def _sum_word_weights(
    block: pa.Table, vocab: pa.Table, smoothing: float
) -> dict[str, np.ndarray]:
    word_chunks, counts = [], []
    for texts in _iter_lowercase_batches(block):
        words = split_words(texts)
        word_chunks.append(words.spellings())
        counts.append(words.counts)
    indices = pc.index_in(pa.chunked_array(word_chunks), vocab["word"]).fill_null(
        len(vocab)
    )
    indices_by_doc = RaggedArray.from_lengths(
        indices.to_numpy(), np.concatenate(counts)
    )
    weights = np.log10(np.append(vocab["n"].to_numpy(), 0) + smoothing)
    return {
        "n_words": indices_by_doc.lengths,
        "n_known_words": _sum_by_row(
            np.arange(len(weights)) < len(vocab), indices_by_doc
        ),
        "word_weight": _sum_by_row(weights, indices_by_doc),
    }


def _sum_by_row(prices: np.ndarray, indices: RaggedArray) -> np.ndarray:
    row_bounds = pairwise(indices.offsets)
    return np.array(
        [prices[indices.values[start:end]].sum() for start, end in row_bounds]
    )


def _sum_ngram_log_probs(block: pa.Table, model: pa.Table, order: int) -> np.ndarray:
    """Sum n-gram log probabilities per text, via a hash table with binary search on collisions."""
    keys, log_probs = (column.to_numpy() for column in model.sort_by("gram").columns)
    bits = len(keys).bit_length() + 3
    hash_table = np.zeros(1 << bits, np.int32)
    hash_table[hash_to_slots(keys, bits)] = np.arange(len(keys))
    sums = []
    for texts in _iter_lowercase_batches(block):
        ngrams = _extract_ngrams(texts, order)
        indices = hash_table[hash_to_slots(ngrams.values, bits)].astype(np.int64)
        collisions = np.flatnonzero(keys[indices] != ngrams.values)
        indices[collisions] = np.searchsorted(keys, ngrams.values[collisions])
        sums.append(RaggedArray(log_probs[indices], ngrams.offsets).sums())
    return np.concatenate(sums)
