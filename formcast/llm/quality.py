"""Heuristic quality filters with cutoffs certified on labelled documents.

Each rule is a ratio that is high in low-quality text. A third of the labelled documents form the
training fold, used to fit each ratio's baseline on clean text and to learn a blocklist of toxic
terms. A document's severity is its largest normalized deviation above a rule's baseline. The
remaining labelled documents are the holdout set on which ``risk.certify_cutoffs`` selects the
severity cutoff for each stratum.
"""

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct

from formcast.llm.arrays import RaggedArray, Spans, factorize, factorize_rows
from formcast.llm.corpus import prepare_texts
from formcast.llm.near_duplicates import cluster_near_duplicates
from formcast.llm.risk import RiskConstraint, certify_cutoffs
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tasks import map_text_batches
from formcast.llm.words import CONTINUATION_BYTES, WHITESPACE, WordSpans, split_words
from formcast.operators.frames import broadcast_if_small, broadcast_if_bounded, to_long
from formcast.session import checkpoint

QUALITY_RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "punctuation": "n_punctuation / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "blocked_words": "n_blocked_words / greatest(n_words, 1)",
}
HARD_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
REPEAT_WINDOW = 5

# Severity 1 is the 99th percentile of clean documents, but at least this far above their median.
MIN_SPREAD = 0.002
SEVERITY_CUTOFFS = tuple(2 ** (step / 4) for step in range(29))

# A term is blocked if it occurs in at least this many toxic documents, and they make up at least
# this fraction of the documents that contain it.
BLOCKLIST_MIN_DOCUMENTS = 4
BLOCKLIST_MIN_SHARE = 0.9
# A blocklist up to this size is shipped with every task. A larger one is joined on term instead.
MAX_SHIPPED_BYTES = 1 << 22

_TRAIN_FOLD_FILTER = "pmod(xxhash64(doc_id), 3) = 0"
_SYMBOLS = b"#*$%&|<>"
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(WHITESPACE + CONTINUATION_BYTES),
    "n_symbols": set(_SYMBOLS),
    "n_punctuation": set(string.punctuation.encode()) - set(_SYMBOLS),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capitals",
    "n_digits",
    "n_blocked_words",
)


@dataclass(frozen=True)
class ScreeningResult:
    """The result of ``screen_documents``.

    Attributes:
        verdicts: One row per document with its text statistics, ``base_failed``, ``severity``,
            ``worst_rule``, its stratum's ``cutoff``, and ``kept``.
        cutoffs: One row per stratum with the cutoff, holdout counts and certified ``risk_bound``.
        usual: Each rule's baseline on clean documents, as (median, spread). The rule's threshold
            is median + cutoff * spread.
        blocked_terms: The blocklist used by the ``blocked_words`` rule, one row per ``term``.
    """

    verdicts: DataFrame
    cutoffs: DataFrame
    usual: Mapping[str, tuple[float, float]]
    blocked_terms: DataFrame


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    constraint: RiskConstraint = RiskConstraint(),
) -> ScreeningResult:
    """Hard-reject short or repetitive documents and screen the rest with certified cutoffs.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. A document is clean if
    ``quality`` is 1 and it is not toxic. ``constraint`` applies to clean documents that pass the
    hard-reject rule, and assumes the labelled ones are a random sample. The blocklist includes
    every term that indicates toxicity. Exact and near duplicates count as one document when
    learning it.

    Null or empty texts have no words and are hard-rejected. A null ``stratum`` is pooled. A
    document whose severity equals the cutoff is kept. Duplicate labels resolve to the worst one, a
    null ``toxic`` is treated as 0, and a label with null ``quality`` is ignored. Without enough
    labels, only the hard-reject rule applies. Very long texts are processed whole, using about 50
    times their size in memory. Rows with a null id are dropped, documents are deduplicated by id,
    extra columns are ignored, and empty input produces no verdicts.
    """
    texts = prepare_texts(docs, f"string({stratum}) AS stratum")
    labels = _deduplicate_labels(labels)
    train_labels = broadcast_if_small(labels.filter(_TRAIN_FOLD_FILTER))
    blocklist = _learn_blocklist(
        texts.filter(_TRAIN_FOLD_FILTER).join(train_labels, "doc_id")
    )
    stats = materialize(_compute_text_stats(texts, blocklist), "quality-counts")
    stats = stats.withColumn("base_failed", expr(HARD_REJECT_CONDITION))
    labelled = stats.filter("NOT base_failed").join(labels, "doc_id")

    baselines = _fit_rule_baselines(labelled.filter(f"clean AND {_TRAIN_FOLD_FILTER}"))
    worst = _worst_rule(baselines)
    holdout = labelled.filter(f"NOT {_TRAIN_FOLD_FILTER}").withColumn(
        "score", worst["severity"]
    )
    cutoffs = checkpoint(certify_cutoffs(holdout, SEVERITY_CUTOFFS, constraint))

    pooled = cutoffs.filter("stratum IS NULL").first()
    stratum_cutoffs = broadcast_if_bounded(
        cutoffs.select("stratum", "cutoff"), cutoffs.count()
    )
    verdicts = (
        stats.join(stratum_cutoffs, "stratum", "left")
        .withColumn(
            "cutoff", coalesce("cutoff", lit(pooled.cutoff if pooled else math.inf))
        )
        .withColumns({"severity": worst["severity"], "worst_rule": worst["rule"]})
        .withColumn("kept", expr("NOT base_failed AND severity <= cutoff"))
    )
    return ScreeningResult(verdicts, cutoffs, baselines, blocklist)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("quality IS NOT NULL")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(
            expr("bool_or(toxic <=> 1) AS toxic"),
            expr("bool_and(quality = 1 AND NOT toxic <=> 1) AS clean"),
        )
    )


def _learn_blocklist(labelled: DataFrame) -> DataFrame:
    """Return each ``term`` that occurs in many toxic documents and few others.

    A near-duplicate cluster adds at most one toxic and one non-toxic document to a term's counts.
    Otherwise duplicates of a single toxic text would put all its ordinary words on the blocklist.
    """
    with ScratchDirectory(labelled.sparkSession, "telling-words") as scratch:
        labelled = scratch.store(labelled.select("doc_id", "text", "toxic"), "labelled")
        duplicates = cluster_near_duplicates(labelled).filter("doc_id != class_id")
        representatives = duplicates.selectExpr(
            "class_id AS doc_id", "class_id"
        ).distinct()
        clusters = scratch.store(duplicates.union(representatives), "copies")
        doc_freqs = map_text_batches(
            labelled.join(
                broadcast_if_bounded(clusters, clusters.count()), "doc_id", "left"
            ),
            _count_document_frequencies,
            "term string, class_id bigint, toxic boolean, n_users bigint",
        )
        toxic_terms = (
            doc_freqs.groupBy("term", "class_id", "toxic")
            .agg(expr("if(class_id IS NULL, sum(n_users), 1) AS n_users"))
            .groupBy("term")
            .agg(
                expr("sum(n_users) AS n_all"),
                expr("sum(if(toxic, n_users, 0)) AS n_toxic"),
            )
            .filter(
                f"n_toxic >= greatest({BLOCKLIST_MIN_DOCUMENTS}, {BLOCKLIST_MIN_SHARE} * n_all)"
            )
        )
        return materialize(toxic_terms.select("term"), "blocklist")


def _compute_text_stats(texts: DataFrame, blocklist: DataFrame) -> DataFrame:
    schema = "doc_id bigint, stratum string, " + ", ".join(
        f"{name} bigint" for name in _COUNT_COLUMNS
    )
    (n_bytes,) = blocklist.selectExpr("coalesce(sum(octet_length(term)), 0)").first()
    can_ship = n_bytes <= MAX_SHIPPED_BYTES
    terms = [row.term for row in blocklist.collect()] if can_ship else []
    stats = map_text_batches(
        texts, partial(_count, blocklist=pa.array(terms, pa.string())), schema
    )
    if can_ship:
        return stats
    blocked_counts = (
        map_text_batches(
            texts, _count_terms, "doc_id bigint, term string, n_uses bigint"
        )
        .join(blocklist, "term", "left_semi")
        .groupBy("doc_id")
        .agg(F.sum("n_uses").alias("n_blocked_words"))
    )
    joined = stats.drop("n_blocked_words").join(blocked_counts, "doc_id", "left")
    return joined.fillna(0, "n_blocked_words")


def _fit_rule_baselines(clean_stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Compute each rule's median and spread from a histogram of ratios rounded to four decimals."""
    ratios = {
        rule: {"share": f"round({ratio}, 4)"} for rule, ratio in QUALITY_RULES.items()
    }
    quantiles = (
        to_long(clean_stats, [], "rule", ratios)
        .groupBy("rule", "share")
        .count()
        .groupBy("rule")
        .agg(expr("percentile(share, array(0.5, 0.99), count)"))
    )
    by_rule = dict.fromkeys(QUALITY_RULES, (0.0, 0.0)) | dict(quantiles.collect())
    return {
        rule: (p50, max(p99 - p50, MIN_SPREAD)) for rule, (p50, p99) in by_rule.items()
    }


def _worst_rule(baselines: Mapping[str, tuple[float, float]]) -> Column:
    severities = {
        rule: (expr(QUALITY_RULES[rule]) - p50) / spread
        for rule, (p50, spread) in baselines.items()
    }
    return greatest(
        *(
            struct(severity.alias("severity"), lit(rule).alias("rule"))
            for rule, severity in severities.items()
        )
    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    """Normalize words for blocklist lookup by lowercasing and trimming surrounding punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words.view(pa.string())), string.punctuation)


def _term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the row index, term and term frequency of each distinct (text, term) pair."""
    words = split_words(texts)
    terms = _normalize_terms(words.spellings()).dictionary_encode()
    codes = words.by_text(terms.indices.to_numpy())
    n_terms = len(terms.dictionary)
    pair_keys, term_freqs = np.unique(
        codes.owners() * n_terms + codes.values, return_counts=True
    )
    row_idx, term_ids = np.divmod(pair_keys, n_terms)
    return (
        row_idx,
        pa.DictionaryArray.from_arrays(term_ids, terms.dictionary),
        term_freqs,
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    row_idx, terms, term_freqs = _term_frequencies(batch["text"])
    doc_ids = batch["doc_id"].take(row_idx)
    return pa.record_batch(
        {"doc_id": doc_ids, "term": terms.dictionary_decode(), "n_uses": term_freqs}
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count documents per term, cluster and label. Non-duplicated texts have a null cluster."""
    row_idx, terms, _ = _term_frequencies(batch["text"])
    cluster_codes = (
        batch["class_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    group_ids = 2 * cluster_codes.astype(np.int64) + batch["toxic"].to_numpy(
        zero_copy_only=False
    )
    keys = group_ids[row_idx] * len(terms.dictionary) + terms.indices.to_numpy()
    _, first_idx, doc_freqs = np.unique(keys, return_index=True, return_counts=True)
    return pa.record_batch(
        {
            "term": terms.take(first_idx).dictionary_decode(),
            "class_id": batch["class_id"].take(row_idx[first_idx]),
            "toxic": batch["toxic"].take(row_idx[first_idx]),
            "n_users": doc_freqs,
        }
    )


def _count(batch: pa.RecordBatch, blocklist: pa.Array) -> pa.RecordBatch:
    words = split_words(batch["text"])
    bin_idx = (
        np.repeat(256 * np.arange(len(batch)), words.texts.lengths) + words.texts.values
    )
    byte_counts = np.bincount(bin_idx, minlength=256 * len(batch)).reshape(-1, 256)
    counts = {
        name: byte_counts[:, list(byte_set)].sum(axis=1)
        for name, byte_set in _BYTE_CLASSES.items()
    }

    encoded = words.spellings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_blocked = pc.is_in(_normalize_terms(encoded.dictionary), blocklist).to_numpy(
        zero_copy_only=False
    )
    counts["n_words"] = words.counts
    counts["n_blocked_words"] = words.by_text(is_blocked[codes]).sums()
    counts["n_repeat_words"] = _count_repeated_words(words.by_text(codes))
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(words)
    keys = {"doc_id": batch["doc_id"], "stratum": batch["stratum"]}
    return pa.record_batch(keys | {name: counts[name] for name in _COUNT_COLUMNS})


def _count_repeated_words(codes: RaggedArray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    windows = codes.windows(REPEAT_WINDOW)
    row_idx = windows.owners()
    window_starts = windows.values
    ngram_columns = [
        codes.values[window_starts + offset] for offset in range(REPEAT_WINDOW)
    ]
    ngram_ids = factorize_rows(
        np.column_stack([row_idx.astype(np.int32), *ngram_columns])
    )
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    starts = window_starts[is_repeated] - codes.starts[row_idx[is_repeated]]
    return (
        Spans(row_idx[is_repeated], starts, starts + REPEAT_WINDOW)
        .merged()
        .totals(len(codes))
    )


def _count_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    texts = words.texts
    lines = RaggedArray(
        texts.values, np.append(0, np.flatnonzero(texts.values == ord("\n")) + 1)
    )
    has_words = np.diff(np.searchsorted(words.starts, lines.offsets)) > 0
    row_idx = texts.owners_of(lines.starts[has_words])
    distinct_row_idx = np.unique(
        row_idx * len(lines) + factorize(lines.to_binary())[has_words]
    ) // len(lines)
    n_lines = np.bincount(row_idx, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_row_idx, minlength=len(texts))
