"""Queries that run the corpus operators with default settings, given a session and data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables. Where
an operator returns texts, ids or centroids, its query returns digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, struct

from formcast.llm.centroids import cluster_vectors
from formcast.llm.contamination import find_contamination
from formcast.llm.corpus import read_table
from formcast.llm.groups import add_group_aggregates
from formcast.llm.licenses import load_builtin_catalog, scan_licenses
from formcast.llm.near_duplicates import cluster_with_link_counts
from formcast.llm.packing import pack_documents
from formcast.llm.quality import screen_documents
from formcast.llm.repeated_bytes import remove_repeated_bytes
from formcast.llm.repeated_passages import remove_repeated_passages
from formcast.llm.scoring import score_documents
from formcast.llm.simhash import cluster_by_simhash
from formcast.llm.token_counts import count_tokens, read_sentencepiece_scores
from formcast.llm.token_store import write_tokens
from formcast.llm.tokenizing import vocabulary_path
from formcast.llm.vector_codes import quantize_vectors
from formcast.llm.vectors import sha256_digest
from formcast.operators.frames import broadcast_if_bounded
from formcast.session import new_scratch_path

END_ID = 1
N_CLUSTERS = 40
STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Reference implementations of two queries in plain DuckDB SQL, used as test oracles.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM runs doc JOIN runs item USING (run)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""
REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM worded
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, place + 20 <= n
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
    FROM runs
), marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language's quality rules."""
    screening = screen_documents(
        _documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return screening.verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "severity",
        "worst_rule",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as directly addressable codes, then read back and summarize each document."""
    store = write_tokens(
        _documents(spark, sf_dir),
        vocabulary_path(STORE_TOKENIZER),
        END_ID,
        new_scratch_path(spark, "tokens"),
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered and items matched."""
    overlap = find_contamination(
        _documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and summarize each document."""
    return remove_repeated_bytes(_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and summarize each document."""
    single_spaced = r"trim(regexp_replace(text, r'\s{2,}|[\x09-\x0D]', ' '))"
    return remove_repeated_passages(_documents(spark, sf_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({single_spaced}, 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens under a unigram model with a 32,000-piece vocabulary."""
    piece_scores = read_sentencepiece_scores(
        vocabulary_path(COUNTING_VOCABULARY), ranked=True
    )
    return count_tokens(_documents(spark, sf_dir), piece_scores)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER)
    return pack_documents(
        _documents(spark, sf_dir), tokenizer_path, END_ID, ["crc32(ids) AS ids_crc32"]
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of it."""
    return score_documents(
        _documents(spark, sf_dir), expr("crc32(string(doc_id)) % 10 = 0")
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's full-text licence match and the licences whose notices it contains."""
    matches = scan_licenses(_documents(spark, sf_dir), load_builtin_catalog(spark))
    return matches.withColumn("licenses", array_join("licenses", ","))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity over five-word shingles."""
    return cluster_with_link_counts(_documents(spark, sf_dir))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to 16 codes from 64-entry codebooks, with per-vector and label errors."""
    quantized = quantize_vectors(
        read_table(spark, sf_dir, "embeddings"), carried=["label"]
    )
    # Struct equality is null-safe on fields, so unlabelled vectors form a single group.
    codes = quantized.codes.withColumn("label", struct("label"))
    error = col("error").cast("decimal(38)")
    return add_group_aggregates(
        codes, "label", "vec_id", label_error=(F.sum, error)
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "try_cast(label_error AS bigint) AS label_error",
        f"'{sha256_digest(quantized.codebooks)}' AS codebooks_sha256",
    )


def centroid_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters, with squared distances and cluster and total inertia."""
    clustering = cluster_vectors(read_table(spark, sf_dir, "embeddings"), N_CLUSTERS)
    inertia = sum(cluster.inertia for cluster in clustering.clusters.collect())
    clusters = clustering.clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        f"try_cast({inertia} AS bigint) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    enriched = clustering.assignments.join(
        broadcast_if_bounded(clusters, N_CLUSTERS), "cluster"
    )
    return enriched.select(*clustering.assignments.columns, *clusters.columns[1:])


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of four.
    """
    components = cluster_by_simhash(_documents(spark, sf_dir))
    return components.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")
