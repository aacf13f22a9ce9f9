"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the previous stage's output and the directory containing ``labels`` and
``benchmark``. All but the last return only the columns of ``documents``. Rows with a null id are
dropped, rows are deduplicated by id, and empty input produces empty output. Nulls in other columns
pass through unchanged. No stage truncates or skips a text because of its length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.llm.contamination import find_contamination
from formcast.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_key, read_table
from formcast.llm.near_duplicates import cluster_near_duplicates
from formcast.llm.packing import pack_documents
from formcast.llm.quality import screen_documents
from formcast.llm.queries import END_ID, PACKING_TOKENIZER
from formcast.llm.repeated_passages import remove_repeated_passages
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.tokenizing import vocabulary_path
from formcast.operators.frames import broadcast_if_bounded

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Long texts are evaluated in full and need about 50 times their size in memory.
    """
    quality_results = screen_documents(
        docs, read_table(spark, sf_dir, "labels")
    ).verdicts
    return _exclude_documents(docs, quality_results.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster. Null and empty texts are duplicates of each other.

    Long texts are compared in full and need about 20 times their size in memory.
    """
    return _exclude_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id != class_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages, dropping documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. A null text becomes empty. Long texts are
    searched in full and need about 25 times their size in memory.
    """
    deduplicated = remove_repeated_passages(docs, carried=("lang", "source", "n_chars"))
    return deduplicated.filter("n_removed = 0 OR n_removed < n_words").selectExpr(
        "doc_id",
        "text",
        "lang",
        "source",
        "if(n_removed = 0, n_chars, length(text)) AS n_chars",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Null and empty texts are kept. Long texts are scanned in full and need about 20 times their
    size in memory.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and position.

    A null text is encoded as the end id alone. A long text is encoded in full by a single task and
    spans as many sequences as it needs.
    """
    tokenizer = vocabulary_path(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, END_ID, ["ids", "crc32(ids) AS ids_crc32"])


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run ``documents`` through the named stages, materializing each stage's output as Parquet.

    Each intermediate table is deleted once the next is written. Only the final table is retained.
    """
    *intermediate_stages, (last_name, last_stage) = stages
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDirectory(spark, "stages") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.replace_all(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    ids = materialize(excluded.select("doc_id"), "dropped")
    documents = deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS))
    return documents.join(broadcast_if_bounded(ids, ids.count()), "doc_id", "left_anti")
