"""Read the corpus tables and handle null ids, duplicate ids and invalid text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep the maximum row per key, compared in column order.

    Only the key column is shuffled unless there are duplicates.
    """
    df = df.filter(f"{key} IS NOT NULL")
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return df.groupBy(key).agg(F.max(struct(*df.columns)).alias("row")).select("row.*")


def prepare_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, valid UTF-8 ``text`` and ``extra_cols``."""
    deduped_df = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text", *extra_cols)
    )
    return deduped_df.withColumn(
        "text", expr("make_valid_utf8(coalesce(string(text), ''))")
    )
