"""Writers for output tables. Each one reads back and returns the data it wrote.

Only previous outputs of this library are overwritten. Writing over any other data, such as a
mistyped path or the raw table directory, raises an error.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formcast.operators.frames import Record, extend, from_records
from formcast.session import run_concurrently
from formcast.sources import files


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet.

    If given, ``partition_by`` must be a non-null string column. Each partition directory can be
    read on its own, and reading ``path`` returns the full table.
    """
    _build_writer(df, path, partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if partition_by:
        # Spark reads an empty-string partition value back as null.
        written_df = extend(written_df, {partition_by: f"coalesce({partition_by}, '')"})
        written_df = written_df.selectExpr(*df.columns)
    return written_df


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    """Build and write reports concurrently, and return the row and column counts of each output."""

    def write_report(name: str) -> Record:
        written_df = write_table(reports[name](), f"{output_dir}/{name}")
        return {
            "report": name,
            "n_rows": written_df.count(),
            "n_columns": len(written_df.columns),
        }

    report_sizes = run_concurrently(spark, write_report, reports)
    return from_records(
        spark, report_sizes, "report string, n_rows bigint, n_columns int"
    )


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a small report as a single CSV file with a header, or one file per partition value."""
    _build_writer(df.coalesce(1), path, partition_by).csv(path, header=True)
    return (
        df.sparkSession.read.schema(df.schema)
        .csv(path, header=True)
        .selectExpr(*df.columns)
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, keeping null fields."""
    _build_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def _build_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    files.mark_overwritable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
