"""Batch and streaming readers that apply the declared schemas to raw tables."""

import hashlib
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.dates import parse_date
from formcast.operators.frames import extend, project
from formcast.sources import files
from formcast.sources.schemas import Table

BAD_RECORD_COLUMN = "bad_record"
SOURCE_FILE_COLUMN = "source_file"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table from its Parquet file or directory in ``data_dir``, with normalized types."""
    return normalize_types(load_raw(spark, data_dir, table), table)


def load_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table with its declared schema, leaving dates as strings."""
    return spark.read.schema(table.schema).parquet(table.path(data_dir))


def load_as_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table with the schema inferred from its files, for validation."""
    return spark.read.parquet(table.path(data_dir))


def load_leniently(
    spark: SparkSession, data_dir: str, table: Table, stored_df: DataFrame
) -> DataFrame:
    """Like ``load``, but tolerate schema drift. ``stored_df`` provides the actual file schema.

    Missing columns and values that cannot be cast to their declared type become null.
    """
    actual_types = {name.lower(): data_type for name, data_type in stored_df.dtypes}
    read_types = {
        name: actual_types.get(name, declared)
        for name, declared in table.columns.items()
    }
    cast_exprs = {
        name: f"try_cast({name} AS {declared})"
        for name, declared in table.columns.items()
        if read_types[name] != declared and name != "game_date"
    }
    raw_df = load_raw(spark, data_dir, replace(table, columns=read_types))
    return normalize_types(extend(raw_df, cast_exprs), table)


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a file stream, with normalized types."""
    path = table.path(data_dir)
    if files.is_file(spark, path):
        # The file source needs a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return normalize_types(reader.parquet(path), table)


def load_extracts(
    spark: SparkSession, folder: str, table: Table, file_format: str
) -> DataFrame:
    """Read the CSV or JSON Lines extracts of a raw table that have landed under ``folder``.

    Partition directories such as ``season=2019-20`` supply column values, and ``source_file``
    records the file each row came from. Lines that do not match the schema are kept, with their
    raw text in ``bad_record``. CSV files must have a header and use the declared column order.
    """
    extracts_df = (
        spark.read.format(file_format)
        .schema(f"{table.schema}, {BAD_RECORD_COLUMN} string")
        .options(
            header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD_COLUMN
        )
        .load(folder)
    )
    lineage_exprs = {SOURCE_FILE_COLUMN: "_metadata.file_path"}
    return normalize_types(
        project(extracts_df, [*table.columns, BAD_RECORD_COLUMN], lineage_exprs), table
    )


def fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[Table]) -> str:
    """Return a hash of the file metadata of ``tables``, for change detection."""
    signatures = [
        files.fingerprint_path(spark, table.path(data_dir)) for table in tables
    ]
    return hashlib.sha256("\n".join(signatures).encode()).hexdigest()


def normalize_types(df: DataFrame, table: Table) -> DataFrame:
    """Replace NaN with null and parse ``game_date`` as a date. Unparseable dates become null."""
    has_game_date = table.date_forms and "game_date" in df.columns
    return extend(
        nan_to_null(df), {"game_date": game_date(df, table)} if has_game_date else {}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    float_columns = (
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    )
    return extend(df, {name: f"nanvl({name}, NULL)" for name in float_columns})


def game_date(df: DataFrame, table: Table) -> str:
    """Return a SQL expression that converts ``game_date`` to a date, whatever its type in ``df``."""
    if dict(df.dtypes)["game_date"].startswith(("date", "timestamp")):
        return "date(game_date)"
    return parse_date("string(game_date)", table.date_forms)
