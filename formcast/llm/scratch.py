"""Scratch tables on shared storage, which truncate lineage and survive executor loss."""

from itertools import count
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from formcast.session import new_scratch_path, session_settings
from formcast.sources import files

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to a table that is retained while downstream results may read it."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


class ScratchDirectory:
    """Context manager for a new directory of one job's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self.folder = files.qualify_path(spark, new_scratch_path(spark, purpose))
        self._tables: list[str] = []
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self.folder)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Eagerly write ``df`` to a new table. ``name`` only labels the path for debugging."""
        path = f"{self.folder}/{next(self._numbers)}-{quote(name, safe='')}"
        self._tables.append(path)
        return _write_and_reload(df, path)

    def replace_all(self, df: DataFrame, name: str) -> DataFrame:
        """``store`` a table and delete all earlier ones, which must not be read afterwards."""
        table = self.store(df, name)
        while len(self._tables) > 1:
            self._remove(self._tables.pop(0))
        return table

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
