"""Helpers for running NumPy code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from formcast.llm.arrays import RaggedArray
from formcast.session import new_scratch_path
from formcast.sources import files

# About a megabyte of text, plus the arrays derived from it, fits in a core's CPU cache.
BATCH_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows with about ``batch_bytes`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, rebatch_by_size(batches, batch_bytes)), schema
    )


def rebatch_by_size(batches: Batches, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices whose ``text`` exceeds ``batch_bytes`` by at most one row."""
    for batch in filter(len, batches):
        texts = RaggedArray.from_binary(batch["text"])
        total_bytes = len(texts.values)
        splits = np.linspace(
            0, total_bytes, total_bytes // batch_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*np.searchsorted(texts.starts, splits), len(batch)])
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
            batch = batch.slice(last_group_start)
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy each retain it, and workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they need only its dependencies installed."""
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'modules')}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
