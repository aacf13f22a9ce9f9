"""Directory listing and small JSON file I/O through the Hadoop FileSystem API."""

import json
import uuid
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

JsonDocument = dict[str, Any]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory is rewritten or appended to."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getPath().toString()}: {summary.getFileCount()} files, "
        f"{summary.getLength()} bytes, modified {status.getModificationTime()}"
    )


def mark_overwritable(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as safe to overwrite by writing a hidden marker file next to it.

    Raises:
        FileExistsError: If the path already contains data and has no marker file.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    marker_path = (
        f"{hadoop_path.getParent().toString()}/_{hadoop_path.getName()}.formcast"
    )
    if not exists(spark, marker_path):
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} is not an output of formcast and is not replaced"
            )
        write_document(spark, marker_path, {"output": path})


def timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used in manifests."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: JsonDocument) -> None:
    """Write a JSON file, overwriting any existing one. Dates are serialized in ISO format."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> JsonDocument:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class CommitLog:
    """An append-only log of numbered JSON files, where the latest entry is the current state.

    Each entry is written to a hidden temporary file and then renamed, so readers never see a
    partial entry. A job that appends an entry as its last step can be safely interrupted at any
    point. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> JsonDocument | None:
        names = list_dir(self._spark, self._folder)
        return read_json(self._spark, f"{self._folder}/{names[-1]}") if names else None

    def append(self, document: JsonDocument) -> None:
        names = list_dir(self._spark, self._folder)
        version = int(names[-1].removesuffix(".json")) + 1 if names else 1
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        write_document(self._spark, temp_path, document)
        fs, entry_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{version:010d}.json"
        )
        if not fs.rename(resolve_hadoop_path(self._spark, temp_path)[1], entry_path):
            raise OSError(f"could not add entry {version} to {self._folder}")
