"""Spark session setup, shared checkpoint storage and concurrent job execution."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature table alone generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use small partitions: the tables compress about 10x and window functions are costly per row.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Late rows are never dropped, so keep streaming state on disk (RocksDB) instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_folder_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning.

    ``settings`` and the options given to ``spark-submit`` take precedence over ``SQL_DEFAULTS``.
    """
    builder = SparkSession.builder.appName("formcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    current_conf = spark.conf.getAll
    for key in SQL_DEFAULTS.keys() - current_conf.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` within a ``with`` block.

    Only values changed by this context are restored, so contexts in different threads may overlap.
    """
    previous_values = {
        key: old
        for key in settings
        if (old := spark.conf.get(key, None)) != settings[key]
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit generated method size for actions on wide DataFrames (about 80 columns or more).

    On tables as wide as the feature table, whole-stage codegen produces a method too large to
    JIT-compile. Within this context such stages fall back to per-operator execution. A limit
    already set on the session takes precedence.
    """
    limit = spark.conf.get(METHOD_LIMIT_SETTING, str(MAX_COMPILED_METHOD_BYTES))
    return session_settings(spark, {METHOD_LIMIT_SETTING: limit})


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which survives executor loss.

    A local session without that setting uses a temporary directory that is removed on exit.
    On a cluster the setting is required, since a local directory is not visible to every node.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="formcast-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for outputs with no explicit destination."""
    return f"{get_shared_dir(spark)}/formcast/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that downstream steps do not recompute it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def storage_bytes(spark: SparkSession) -> int:
    """Return the executors' total on-heap storage memory in bytes."""
    executor_infos = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # On a cluster one entry is the driver, which caches nothing. Assume it is the largest.
    return sum(sizes[:-1] or sizes)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool to keep the cluster utilized during short stages.

    ``at_once`` lowers the concurrency limit. After a failure or an interrupt, running jobs finish
    and pending jobs are cancelled.
    """
    with ThreadPoolExecutor(
        min(at_once or MAX_CONCURRENT_JOBS, MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
