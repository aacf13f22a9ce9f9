"""A Parquet table with one row per key and atomic merges."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formcast.operators.frames import broadcast_if_bounded, extend
from formcast.session import persisted
from formcast.sources import files

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Number of buckets for a new table. Allow one per gigabyte of its largest partition.
BUCKETS_SETTING = "spark.formcast.mergeBuckets"
DEFAULT_BUCKETS = 4

_PARTITION_COLUMN = "part"


def take_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a plain upsert: incoming rows replace the stored rows with the same key."""
    return changes


class KeyedTable:
    """A copy-on-write Parquet table with one directory per partition and bucket.

    Parquet files cannot be overwritten while they are being read, so a merge writes new versions
    of the affected directories and switches to them with a single commit log entry. A merge that
    is interrupted before the commit leaves the table unchanged.

    Args:
        key: Non-null columns that uniquely identify a row.
        partition: A low-cardinality SQL expression that groups rows that are updated together,
            such as the season. A merge rewrites only the affected partitions.
        bucket_by: Key columns that are hashed to split each partition into buckets. A merge reads
            only the buckets of its keys. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str = "'all'",
        bucket_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._partition = partition
        self._bucket_by = bucket_by
        self._journal = files.CommitLog(spark, f"{path}/journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        snapshot = self._state()
        return self._scan(snapshot["schema"], snapshot["folders"].values())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if necessary."""
        self._commit(rows, self._new_buckets(), untouched={})

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._journal.append(
                {"schema": schema, "buckets": self._new_buckets(), "folders": {}}
            )

    def merge(self, changes: DataFrame, resolve: MergeFunction = take_changes) -> None:
        """Merge ``changes`` into the table by key.

        ``resolve`` receives the matching stored rows and the changes, and returns the rows to
        write for those keys. Keys that it omits are deleted.
        """
        snapshot = self._state()
        if not snapshot["folders"]:
            # The first batch is often a full backfill. Skip caching, as there is nothing to match.
            empty_df = self._scan(snapshot["schema"], [])
            initial_df = resolve(empty_df, changes).selectExpr(*empty_df.columns)
            self._commit(initial_df, snapshot["buckets"], untouched={})
            return
        with persisted(changes):
            bucket_sizes = dict(
                changes.groupBy(expr(self._bucket(snapshot["buckets"])))
                .count()
                .collect()
            )
            if not bucket_sizes:
                return
            keys_df = broadcast_if_bounded(
                changes.select(*self._key).distinct(), sum(bucket_sizes.values())
            )
            scan_dirs = (
                f
                for name, f in snapshot["folders"].items()
                if _parse_bucket_id(name) in bucket_sizes
            )
            matched_df = self._scan(snapshot["schema"], scan_dirs).join(
                keys_df, self._key, "left_semi"
            )
            self._swap(
                keys_df,
                matched_df,
                resolve(matched_df, changes).selectExpr(*matched_df.columns),
            )

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded versions, which can be deleted once no reader uses them."""
        active_dirs = set(self._state()["folders"].values())
        all_dirs = (
            f"{version}/{name}"
            for version in files.list_dir(self._spark, f"{self._path}/data")
            for name in files.list_dir(self._spark, f"{self._path}/data/{version}")
        )
        return [
            f"{self._path}/data/{folder}"
            for folder in all_dirs
            if folder not in active_dirs
        ]

    def _state(self) -> files.JsonDocument:
        snapshot = self._journal.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been stored at {self._path}")
        return snapshot

    def _scan(self, schema: str, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/data/{folder}" for folder in folders]
        df = self._spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _swap(self, keys_df: DataFrame, old_df: DataFrame, new_df: DataFrame) -> None:
        """Rewrite the directories that hold the old or new rows for the keys in ``keys_df``."""
        snapshot = self._state()
        folders = snapshot["folders"]
        num_buckets = snapshot["buckets"]
        with persisted(new_df):
            partitions_df = (
                old_df.union(new_df).selectExpr(self._label(num_buckets)).distinct()
            )
            affected = {
                f"{_PARTITION_COLUMN}={value}" for (value,) in partitions_df.collect()
            }
            rewrite_dirs = [
                folder for name, folder in folders.items() if name in affected
            ]
            untouched = {
                name: folder for name, folder in folders.items() if name not in affected
            }
            unchanged_df = self._scan(snapshot["schema"], rewrite_dirs).join(
                keys_df, self._key, "left_anti"
            )
            self._commit(new_df.unionByName(unchanged_df), num_buckets, untouched)

    def _new_buckets(self) -> int:
        num_buckets = int(self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return num_buckets if self._bucket_by else 1

    def _bucket(self, num_buckets: int) -> str:
        """Build the bucket ID expression, hashing keys as strings so type width has no effect."""
        columns = (f"string({name})" for name in self._bucket_by or self._key)
        return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"

    def _label(self, num_buckets: int) -> str:
        partition_expr = f"url_encode(concat_ws('', 'p', string({self._partition})))"
        return f"concat(translate({partition_expr}, '%*', '__'), '-', {self._bucket(num_buckets)})"

    def _commit(
        self, rows: DataFrame, num_buckets: int, untouched: dict[str, str]
    ) -> None:
        version = uuid.uuid4().hex
        version_dir = f"{self._path}/data/{version}"
        output_df = extend(rows, {_PARTITION_COLUMN: self._label(num_buckets)}).hint(
            "rebalance", _PARTITION_COLUMN
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(version_dir)
        new_dirs = {
            name: f"{version}/{name}"
            for name in files.list_dir(self._spark, version_dir)
        }
        self._journal.append(
            {
                "schema": rows.schema.toDDL(),
                "buckets": num_buckets,
                "folders": untouched | new_dirs,
            }
        )


def _parse_bucket_id(folder_name: str) -> int:
    return int(folder_name.rpartition("-")[2])
