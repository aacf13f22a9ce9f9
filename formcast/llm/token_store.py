"""Store a tokenized corpus as directly addressable codes (DAC), with random access to any token.

The corpus is a single stream of token ids in ascending ``doc_id`` order, sharded on document
boundaries. An index table records each shard's offset in the stream. Each task attempt writes to
unique file names and only indexed shards are read, so executor loss cannot corrupt the store.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from formcast.llm import dac
from formcast.llm.corpus import prepare_texts
from formcast.llm.scratch import ScratchDirectory
from formcast.llm.tasks import Batches, resolve_filesystem, map_batches
from formcast.llm.tokenizing import broadcast_tokenizer, encode_batches
from formcast.sources import files

# Bin size in tokens for the range join of positions to shards, roughly the size of one shard.
LOOKUP_TOKENS = 1 << 21

INDEX_SCHEMA = (
    "shard string, start bigint, n_tokens bigint, first_id bigint, last_id bigint"
)


@dataclass(frozen=True)
class TokenStore:
    """Reader for the shards and index that ``write_tokens`` wrote to ``folder``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per shard with its file name, token range and ``doc_id`` range."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, stream offset ``start``, ``n_tokens`` and packed 32-bit ``ids``."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return map_batches(
            self.index().select("shard", "start").repartition(n_partitions),
            partial(_read_shards, folder=self.shard_folder()),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token ``id`` at each distinct ``position``, dropping any out of range."""
        shards = self.index().selectExpr(
            "*",
            f"explode(sequence(start DIV {LOOKUP_TOKENS},"
            f" (start + n_tokens - 1) DIV {LOOKUP_TOKENS})) AS stretch",
        )
        requests = (
            positions.selectExpr("bigint(position) AS position")
            .distinct()
            .withColumn("stretch", expr(f"position DIV {LOOKUP_TOKENS}"))
            .join(shards, "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        return map_batches(
            requests.select("shard", "start", "position").sortWithinPartitions(
                "position"
            ),
            partial(_lookup_tokens, folder=self.shard_folder()),
            "position bigint, id bigint",
        )

    def shard_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/shards")


def write_tokens(
    docs: DataFrame, tokenizer: str | Path, end_id: int, folder: str
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write the token ids under ``folder``.

    ``tokenizer`` is the path to a ``tokenizers`` library file. A null or empty text is stored as
    ``end_id`` alone, and a long text is stored in full in one shard. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input produces an
    empty store.

    Raises:
        FileExistsError: If ``folder`` is not empty.
    """
    spark = docs.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    store = TokenStore(spark, folder)
    write = partial(
        _write_shards,
        tokenizer=broadcast_tokenizer(spark, tokenizer),
        end_id=end_id,
        folder=store.shard_folder(),
    )
    ordered = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with ScratchDirectory(spark, "token-store") as scratch:
        shards = scratch.store(
            map_batches(ordered, write, f"task int, {INDEX_SCHEMA}"), "shards"
        )
        # An unpartitioned window is safe here because there is only one row per task.
        task_offset = F.sum("size").over(Window.orderBy("task")) - col("size")
        task_sizes = shards.groupBy("task").agg(F.sum("n_tokens").alias("size"))
        index = shards.join(
            task_sizes.select("task", task_offset.alias("before")), "task"
        ).selectExpr(
            "shard", "before + start AS start", "n_tokens", "first_id", "last_id"
        )
        index.write.parquet(f"{folder}/index")
    return store


def _write_shards(
    batches: Batches, tokenizer: Broadcast, end_id: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write one shard per batch and yield its index row, with ``start`` relative to this task."""
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    start = 0
    for shard_index, (doc_ids, ids) in enumerate(
        encode_batches(batches, tokenizer.value, end_id)
    ):
        shard = f"{partition_id:06d}-{shard_index:05d}-{attempt_id}.dac"
        with file_system.open_output_stream(f"{path}/{shard}") as file:
            file.write(dac.encode(doc_ids, ids))
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "shard": [shard],
                "start": [start],
                "n_tokens": [len(ids.values)],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
            }
        )
        start += len(ids.values)


def _read_shards(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            with file_system.open_input_file(f"{path}/{entry['shard']}") as file:
                doc_ids, ids = dac.Reader(file).documents()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + ids.starts,
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )


def _lookup_tokens(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    for batch in batches:
        for shard in batch["shard"].unique():
            requests = batch.filter(pc.equal(batch["shard"], shard))
            offsets = pc.subtract(requests["position"], requests["start"]).to_numpy()
            with file_system.open_input_file(f"{path}/{shard}") as file:
                ids = dac.Reader(file).ids_at(offsets)
            yield pa.record_batch({"position": requests["position"], "id": ids})
