"""Pack tokenized documents into training sequences with minimal padding.

Only a histogram of chunk lengths is collected to the driver. ``packing_plan`` converts it into
patterns with repeat counts, and each chunk is assigned to a sequence by its rank within its size
bucket. Chunks that pack poorly are concatenated instead and split at sequence boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, expr, struct

from formcast.llm.arrays import RaggedArray, concat_ranges
from formcast.llm.corpus import prepare_texts
from formcast.llm.groups import add_group_rank
from formcast.llm.packing_plan import Plan, dissolve_underfilled_packs, plan_packs
from formcast.llm.scratch import materialize
from formcast.llm.tasks import Batches, map_batches
from formcast.llm.tokenizing import broadcast_tokenizer, encode_batches
from formcast.operators.frames import Record, broadcast_if_bounded, from_records

CONTEXT_LENGTH = 2048
PATTERN_DEPTH = 3
# Maximum number of length buckets for planning: four tokens per bucket at the default window.
NUM_SIZE_BUCKETS = 512
# Fraction of padding that is accepted to avoid splitting documents.
PADDING_TOLERANCE = 0.02

_CHUNK_KEY = ["doc_id", "start"]
_SLOT_SCHEMA = """
    size bigint, first_rank bigint, end_rank bigint,
    first_step bigint, stride bigint, repeats bigint"""


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    payload: Sequence[str] = ("ids",),
    window: int = CONTEXT_LENGTH,
    tolerance: float = PADDING_TOLERANCE,
) -> DataFrame:
    """Tokenize and pack documents, splitting chunks further where that reduces padding.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, the ``payload`` columns (SQL
    expressions over its ``ids``), ``doc_tokens``, ``sequence_id`` and ``offset``. Edge cases and
    ties are handled as in ``chunk_documents`` and ``pack``.

    Chunks from underfilled sequences are concatenated if that reduces the sequence count by more
    than the fraction ``tolerance``. Each chunk is then split at most once, and only documents with
    a split chunk are tokenized again.
    """
    columns = (*_CHUNK_KEY, "length", *payload, "doc_tokens")
    chunks = materialize(
        chunk_documents(docs, tokenizer, end_id, window).selectExpr(*columns), "pieces"
    )
    bucketed, histogram = _bucket_by_size(chunks, window)
    plan, concat_counts = dissolve_underfilled_packs(
        plan_packs(histogram, PATTERN_DEPTH), _capacity(window), tolerance
    )
    placements = _assign_placements(bucketed, plan, concat_counts, window)
    if not concat_counts:
        return _join_unsplit_chunks(chunks, placements)

    placements = materialize(placements, "places")
    split_placements = placements.filter("n_taken < length").drop("length")
    split_doc_ids = broadcast_if_bounded(
        split_placements.select("doc_id"), split_placements.count()
    )
    split_chunks = (
        chunk_documents(
            docs.join(split_doc_ids, "doc_id", "left_semi"), tokenizer, end_id, window
        )
        .join(split_placements, _CHUNK_KEY)
        .withColumns(
            {
                "start": expr("start + n_skipped"),
                "length": col("n_taken"),
                "ids": expr("substring(ids, int(4 * n_skipped + 1), int(4 * n_taken))"),
            }
        )
    )
    return _join_unsplit_chunks(chunks, placements).unionByName(
        split_chunks.selectExpr(*columns, "sequence_id", "offset")
    )


def chunk_documents(
    docs: DataFrame, tokenizer: str | Path, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of up to ``window`` tokens.

    Returns ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and ``ids`` as
    little-endian 32-bit integers. A document that fits in the window is not split, and a null or
    empty text yields one chunk containing only ``end_id``. Rows with a null id are dropped, rows
    with the same id count once, other columns are ignored, and empty input returns no chunks.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    return map_batches(
        prepare_texts(docs),
        partial(
            _chunk_batches, tokenizer=tokenizer_broadcast, end_id=end_id, window=window
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, depth: int = PATTERN_DEPTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``chunks`` has one row per ``doc_id`` and ``start``, with a ``length`` from 1 to ``window``.
    Other columns are passed through, and existing ``sequence_id`` and ``offset`` columns are
    replaced. Chunks of equal length are distributed by key hash and ordered by key within each
    sequence, so the result does not depend on partitioning. Empty input returns no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    bucketed, histogram = _bucket_by_size(chunks, window)
    return _join_unsplit_chunks(
        chunks,
        _assign_placements(bucketed, plan_packs(histogram, depth), Counter(), window),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Aggregate ``pack`` output into one row per sequence with ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``window`` unless ``n_tokens`` is a power of two, in which case the
    sequence can be batched without padding.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids))"
    padded_length = f"int(if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"rpad({concatenated_ids}, 4 * {padded_length}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        )
    )


def _chunk_batches(
    batches: Batches, tokenizer: Broadcast, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids in encode_batches(batches, tokenizer.value, end_id):
        chunk_counts = -(-ids.lengths // window)
        doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
        starts = window * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunks = RaggedArray(
            ids.values, np.append(ids.starts[doc_indices] + starts, len(ids.values))
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "start": starts,
                "length": chunks.lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "ids": chunks.to_binary(),
            }
        )


def _capacity(window: int) -> int:
    return min(window, NUM_SIZE_BUCKETS)


def _bucket_by_size(chunks: DataFrame, window: int) -> tuple[DataFrame, np.ndarray]:
    """Return chunk keys and lengths with their ``size`` bucket, and a histogram of the buckets."""
    capacity = _capacity(window)
    bucketed = chunks.selectExpr(
        *_CHUNK_KEY,
        "length",
        f"(length * {capacity} + {window - 1}) DIV {window} AS size",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in bucketed.groupBy("size").count().collect():
        histogram[size] = count
    return bucketed, histogram


def _assign_placements(
    bucketed: DataFrame, plan: Plan, concat_counts: Counter[int], window: int
) -> DataFrame:
    """Return one row per chunk and target sequence, covering ``n_taken`` ids after ``n_skipped``."""
    capacity = _capacity(window)
    slots = list(_generate_slots(plan, concat_counts, capacity))
    slots_df = from_records(bucketed.sparkSession, slots, _SLOT_SCHEMA)
    remaining_tokens = f"({capacity} - step % {capacity}) * {window} DIV {capacity}"
    split_expr = f"""stack(2,
        step DIV {capacity}, 0L, head,
        step DIV {capacity} + 1, head, length - head) AS (sequence_id, n_skipped, n_taken)"""
    sequence_window = Window.partitionBy("sequence_id").orderBy(*_CHUNK_KEY)
    return (
        add_group_rank(bucketed, "size", struct(*_CHUNK_KEY))
        .join(broadcast_if_bounded(slots_df, len(slots)), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("step", expr("first_step + (rank - first_rank) % repeats * stride"))
        .withColumn("head", expr(f"least(length, {remaining_tokens})"))
        .selectExpr(*_CHUNK_KEY, "length", split_expr)
        .filter("n_taken > 0")
        .withColumn("offset", F.sum("n_taken").over(sequence_window) - col("n_taken"))
    )


def _join_unsplit_chunks(chunks: DataFrame, placements: DataFrame) -> DataFrame:
    unsplit = placements.filter("n_taken = length").select(
        *_CHUNK_KEY, "sequence_id", "offset"
    )
    return chunks.join(unsplit, _CHUNK_KEY)


def _generate_slots(
    plan: Plan, concat_counts: Counter[int], capacity: int
) -> Iterator[Record]:
    """Yield rank ranges per size, each spread over ``repeats`` positions spaced ``stride`` apart.

    Positions are measured in bucket-width steps across all sequences. A pattern's chunks are
    assigned round-robin to its sequences, and each concatenated chunk starts where the previous
    one ended.
    """
    assigned_counts: Counter[int] = Counter()
    step = 0

    def allocate_slot(size: int, occurrences: int, repeats: int, stride: int) -> Record:
        assigned_counts[size] += occurrences * repeats
        return {
            "size": size,
            "first_rank": assigned_counts[size] - occurrences * repeats,
            "end_rank": assigned_counts[size],
            "first_step": step,
            "stride": stride,
            "repeats": repeats,
        }

    for pattern, repeats in plan:
        for size, occurrences in Counter(pattern).items():
            yield allocate_slot(size, occurrences, repeats, stride=capacity)
        step += repeats * capacity
    for size, count in sorted(concat_counts.items()):
        yield allocate_slot(size, 1, count, stride=size)
        step += count * size
