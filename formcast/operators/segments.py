"""Skew handling: detect entities too large for one task and split them into segments.

A window sends all rows of an entity to one task. An entity is *hot* if it has more rows than the
average shuffle partition. Its rows are then range-partitioned by time into segments of a fraction
of that size. Segment bounds are sampled and only affect load balancing: results do not depend on
them. The number of bounds depends on the partition count, never on the table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from formcast.functions.literals import is_in
from formcast.operators.frames import estimate_input_bytes
from formcast.operators.timeline import Timeline
from formcast.settings import SEED

# Below this many rows, processing an entity in one task is faster than splitting it.
MIN_HOT_ROWS_SETTING = "spark.formcast.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Without entity columns all rows would go to a single task, so the threshold is much lower.
MIN_HOT_ROWS_WITHOUT_ENTITY = 200

# Sampling is skipped for inputs smaller than the row threshold times this many bytes.
BYTES_PER_ROW = 40

MAX_PLANNED_PARTITIONS = 8192
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_HOT_ENTITY = 200
SAMPLES_PER_SEGMENT = 20


@dataclass(frozen=True, eq=False)
class SegmentPlan:
    """Describes how a table's hot entities are split into segments.

    Attributes:
        is_hot: Whether a row's entity is hot.
        number: A row's segment number. It increases with time, and is 0 if the entity is not hot.
        has_hot_copies: Whether duplicates of a single row fill a segment, which cannot be split.
    """

    is_hot: Column
    number: Column
    has_hot_copies: bool


def plan_segments(df: DataFrame, timeline: Timeline) -> SegmentPlan | None:
    """Sample the key columns of ``df`` to segment its hot entities. Return None if it has none."""
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    if not timeline.entity:
        min_rows = min(min_rows, MIN_HOT_ROWS_WITHOUT_ENTITY)
    if estimate_input_bytes(df) < min_rows * BYTES_PER_ROW:
        return None
    hot_entities, hot_threshold = _find_hot_entities(df, timeline.entity, min_rows)
    if not hot_entities:
        return None
    is_hot = _hot_entity_filter(hot_entities, timeline.entity)
    return _compute_segment_bounds(
        df.select(*timeline.key), is_hot, hot_threshold / SEGMENTS_PER_PARTITION
    )


def _entity_hash(entity_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(entity_cols) or 0})"


def _find_hot_entities(
    df: DataFrame, entity_cols: Sequence[str], min_rows: int
) -> tuple[list[Row], float]:
    """Return the hot entities (entity columns and ``_hash``) and the row count threshold used."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(shuffle_partitions, MAX_PLANNED_PARTITIONS)
    fraction = min(1.0, SAMPLES_PER_HOT_ENTITY / min_rows)
    top_counts = (
        df.selectExpr(f"{_entity_hash(entity_cols)} AS _hash", *entity_cols)
        .sample(fraction, SEED)
        .rollup("_hash")
        .agg(
            (count("*") / fraction).alias("_rows"),
            *(F.min(name).alias(name) for name in entity_cols),
        )
        .orderBy(desc("_rows"))
        .limit(n_partitions + 1)
        .collect()
    )
    total_rows = top_counts[0]["_rows"] if top_counts else 0
    hot_threshold = max(min_rows, total_rows / n_partitions)
    entities = (row for row in top_counts if row["_hash"] is not None)
    return [row for row in entities if row["_rows"] > hot_threshold], hot_threshold


def _hot_entity_filter(
    hot_entities: Sequence[Row], entity_cols: Sequence[str]
) -> Column:
    """Match hot entities by hash, adding per-column filters to enable predicate pushdown."""
    is_hot = expr(
        is_in(_entity_hash(entity_cols), (row["_hash"] for row in hot_entities))
    )
    for name in entity_cols:
        values = {row[name] for row in hot_entities}
        in_values = col(name).isin(sorted(values - {None}))
        is_hot &= in_values | isnull(name) if None in values else in_values
    return is_hot


def _compute_segment_bounds(
    keys_df: DataFrame, is_hot: Column, rows_per_segment: float
) -> SegmentPlan:
    """Build a plan from evenly spaced bounds in a sorted sample of the hot keys."""
    fraction = min(1.0, SAMPLES_PER_SEGMENT / rows_per_segment)
    stride = max(1, round(fraction * rows_per_segment))
    key = struct(*keys_df.columns)
    bounds_json, n_bounds, n_distinct = (
        keys_df.filter(is_hot)
        .sample(fraction, SEED)
        .agg(sort_array(collect_list(key)).alias("sampled"))
        .selectExpr(f"filter(sampled, (cut, i) -> (i + 1) % {stride} = 0) AS cuts")
        .selectExpr(
            "cuts",
            "filter(cuts, (cut, i) -> NOT cut <=> get(cuts, i - 1)) AS different",
        )
        .selectExpr("to_json(different)", "size(cuts)", "size(different)")
        .first()
    )
    # Sort again because JSON drops microseconds, which can reorder adjacent bounds.
    bounds = sort_array(
        from_json(lit(bounds_json), f"array<{keys_df.schema.simpleString()}>")
    )
    segment_number = when(is_hot, _bisect_right(bounds, n_distinct, key)).otherwise(0)
    return SegmentPlan(is_hot, segment_number, has_hot_copies=n_distinct < n_bounds)


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of ``sorted_array`` that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in reversed(range(max(1, length.bit_length())))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda pos, step: when(
            get(sorted_array, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )
