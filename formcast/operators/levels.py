"""Exact frequency tables with cumulative counts, computed for many columns at once.

Unpivoting every cell into a row would need a shuffle and a window over (rows x columns) records.
Instead, tasks pre-aggregate each column of a chunk of rows and emit one serialized slice per value
range. Each range is merged independently, and only the per-range totals go through a window. Range
bounds are sampled and only affect load balancing: results do not depend on them.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from formcast.functions.literals import array
from formcast.functions.numbers import DECIMALS, rounded_sort_key
from formcast.functions.windows import ALL_ROWS_FRAME, PRECEDING_ROWS_FRAME, over
from formcast.operators.frames import (
    aggregate,
    broadcast_if_bounded,
    estimate_input_bytes,
    project,
)
from formcast.operators.segments import (
    BYTES_PER_ROW,
    DEFAULT_MIN_HOT_ROWS,
    MIN_HOT_ROWS_SETTING,
)
from formcast.settings import SEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CELLS = 8_000_000
# Target rows per range, as a multiple of the minimum row count of a hot entity.
RANGE_SCALE = 5
SAMPLES_PER_RANGE = 20

_SLICE_SCHEMA = "place bigint, part bigint, packed binary"


def rank_distinct_values(
    df: DataFrame,
    values: Sequence[str],
    count_exprs: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    with_mass: bool = False,
) -> DataFrame:
    """Return one row per index in ``values`` (``place``) and distinct rounded value (``level``).

    ``level`` is the ``rounded_sort_key`` of a value. ``count_exprs`` and ``sums`` map output names
    to non-null expressions, which are summed per level. Each count also gets a ``_below`` column
    (its total over lower levels), an ``_all`` column (its total over all levels) and, if
    ``with_mass`` is set, a ``_mass`` column (the sum of count times value). Null values are
    skipped. A large ``df`` is scanned twice, and the first scan runs eagerly.
    """
    addends = {**count_exprs, **(sums or {})}
    total_cols = [*addends, *(f"{name}_mass" for name in count_exprs if with_mass)]
    output_cols = ["level", *total_cols, *(f"{name}_below" for name in count_exprs)]
    numeric_df = df.selectExpr(
        *(
            f"double({value}) AS _{i}"
            for i, value in enumerate((*values, *addends.values()))
        )
    )
    cuts = _sample_range_bounds(df, values)
    n_counts = len(count_exprs)

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield from _pack_range_slices(chunk, cuts, n_counts if with_mass else 0)

    def merge_range(slices: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(slices["packed"].to_pylist())).reshape(
            -1, 1 + len(total_cols)
        )
        merged = _sum_by_level(rows[:, 0], rows[:, 1:].T)
        counts_below = [np.cumsum(count) - count for count in merged[1 : 1 + n_counts]]
        keys = {
            key: np.full(len(merged[0]), slices[key][0].as_py())
            for key in ("place", "part")
        }
        return pa.table(
            keys | dict(zip(output_cols, (*merged, *counts_below), strict=True))
        )

    schema = ", ".join(
        ["place bigint, part bigint", *(f"{name} double" for name in output_cols)]
    )
    slices_by_range = numeric_df.mapInArrow(aggregate_chunks, _SLICE_SCHEMA).groupBy(
        "place", "part"
    )
    levels = slices_by_range.applyInArrow(merge_range, schema)
    offsets = broadcast_if_bounded(
        _compute_range_offsets(levels, count_exprs),
        sum(len(bounds) + 1 for bounds in cuts),
    )
    return project(
        levels.join(offsets, ["place", "part"]),
        [
            "int(place) AS place",
            "level",
            *total_cols,
            *(f"{name}_all" for name in count_exprs),
        ],
        {f"{name}_below": f"{name}_offset + {name}_below" for name in count_exprs},
    )


def _sample_range_bounds(df: DataFrame, values: Sequence[str]) -> list[np.ndarray]:
    """Return, for each of ``values``, the sorted levels at which a new range starts."""
    min_hot_rows = df.sparkSession.conf.get(
        MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)
    )
    rows_per_range, bounds_by_index = (
        max(SAMPLES_PER_RANGE, RANGE_SCALE * int(min_hot_rows)),
        {},
    )
    if estimate_input_bytes(df) >= rows_per_range * BYTES_PER_ROW:
        values_array = array(f"double({value})" for value in values)
        sample_df = df.sample(SAMPLES_PER_RANGE / rows_per_range, SEED)
        sampled_levels = aggregate(
            sample_df.selectExpr(f"posexplode({values_array}) AS (place, value)"),
            ["place"],
            {"levels": f"sort_array(collect_list({rounded_sort_key('value')}))"},
        )
        bounds_expr = f"array_distinct(filter(levels, (cut, i) -> (i + 1) % {SAMPLES_PER_RANGE} = 0))"
        bounds_by_index = dict(
            sampled_levels.selectExpr("place", bounds_expr).collect()
        )
    return [
        np.array(bounds_by_index.get(col_index, []), dtype=float)
        for col_index in range(len(values))
    ]


def _compute_range_offsets(levels: DataFrame, count_cols: Iterable[str]) -> DataFrame:
    """Return, per range, each count's total over the preceding ranges and over all ranges."""
    range_totals = aggregate(
        levels, ["place", "part"], {name: f"sum({name})" for name in count_cols}
    )
    preceding_window, full_window = (
        over(["place"], "part", frame)
        for frame in (PRECEDING_ROWS_FRAME, ALL_ROWS_FRAME)
    )
    total_exprs = {
        f"{name}_offset": f"coalesce(sum({name}) {preceding_window}, 0)"
        for name in count_cols
    }
    total_exprs |= {f"{name}_all": f"sum({name}) {full_window}" for name in count_cols}
    return project(range_totals, [], {"place": "place", "part": "part", **total_exprs})


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= CHUNK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if n_cells:
        yield pa.Table.from_batches(buffer)


def _pack_range_slices(
    chunk: pa.Table, cuts: Sequence[np.ndarray], n_masses: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each value column's per-level totals by range. The last columns are the addends."""
    addends = np.stack([column.to_numpy() for column in chunk.columns[len(cuts) :]])
    for col_index, bounds in enumerate(cuts):
        column = chunk.column(col_index)
        values = column.drop_null().to_numpy()
        if not len(values):
            continue
        valid_addends = (
            addends[:, column.is_valid().to_numpy()] if column.null_count else addends
        )
        with np.errstate(all="ignore"):
            levels, masses = (
                np.rint(values * 10.0**DECIMALS),
                valid_addends[:n_masses] * values,
            )
        rows = np.column_stack(_sum_by_level(levels, [*valid_addends, *masses]))
        slices = enumerate(np.split(rows, np.searchsorted(rows[:, 0], bounds)))
        yield pa.RecordBatch.from_pylist(
            [
                {"place": col_index, "part": i, "packed": s.tobytes()}
                for i, s in slices
                if len(s)
            ]
        )


def _sum_by_level(
    levels: np.ndarray, addends: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Return the sorted distinct ``levels``, followed by each addend's per-level sums."""
    distinct, inverse = np.unique(levels, return_inverse=True)
    return [
        distinct,
        *(np.bincount(inverse, addend, len(distinct)) for addend in addends),
    ]
