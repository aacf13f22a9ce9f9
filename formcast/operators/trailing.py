"""Many trailing statistics of two interleaved tables, a batch of sorted rows at a time.

A window adds up its whole frame again for every row and statistic, which dominates the cost of
dozens of them. Here each step back in time is one array operation. Values are taken oldest first
and with the usual running updates, so the results are those of the window expressions.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IS_MAIN = "_main"
PAIRED = "_paired"


class TrailingMeasure(NamedTuple):
    """The ``mean``, ``std`` or ``slope`` of a column of doubles in the previous ``n`` rows."""

    statistic: str
    column: str
    n: int
    min_periods: int


class WindowSweep(NamedTuple):
    """A pass over rows that are sorted by ``run``, ``order`` and ``IS_MAIN``.

    Each main row that is ``wanted`` comes out with the columns in ``keep``, its ``main`` measures,
    the ``side`` measures of the side row with the same key, and whether there is one, ``PAIRED``.
    A measure sees only rows of its own table and run. Slopes are taken along ``position``.
    """

    run: Sequence[str]
    order: Sequence[str]
    position: str
    wanted: str
    keep: Sequence[str]
    main: Mapping[str, TrailingMeasure]
    side: Mapping[str, TrailingMeasure]

    def apply(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the last few rows of each table are held over from one batch to the next."""
        held = 1 + max(
            (m.n for m in (*self.main.values(), *self.side.values())), default=0
        )
        tail: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*tail, batch])
            is_main = _to_numpy(rows[IS_MAIN])
            yield self._measured(rows, is_main, first=len(rows) - len(batch))
            last = [np.flatnonzero(own)[-held:] for own in (is_main, ~is_main)]
            tail = [rows.take(np.sort(np.concatenate(last)))]

    def _measured(
        self, rows: pa.RecordBatch, is_main: np.ndarray, first: int
    ) -> pa.RecordBatch:
        same_run = _equals_previous_row(rows, self.run)
        runs = np.cumsum(~same_run)
        chosen = first + np.flatnonzero(
            (is_main & _to_numpy(rows[self.wanted]))[first:]
        )
        paired = (same_run & _equals_previous_row(rows, self.order))[chosen] & ~is_main[
            chosen - 1
        ]
        columns = {name: rows[name].take(chosen) for name in self.keep}
        for measures, own, asked, found in (
            (self.main, is_main, chosen, np.ones_like(paired)),
            (self.side, ~is_main, chosen - 1, paired),
        ):
            past = _LagBuffer(
                rows, own, runs, max((m.n for m in measures.values()), default=0)
            )
            places = past.places[asked]
            for name, measure in measures.items():
                values, counts = past.measure(measure, self.position)
                defined = found & (counts[places] >= measure.min_periods)
                columns[name] = pa.array(values[places], mask=~defined)
        return pa.record_batch(columns | {PAIRED: pa.array(paired)})


class _LagBuffer:
    """One table's rows with ``reach`` blanks before each run, so that a step back is a slice."""

    def __init__(
        self, rows: pa.RecordBatch, own: np.ndarray, runs: np.ndarray, reach: int
    ) -> None:
        self._rows = rows
        self._own = np.flatnonzero(own)
        self._reach = reach
        self.places = np.zeros(len(rows), dtype=int)
        self.places[own] = np.arange(len(self._own)) + reach * (runs[own] - 1)
        self._size = self.places.max() + 1
        self._padded: dict[str, np.ndarray] = {}

    def measure(
        self, measure: TrailingMeasure, position: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """The statistic at every place, and the number of values that it rests on."""
        steps = self._steps(measure.column, measure.n)
        with np.errstate(all="ignore"):
            if measure.statistic == "mean":
                total, count = sum(steps)
                return total / count, count
            if measure.statistic == "std":
                count, squares, _ = _co_moments(steps, steps)
                return np.sqrt(squares / (count - 1)), count
            count, squares, products = _co_moments(
                self._steps(position, measure.n), steps
            )
            return products / squares, count

    def _steps(self, name: str, n: int) -> list[np.ndarray]:
        """From ``n`` rows back to one: the values, 0 for null, and under them 1 where known."""
        if name not in self._padded:
            values = self._rows[name].take(self._own)
            slots = self._reach + self.places[self._own]
            padded = self._padded[name] = np.zeros((2, self._reach + self._size))
            padded[0, slots] = _to_numpy(values.fill_null(0))
            padded[1, slots] = _to_numpy(values.is_valid())
        starts = range(self._reach - n, self._reach)
        return [self._padded[name][:, start : start + self._size] for start in starts]


def _co_moments(
    xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Over the steps with a known y: their count, x's centred squares, and the centred products."""
    count, x_mean, y_mean, squares, products = np.zeros((5, xs[0].shape[1]))
    for (x, _), (y, weight) in zip(xs, ys, strict=True):
        known = weight > 0
        count += weight
        distance = x - x_mean
        shift = distance / count
        np.add(x_mean, shift, out=x_mean, where=known)
        np.add(y_mean, (y - y_mean) / count, out=y_mean, where=known)
        np.add(squares, distance * (distance - shift), out=squares, where=known)
        np.add(products, distance * (y - y_mean), out=products, where=known)
    return count, squares, products


def _equals_previous_row(rows: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Whether each row equals the one before it in the named columns, nulls being equal."""
    same = np.arange(len(rows)) > 0
    for name in names:
        now, before = rows[name][1:], rows[name][:-1]
        both_null = pc.and_(now.is_null(), before.is_null())
        same[1:] &= _to_numpy(pc.coalesce(pc.equal(now, before), both_null))
    return same


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
