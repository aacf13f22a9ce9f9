"""Per-entity time ordering, and SQL window expressions over earlier observations."""

import re
from dataclasses import dataclass

from formcast.functions import windows
from formcast.functions.numbers import safe_divide

# Helper columns that ``with_history_features`` provides to the expressions below.
SEGMENT_COLUMN = "_segment"
POSITION_COLUMN = "_position"

# Every trailing expression records its lookback in a SQL comment. The comment is preserved when
# the expression is nested in a larger one, so callers do not have to track lookbacks manually.
_LOOKBACK_PATTERN = re.compile(r"/\* back (\d+) \*/")


def reach(expression: str) -> int:
    """Return the maximum lookback, in rows, of the ``Timeline`` expressions in ``expression``."""
    return max(map(int, _LOOKBACK_PATTERN.findall(expression)), default=0)


class TrailingExpr(str):
    """SQL for a ``statistic`` of the previous ``n`` values, with its parameters as attributes.

    Embedding it in a larger expression yields a plain string without the attributes.
    """

    statistic: str
    value: str
    n: int
    min_periods: int


@dataclass(frozen=True)
class Timeline:
    """Window specification that partitions rows by entity and orders them by time.

    Rows of one entity with the same ``time`` and ``tiebreak`` values are duplicates of one
    observation; set ``has_copies=False`` to skip deduplication for a table known to have none.
    Frames are row-based, so an observation with a null value still counts toward the frame size.
    """

    entity: tuple[str, ...]
    time: str
    tiebreak: tuple[str, ...] = ()
    has_copies: bool = True

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.tiebreak)

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.entity, *self.order)

    def over(self, frame: str = "", extra_partition_cols: tuple[str, ...] = ()) -> str:
        """Return the OVER clause for one segment of an entity. Null times sort last."""
        order_by = ", ".join((f"{self.time} NULLS LAST", *self.tiebreak))
        return windows.over(
            (*self.entity, SEGMENT_COLUMN, *extra_partition_cols), order_by, frame
        )

    def previous(self, n: int) -> str:
        """Return the OVER clause for the ``n`` observations before the current one."""
        return self._back(n, f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING")

    def lag(self, value: str, n: int = 1) -> str:
        """Return the value ``n`` observations before the current one."""
        return f"lag({value}, {n}) {self._back(n)}"

    def trailing_mean(self, value: str, n: int, min_periods: int = 1) -> str:
        """Return the mean of the previous ``n`` values; null if under ``min_periods`` are non-null."""
        mean = f"avg({value}) {self.previous(n)}"
        return self._given("mean", value, n, min_periods, mean, needs=1)

    def trailing_std(self, value: str, n: int, min_periods: int = 2) -> str:
        """Return the sample standard deviation of the previous ``n`` values."""
        stddev = f"stddev_samp({value}) {self.previous(n)}"
        return self._given("std", value, n, min_periods, stddev, needs=2)

    def trailing_slope(self, value: str, n: int, min_periods: int = 2) -> str:
        """Return the least-squares slope per observation over the previous ``n`` values."""
        slope = f"regr_slope({value}, {POSITION_COLUMN}) {self.previous(n)}"
        return self._given("slope", value, n, min_periods, slope, needs=2)

    def trailing_ratio(self, numerator: str, denominator: str, n: int) -> str:
        """Return a ratio of sums over the previous ``n`` rows, skipping rows with a null operand."""
        numerator_sum = (
            f"sum(IF(({denominator}) IS NULL, NULL, {numerator})) {self.previous(n)}"
        )
        denominator_sum = (
            f"sum(IF(({numerator}) IS NULL, NULL, {denominator})) {self.previous(n)}"
        )
        return safe_divide(numerator_sum, denominator_sum)

    def inclusive_mean(self, value: str, n: int) -> str:
        """Return the mean of the last ``n`` values, including the current one.

        It depends on the current observation, so it is not available at prediction time.
        """
        frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
        return f"avg({value}) {self._back(n - 1, frame)}"

    def days_since_previous(self) -> str:
        """Return the days since the previous observation, or null for an entity's first."""
        return f"datediff({self.time}, {self.lag(self.time)})"

    def _back(self, n: int, frame: str = "") -> str:
        return f"/* back {n} */ {self.over(frame)}"

    def _given(
        self, statistic: str, value: str, n: int, min_periods: int, sql: str, needs: int
    ) -> TrailingExpr:
        if min_periods > needs:
            sql = f"IF(count({value}) {self.previous(n)} >= {min_periods}, {sql}, NULL)"
        expression = TrailingExpr(sql)
        expression.statistic, expression.value = statistic, value
        expression.n, expression.min_periods = n, max(min_periods, needs)
        return expression


@dataclass(frozen=True)
class RunningStats:
    """Expanding-window statistics of non-null ``value`` over an entity's earlier observations.

    ``within`` lists additional partition columns, such as a season.
    ``whole`` also includes the current and later observations.
    """

    name: str
    value: str = "1"
    within: tuple[str, ...] = ()
    whole: bool = False

    @property
    def count(self) -> str:
        return f"_{self.name}_count"

    @property
    def sum(self) -> str:
        return f"_{self.name}_sum"

    @property
    def squares(self) -> str:
        return f"_{self.name}_squares"

    @property
    def mean(self) -> str:
        return safe_divide(self.sum, self.count)

    @property
    def std(self) -> str:
        """The sample standard deviation; null for fewer than two values."""
        sum_sq_dev = f"greatest({self.squares} - {self.sum} * {self.mean}, 0D)"
        return f"IF({self.count} > 1, sqrt({safe_divide(sum_sq_dev, f'{self.count} - 1')}), NULL)"

    @property
    def addends(self) -> dict[str, str]:
        """Each row's contribution to the running count, sum and sum of squares."""
        double_value = f"double({self.value})"
        return {
            self.count: f"IF({double_value} IS NULL, 0L, 1L)",
            self.sum: double_value,
            self.squares: f"{double_value} * {double_value}",
        }
