"""Recency-weighted training, which downweights older games because playing styles drift.

One scan computes the moments of each calendar month. The moments for any decay rate are a weighted
sum of those, so evaluating several rates needs no additional scans.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from formcast.models.data import ModelData, NoTrainingGamesError
from formcast.operators.moments import Moments, compute_moments_by_group
from formcast.settings import TARGETS

# The driver collects this many matrices per month: 5 MB for a year of 81 features.
MERGE_TASKS = 8
# Cap the decay at a point where weights are negligible but have not yet underflowed.
MAX_HALF_LIVES = 100


@dataclass(frozen=True)
class MonthlyMoments:
    """Moments of the training data, keyed by a sequential month index."""

    months: Mapping[int, Moments]

    @classmethod
    def of(cls, data: ModelData) -> Self:
        month_expr = "12 * year(game_date) + month(game_date)"
        columns = (*data.features, *TARGETS)
        months = compute_moments_by_group(
            data.split("train"), columns, month_expr, MERGE_TASKS
        )
        if not months:
            raise NoTrainingGamesError(f"no usable game before {data.dates.train_end}")
        return cls(dict(sorted(months.items())))

    @property
    def n_games(self) -> float:
        return sum(moments.n for moments in self.months.values())

    def weights(self, half_life: float | None) -> dict[int, float]:
        """Return sample weights by month, halving every ``half_life`` months (uniform if None).

        Weights are normalised to average 1 per game, so a penalty has the same strength at any
        half-life.
        """
        if half_life is None:
            return dict.fromkeys(self.months, 1.0)
        if half_life <= 0:
            raise ValueError(f"a half-life must be positive, not {half_life}")
        latest_month = max(self.months)
        raw_weights = {
            m: 0.5 ** min((latest_month - m) / half_life, MAX_HALF_LIVES)
            for m in self.months
        }
        mean_weight = (
            sum(
                raw_weights[month] * moments.n for month, moments in self.months.items()
            )
            / self.n_games
        )
        return {month: weight / mean_weight for month, weight in raw_weights.items()}

    def weighted(self, half_life: float | None) -> Moments:
        """Return recency-weighted moments, so ``fit_linear`` minimises weighted squared error."""
        weights = self.weights(half_life)
        return reduce(
            add,
            (moments.times(weights[month]) for month, moments in self.months.items()),
        )

    def effective_games(self, half_life: float | None) -> float:
        """Return the effective sample size of the weighted games (Kish, 1965)."""
        weights = self.weights(half_life)
        sum_squared_weights = sum(
            moments.n * weights[month] ** 2 for month, moments in self.months.items()
        )
        return self.n_games**2 / sum_squared_weights
