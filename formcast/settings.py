"""Project defaults for data ingestion, forecast targets and model evaluation."""

from dataclasses import dataclass
from datetime import date

SEASONS = ("2019-20", "2020-21", "2021-22", "2022-23", "2023-24")
COHORT_SIZE = 200
TARGETS = ("pts", "reb", "ast")
SEED = 42

# Mean absolute error goals: tier 1 (required), tier 2 (desired), tier 3 (stretch).
ERROR_GOALS = {
    "pts": (5.09, 4.50, 3.80),
    "reb": (1.97, 2.00, 1.80),
    "ast": (1.51, 1.50, 1.30),
}


@dataclass(frozen=True)
class SplitDates:
    """Date split: train before ``train_end``, test from ``val_end`` on, validation in between."""

    train_end: date = date(2023, 4, 1)
    val_end: date = date(2024, 1, 1)

    def __post_init__(self) -> None:
        if self.train_end > self.val_end:
            raise ValueError(
                f"train_end {self.train_end} is after val_end {self.val_end}"
            )


@dataclass(frozen=True)
class CohortRule:
    """Cohort definition: the top ``size`` players by playing time in any of the ``seasons``."""

    seasons: tuple[str, ...] = SEASONS
    size: int = COHORT_SIZE

    def __post_init__(self) -> None:
        if not self.seasons or self.size < 1:
            raise ValueError("a cohort needs at least one season and one place")

    @property
    def max_players(self) -> int:
        return len(self.seasons) * self.size


DEFAULT_SPLITS = SplitDates()
DEFAULT_COHORT = CohortRule()
