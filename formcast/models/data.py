"""Filter and split the feature table for model training and evaluation."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from formcast.features.player import TRAINING_FILTER
from formcast.operators.frames import drop_incomplete_rows
from formcast.operators.moments import Moments, compute_moments
from formcast.operators.splits import (
    split_conditions,
    split_year_conditions,
    with_split,
)
from formcast.settings import DEFAULT_SPLITS, TARGETS, SplitDates

YEAR_COLUMN = "game_year"


class NoTrainingGamesError(ValueError):
    """Raised when there are no usable games before the end of the training period."""


class ModelData:
    """Unflagged games with no missing features or targets, labelled with a ``split`` column."""

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        dates: SplitDates = DEFAULT_SPLITS,
    ) -> None:
        self.features = tuple(features)
        self.dates = dates
        complete_df = drop_incomplete_rows(
            table.filter(TRAINING_FILTER), [*features, *TARGETS]
        )
        self.rows = with_split(complete_df, "game_date", dates)
        self.spark = table.sparkSession

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the named splits, pruning ``YEAR_COLUMN`` partitions if present."""
        df = self.rows
        filters = [split_conditions("game_date", self.dates)]
        if YEAR_COLUMN in df.columns:
            filters.append(split_year_conditions(f"int({YEAR_COLUMN})", self.dates))
        for conditions in filters:
            df = df.filter(" OR ".join(f"({conditions[name]})" for name in names))
        return df

    @cached_property
    def train_moments(self) -> Moments:
        """The moments of the features and targets on the training split, computed in one scan."""
        moments = compute_moments(self.split("train"), (*self.features, *TARGETS))
        if moments is None:
            raise NoTrainingGamesError(f"no usable game before {self.dates.train_end}")
        return moments
