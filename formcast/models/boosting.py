"""Two families of Spark ML gradient-boosted trees, tuned with time-series cross-validation."""

import logging
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from formcast.features.player import DATED_GAME_KEY, GAME_KEY
from formcast.functions.literals import literal
from formcast.models.data import NoTrainingGamesError
from formcast.models.layout import (
    VECTOR_COLUMN,
    assemble_features,
    repartition_deterministically,
    max_concurrent_fits,
    build_deterministic_layout,
    get_fold_partition_count,
)
from formcast.models.ledger import FitLedger, checksum
from formcast.operators.frames import aggregate
from formcast.operators.splits import time_series_folds
from formcast.session import run_concurrently, new_scratch_path
from formcast.settings import SEED, TARGETS

logger = logging.getLogger(__name__)

FOLDS = 3


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one squared-error boosting run."""

    trees: int
    depth: int
    rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    max_leaves: int | None = None
    min_leaf_games: int = 20
    seed: int = SEED

    @property
    def levels(self) -> int:
        """The effective max depth. Spark grows trees level-wise, so a leaf cap limits depth.

        A full tree may exceed the cap by one leaf, so that the customary 31 allows five levels.
        """
        if self.max_leaves is None:
            return self.depth
        return min(self.depth, (self.max_leaves + 1).bit_length() - 1)


def grid(
    trees: Sequence[int],
    depths: Sequence[int],
    rates: Sequence[float],
    row_share: float = 1.0,
    feature_share: float = 1.0,
    leaf_caps: Sequence[int | None] = (None,),
) -> tuple[BoostingParams, ...]:
    """Build a parameter grid, ordered by ascending rate, depth and tree count, then by leaf cap as given."""
    return tuple(
        BoostingParams(n_trees, depth, rate, row_share, feature_share, max_leaves)
        for rate, depth, n_trees, max_leaves in product(
            *map(sorted, (rates, depths, trees)), leaf_caps
        )
    )


class Fit(NamedTuple):
    target: str
    settings: BoostingParams

    @property
    def shape(self) -> "Fit":
        """A normalized key shared by fits that differ only in their number of trees."""
        normalized = replace(
            self.settings, trees=0, depth=self.settings.levels, max_leaves=None
        )
        return Fit(self.target, normalized)

    def describe(self) -> dict[str, object]:
        return {"target": self.target, **asdict(self.settings)}


class GridSearch(NamedTuple):
    target: str
    grid: Sequence[BoostingParams]


@dataclass(frozen=True)
class ModelFamily:
    """A family of boosted models, with default hyperparameters and a tuning grid per target."""

    name: str
    defaults: Mapping[str, BoostingParams]
    grids: Mapping[str, Sequence[BoostingParams]]


_LARGE_GRID = ((100, 200, 300), (3, 5, 7), (0.01, 0.03, 0.05))
_SMALL_GRID = ((100, 200), (3, 5), (0.03, 0.05))

SAMPLED_TREES = ModelFamily(
    "sampled_trees",
    defaults={
        "pts": BoostingParams(200, 5, 0.03, row_share=0.8, feature_share=0.8),
        "reb": BoostingParams(100, 3, 0.05, row_share=0.8, feature_share=0.8),
        "ast": BoostingParams(100, 3, 0.05, row_share=0.8, feature_share=0.8),
    },
    grids={
        "pts": grid(*_LARGE_GRID, row_share=0.8, feature_share=0.8),
        "reb": grid(*_SMALL_GRID, row_share=0.8, feature_share=0.8),
        "ast": grid(*_SMALL_GRID, row_share=0.8, feature_share=0.8),
    },
)
CAPPED_TREES = ModelFamily(
    "capped_trees",
    defaults={
        "pts": BoostingParams(200, 5, 0.03, row_share=0.8, max_leaves=31),
        "reb": BoostingParams(100, 3, 0.05, row_share=0.8, max_leaves=31),
        "ast": BoostingParams(100, 3, 0.05, row_share=0.8, max_leaves=31),
    },
    grids={
        "pts": grid(*_LARGE_GRID, row_share=0.8, leaf_caps=(31, 63)),
        "reb": grid(*_SMALL_GRID, leaf_caps=(31,)),
        "ast": grid(*_SMALL_GRID, leaf_caps=(31,)),
    },
)
MODEL_FAMILIES = (SAMPLED_TREES, CAPPED_TREES)


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble, with the hyperparameters and partition count needed to reproduce it."""

    features: tuple[str, ...]
    settings: BoostingParams
    partitions: int
    ensemble: GBTRegressionModel

    def leaf_counts(self) -> list[int]:
        """Return the number of leaves in each tree."""
        return [(tree.numNodes + 1) // 2 for tree in self.ensemble.trees]

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``tree`` and ``node``. Spark exposes these only in a saved model.

        The root is node 0. A leaf has -1 for ``left``, ``right`` and ``feature``. ``gain`` is the
        split's variance reduction, averaged over the ``n_games`` that reach the node.
        """
        model_path = new_scratch_path(spark, "ensemble")
        self.ensemble.save(model_path)
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        return nodes_df.selectExpr(
            "treeID AS tree",
            "id AS node",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS feature",
            "prediction",
            "gain",
            "impurityStats[0] AS n_games",
        )

    def importances(self, spark: SparkSession) -> list[float]:
        """Return each feature's share of the total reduction in squared error.

        Spark's ``featureImportances`` ignores tree weights, so it is dominated by the many late
        trees, which mostly fit noise. The gains are therefore read directly from the nodes.
        """
        # Trees after the first are fitted to twice the residual and shrunk by the step size.
        rate = self.settings.rate
        gain_weight_expr = f"IF(tree = 0, 1, {literal(rate * (2 - rate) / 4)})"
        aggregations = {"removed": f"sum(gain * n_games * {gain_weight_expr})"}
        splits = self.nodes(spark).filter("feature >= 0")
        gains = dict(aggregate(splits, ["feature"], aggregations).collect())
        total = sum(gains.values()) or 1.0
        return [gains.get(index, 0.0) / total for index in range(len(self.features))]


@dataclass(frozen=True)
class TrialResult:
    """Cross-validation MAEs for one parameter set, with None for folds lacking train or test games."""

    settings: BoostingParams
    fold_maes: tuple[float | None, ...]

    @property
    def mean_mae(self) -> float | None:
        valid_maes = [mae for mae in self.fold_maes if mae is not None]
        return fmean(valid_maes) if valid_maes else None


class _Fold(NamedTuple):
    """A fold's train filter (``past``), test filter (``block``) and training partition count."""

    past: str
    block: str
    partitions: int


class TreeTrainer:
    """Fits any number of boosted models on a single training set that is partitioned once.

    If ``fits_dir`` is set, each completed fit is cached there and reused for the same games,
    features and partitioning. Pass ``n_games``, the row count of ``train``, to avoid a count.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        fits_dir: str | None = None,
        n_games: int | None = None,
    ) -> None:
        self._spark = train.sparkSession
        self._features = tuple(features)
        games = assemble_features(train, features).select(
            *DATED_GAME_KEY, VECTOR_COLUMN, *TARGETS
        )
        self._games, self.n_games, self.partitions = build_deterministic_layout(
            games, GAME_KEY, n_games
        )
        if not self.n_games:
            raise NoTrainingGamesError("no games to grow trees on")
        self._ledger = (
            FitLedger(self._spark, fits_dir, self._basis()) if fits_dir else None
        )

    def fit(self, target: str, settings: BoostingParams) -> TreeModel:
        """Fit a model on the full training set."""
        train_fn = partial(_boost, self._games, target, settings)
        cache_key = Fit(target, settings).describe()
        ensemble = (
            self._ledger.ensemble(cache_key, train_fn) if self._ledger else train_fn()
        )
        return TreeModel(self._features, settings, self.partitions, ensemble)

    def fit_all[Name: Hashable](
        self, fits: Mapping[Name, Fit]
    ) -> dict[Name, TreeModel]:
        """Train the named ``fits`` concurrently and return the models by name."""
        distinct_fits = _sort_by_cost_desc(dict.fromkeys(fits.values()))
        fitted_models = self._side_by_side(lambda fit: self.fit(*fit), distinct_fits)
        models_by_fit = dict(zip(distinct_fits, fitted_models, strict=True))
        return {name: models_by_fit[fit] for name, fit in fits.items()}

    def cross_validate(self, searches: Sequence[GridSearch]) -> list[list[TrialResult]]:
        """Evaluate each grid on ``FOLDS`` expanding-window folds, training only on earlier dates.

        A smaller ensemble is a prefix of a larger one, so parameter sets that differ only in tree
        count share a fit. Fits from all searches run concurrently, most expensive first.
        """
        requested_fits = [
            Fit(target, settings)
            for target, param_grid in searches
            for settings in param_grid
        ]
        largest_by_shape = {
            fit.shape: fit
            for fit in sorted(requested_fits, key=lambda fit: fit.settings.trees)
        }
        folds = self._folds()
        valid_folds = list(filter(None, folds))
        train_dfs = dict(
            zip(
                valid_folds,
                run_concurrently(self._spark, self._past, valid_folds),
                strict=True,
            )
        )
        jobs = list(product(_sort_by_cost_desc(largest_by_shape.values()), valid_folds))
        results = self._side_by_side(
            lambda job: self._error_curve(*job, train_dfs[job[1]]), jobs
        )
        curves = dict(
            zip(((fit.shape, fold) for fit, fold in jobs), results, strict=True)
        )

        def build_trial_result(fit: Fit) -> TrialResult:
            last_iteration = fit.settings.trees - 1
            fold_maes = (
                curves[fit.shape, fold][last_iteration] if fold else None
                for fold in folds
            )
            return TrialResult(fit.settings, tuple(fold_maes))

        return [
            [build_trial_result(Fit(target, settings)) for settings in param_grid]
            for target, param_grid in searches
        ]

    def _side_by_side[Job, Result](
        self, func: Callable[[Job], Result], jobs: Iterable[Job]
    ) -> list[Result]:
        max_concurrency = max_concurrent_fits(
            self._spark, self.n_games, len(self._features)
        )
        return run_concurrently(self._spark, func, jobs, max_concurrency)

    def _past(self, fold: _Fold) -> DataFrame:
        """Return the fold's training games, repartitioned to its partition count if needed."""
        train_df = self._games.filter(fold.past)
        return (
            train_df
            if fold.partitions == self.partitions
            else repartition_deterministically(train_df, GAME_KEY, fold.partitions)
        )

    def _error_curve(self, fit: Fit, fold: _Fold, train_df: DataFrame) -> list[float]:
        """Return the MAE on the fold's test games after each boosting iteration."""

        def fit_and_evaluate() -> list[float]:
            test_df = self._games.filter(fold.block)
            errors = list(
                _boost(train_df, *fit).evaluateEachIteration(test_df, "absolute")
            )
            logger.info("%s where %s: error %.4f", fit, fold.past, errors[-1])
            return errors

        if not self._ledger:
            return fit_and_evaluate()
        return self._ledger.curve(
            fit.shape.describe() | fold._asdict(), fit.settings.trees, fit_and_evaluate
        )

    def _folds(self) -> list[_Fold | None]:
        """Build the folds, with None for any fold whose train or test set is empty."""
        folds_df = time_series_folds(self._games, "game_date", FOLDS)
        cutoffs = {row.fold: row for row in folds_df.collect()}
        folds: list[_Fold | None] = [None] * FOLDS
        for fold_number, cutoff in cutoffs.items():
            if cutoff.fit_rows and cutoff.test_rows:
                test_filter = f"game_date >= {literal(cutoff.cut_date)}"
                if fold_number + 1 in cutoffs:
                    test_filter += (
                        f" AND game_date < {literal(cutoffs[fold_number + 1].cut_date)}"
                    )
                n_partitions = get_fold_partition_count(
                    self._spark, cutoff.fit_rows, self.partitions
                )
                folds[fold_number - 1] = _Fold(
                    f"game_date < {literal(cutoff.cut_date)}", test_filter, n_partitions
                )
        return folds

    def _basis(self) -> dict[str, object]:
        return {
            "features": self._features,
            "n_games": self.n_games,
            "checksum": checksum(self._games),
            "partitions": self.partitions,
        }


def _sort_by_cost_desc(fits: Iterable[Fit]) -> list[Fit]:
    return sorted(fits, key=lambda fit: -fit.settings.trees * fit.settings.levels)


def _boost(
    games: DataFrame, target: str, settings: BoostingParams
) -> GBTRegressionModel:
    return GBTRegressor(
        featuresCol=VECTOR_COLUMN,
        labelCol=target,
        maxIter=settings.trees,
        maxDepth=settings.levels,
        # Spark fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=settings.rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            "all" if settings.feature_share == 1 else str(settings.feature_share)
        ),
        minInstancesPerNode=settings.min_leaf_games,
        seed=settings.seed,
    ).fit(games)
