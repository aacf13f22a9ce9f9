"""Test that an interrupted, repeated or extended grid search fits only uncached ensembles."""

import threading

import pytest
from pyspark.sql.functions import expr

from formcast import session
from formcast.models import boosting
from formcast.models.boosting import BoostingParams, GridSearch, TreeTrainer, grid
from formcast.models.layout import PARTITIONS_SETTING
from formcast.session import session_settings
from formcast.sources import files
from tests.planted import FEATURES

GRID = grid(trees=(1, 2), depths=(1, 2), rates=(0.3,), row_share=0.8)


class SimulatedInterruption(Exception):
    """Raised to simulate any failure that interrupts a run."""


class FitRecorder:
    """Record each ensemble fit, and interrupt the run once ``limit`` fits have been recorded."""

    def __init__(self, monkeypatch):
        self.fits, self.limit = [], None
        self._boost = boosting._boost
        self._lock = threading.Lock()
        monkeypatch.setattr(boosting, "_boost", self)

    def __call__(self, games, target, settings):
        fit = (target, settings, games.count())
        with self._lock:
            if len(self.fits) == self.limit:
                raise SimulatedInterruption
            self.fits.append(fit)
        return self._boost(games, target, settings)


@pytest.fixture
def grown(monkeypatch):
    return FitRecorder(monkeypatch)


def test_changed_grid_fits_only_uncached_params(data, grown, tmp_path):
    trainer = TreeTrainer(data.split("train"), FEATURES, str(tmp_path))

    def get_newly_fitted_params(*settings):
        grown.fits.clear()
        trainer.cross_validate([GridSearch("pts", settings)])
        return {settings for _, settings, _ in grown.fits}

    assert get_newly_fitted_params(BoostingParams(2, 2, 0.3)) == {
        BoostingParams(2, 2, 0.3)
    }
    assert (
        get_newly_fitted_params(
            BoostingParams(1, 2, 0.3), BoostingParams(2, 7, 0.3, max_leaves=3)
        )
        == set()
    )
    more_trees = BoostingParams(3, 2, 0.3)
    higher_rate = BoostingParams(1, 2, 0.5)
    assert get_newly_fitted_params(
        BoostingParams(2, 2, 0.3), more_trees, higher_rate
    ) == {more_trees, higher_rate}


def test_cached_fit_requires_same_data_features_and_partitioning(data, grown, tmp_path):
    train_df = data.split("train")

    def is_cache_miss(games=train_df, features=FEATURES, target="pts"):
        grown.fits.clear()
        TreeTrainer(games, features, str(tmp_path)).fit(
            target, BoostingParams(1, 1, 0.3)
        )
        return bool(grown.fits)

    def perturb_column(name):
        return train_df.withColumn(name, expr(f"{name} + int(game_id = '0007')"))

    assert is_cache_miss() and not is_cache_miss(train_df.repartition(3, "noise"))
    assert is_cache_miss(perturb_column("pts")) and is_cache_miss(
        perturb_column("noise")
    )
    assert is_cache_miss(features=FEATURES[::-1]) and is_cache_miss(target="reb")
    with session_settings(data.spark, {PARTITIONS_SETTING: "2"}):
        assert is_cache_miss()


def test_saved_ensemble_without_commit_log_entry_is_refit(data, grown, tmp_path):
    def interrupt(*_):
        raise SimulatedInterruption

    trainer = TreeTrainer(data.split("train"), FEATURES, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files.CommitLog, "append", interrupt)
        trainer.fit("pts", GRID[0])
    assert trainer.fit("pts", GRID[0]).leaf_counts() == [2] and len(grown.fits) == 2


def test_failure_cancels_pending_jobs(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_CONCURRENT_JOBS", 1)
    started = []

    def failing_job(job_id):
        started.append(job_id)
        threading.Event().wait(0.2)
        raise SimulatedInterruption

    with pytest.raises(SimulatedInterruption):
        session.run_concurrently(spark, failing_job, range(20))
    assert len(started) < 20
