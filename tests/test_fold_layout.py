"""Tests that cross-validation folds are partitioned by their own size, using synthetic games."""

from pyspark.sql.functions import expr

from formcast.models import boosting
from formcast.models.boosting import BoostingParams, GridSearch, TreeTrainer
from formcast.models.layout import (
    MAX_TASK_ROWS,
    get_fold_partition_count,
    partitions_for,
)
from tests.planted import FEATURES, make_games_df


def test_folds_train_on_all_prior_games_with_fewer_partitions(spark, monkeypatch):
    original_boost, fold_sizes = boosting._boost, []

    def spy_boost(train_df, *args):
        fold_sizes.append((train_df.count(), train_df.rdd.getNumPartitions()))
        return original_boost(train_df, *args)

    monkeypatch.setattr(boosting, "_boost", spy_boost)
    staggered_date = expr("date_add(game_date, int(player_id % 4))")
    games_df = make_games_df(spark, 100_000).withColumn("game_date", staggered_date)
    trainer = TreeTrainer(games_df, FEATURES)
    trainer.cross_validate([GridSearch("pts", [BoostingParams(1, 1, 0.1)])])
    assert trainer.partitions == 5 and sorted(fold_sizes) == [
        (25_000, 3),
        (50_000, 3),
        (75_000, 3),
    ]


def test_fold_partitions_respect_max_task_rows(spark):
    for n_rows in (3**power for power in range(25)):
        assert n_rows <= MAX_TASK_ROWS * get_fold_partition_count(
            spark, n_rows, partitions_for(n_rows)
        )
