"""Test the tree training queries with their production settings on the sample datasets.

Models are published from the large dataset. The other queries use the small one.
"""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from formcast.features.table import FEATURES
from formcast.models.boosting import CAPPED_TREES, SAMPLED_TREES, Fit, TreeTrainer
from formcast.models.comparison import BLEND_MEMBERS
from formcast.models.layout import partitions_for
from formcast.models.scoring import BASELINE, build_baseline_models, measure
from formcast.plans.features import read_model_data, write_features
from formcast.queries import sql, training
from formcast.session import run_concurrently
from formcast.sources.schemas import GAME_LOGS, SHOTS
from formcast.sources.tables import load

SEARCHES = {
    "tune_sampled_boosting": ("reb", SAMPLED_TREES),
    "tune_leaf_capped_boosting": ("ast", CAPPED_TREES),
}


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture(scope="module")
def results(spark, data_dir, large_dir):
    """Return each query's result. The queries run concurrently because one fit uses few cores."""
    small_data_queries = [
        *SEARCHES,
        "blend_search",
        "tree_importance",
        "run_all_stages",
    ]
    input_dirs = dict.fromkeys(small_data_queries, data_dir) | {
        "train_and_publish_models": large_dir
    }

    def run_query(name):
        return getattr(training, name)(spark, input_dirs[name]).toPandas()

    return dict(
        zip(input_dirs, run_concurrently(spark, run_query, input_dirs), strict=True)
    )


@pytest.mark.parametrize("name", SEARCHES)
def test_model_tuned_on_small_dataset_is_within_10_percent_of_baseline(results, name):
    trials = results[name]
    best = trials[trials.is_best].squeeze()
    assert (len(trials), trials.val_mae.count()) == (8, 1)
    fold_means = trials.filter(like="fold").mean(axis=1)
    assert trials.mean_mae.tolist() == pytest.approx(fold_means.tolist())
    assert (
        best.mean_mae == trials.mean_mae.min()
        and best.val_mae <= 1.1 * best.baseline_mae
    )


def test_tuned_params_beat_baseline_when_trained_on_20_000_games(
    spark, results, large_dir, tmp_path
):
    fits = {}
    for name, (target, family) in SEARCHES.items():
        best_params = (
            results[name]
            .query("is_best")[["trees", "depth", "rate"]]
            .to_dict("records")[0]
        )
        fits[target, name] = Fit(
            target, replace(family.grids[target][0], **best_params)
        )
    write_features(
        load(spark, large_dir, GAME_LOGS), load(spark, large_dir, SHOTS), str(tmp_path)
    )
    data = read_model_data(spark, str(tmp_path))
    latest_first_df = data.split("train").orderBy(
        "game_date", "game_id", "player_id", ascending=False
    )
    models = TreeTrainer(latest_first_df.limit(20_000), FEATURES).fit_all(fits)
    metrics = measure(data.split("val"), build_baseline_models() | models)
    for (target, name), model in models.items():
        assert metrics[target, name, "val"].mae < metrics[target, BASELINE, "val"].mae
        assert (
            model.partitions == partitions_for(20_000)
            and max(model.leaf_counts()) <= 32
        )


def test_blend_mae_does_not_exceed_weighted_member_mae(results):
    blends = results["blend_search"]
    weighted_mae = sum(
        blends[f"w_{member}"] * blends[f"{member}_mae"] for member in BLEND_MEMBERS
    )
    assert (blends.val_mae <= weighted_mae).all() and (
        blends.val_mae < blends.baseline_mae
    ).all()
    assert (
        blends.val_mae[blends.is_best].tolist() == [blends.val_mae.min()]
        and len(blends) == 4
    )


def test_most_important_feature_is_derived_from_target_history(results):
    importances = results["tree_importance"]
    assert importances.groupby("target").importance.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    assert importances[
        importances.feature == "is_season_opener"
    ].importance.tolist() == [0, 0, 0]
    for top in importances[importances["rank"] == 1].itertuples():
        assert top.feature.startswith(top.target)


def test_every_stage_writes_rows(results):
    stages = results["run_all_stages"]
    assert (
        stages.stage_order.tolist() == list(range(1, 8)) and (stages.n_rows > 0).all()
    )
    assert stages.n_rows.tolist()[3:6] == [27, 81, 18]
