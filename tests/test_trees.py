"""Test boosting, blending, publishing and evaluation on synthetic games with a known signal."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from formcast.models.boosting import (
    CAPPED_TREES,
    SAMPLED_TREES,
    BoostingParams,
    TreeTrainer,
)
from formcast.models.scoring import measure, score_models
from formcast.models.store import describe_model
from formcast.settings import TARGETS
from tests.helpers import column
from tests.planted import FEATURES, make_games_df


def test_preset_grid_sizes_and_effective_depths():
    assert [len(SAMPLED_TREES.grids[target]) for target in TARGETS] == [27, 8, 8]
    assert [len(CAPPED_TREES.grids[target]) for target in TARGETS] == [54, 8, 8]
    assert [
        BoostingParams(1, 7, 0.1, max_leaves=cap).levels for cap in (31, 63, None)
    ] == [5, 6, 7]


def test_each_tree_adds_learning_rate_times_mean_leaf_residual(data):
    trainer = TreeTrainer(data.split("train"), FEATURES)
    models = {
        ("reb", str(n)): trainer.fit("reb", BoostingParams(n, 1, rate=0.2))
        for n in (1, 2)
    }
    scored = score_models(data.split("train"), models, ["game_id"]).toPandas()
    forecasts = scored.pivot(
        index=["game_id", "actual"], columns="model", values="predicted"
    )
    residuals = forecasts.index.get_level_values("actual") - forecasts["1"]
    leaf_residuals = residuals.groupby(
        (forecasts["2"] - forecasts["1"]).round(9)
    ).mean()
    assert leaf_residuals.index.tolist() == pytest.approx(
        (0.2 * leaf_residuals).tolist()
    )


def test_model_is_independent_of_input_row_order(data):
    params = BoostingParams(3, 2, 0.5, row_share=0.8, feature_share=0.8)
    train_dfs = {
        "given": data.split("train"),
        "other": data.split("train").repartition(5, "noise"),
    }
    models = {
        ("pts", k): TreeTrainer(v, FEATURES).fit("pts", params)
        for k, v in train_dfs.items()
    }
    metrics = measure(data.split("val"), models)
    assert metrics["pts", "given", "val"] == metrics["pts", "other", "val"]


@pytest.mark.parametrize(
    ("cap", "most_leaves"), [(None, 128), (63, 64), (31, 32), (20, 16)]
)
def test_trees_grow_up_to_leaf_limit(spark, cap, most_leaves):
    train_df = make_games_df(spark, 4096).withColumns(
        {"pts": expr("100 * signal + 70 * noise")}
    )
    params = BoostingParams(3, 7, 0.1, max_leaves=cap, min_leaf_games=1)
    model = TreeTrainer(train_df, FEATURES).fit("pts", params)
    leaf_counts_df = model.nodes(spark).filter("feature < 0").groupBy("tree").count()
    assert column(leaf_counts_df, "count", "tree") == model.leaf_counts()
    assert most_leaves / 2 < describe_model(model)["grown_leaves"] <= most_leaves


def test_trees_subsample_rows_and_features(spark):
    trainer = TreeTrainer(make_games_df(spark, 4096), FEATURES)
    root_nodes = {
        fractions: trainer.fit("pts", BoostingParams(12, 1, 0.01, *fractions))
        .nodes(spark)
        .filter("node = 0")
        for fractions in ((1, 1), (0.8, 0.3))
    }
    unsampled, sampled = (df.toPandas() for df in root_nodes.values())
    assert set(unsampled.n_games) == {4096} and set(unsampled.feature) == {0}
    assert sampled.n_games.tolist() == pytest.approx([0.8 * 4096] * 12, rel=0.03)
    assert sampled.n_games.nunique() > 1 and sampled.feature.nunique() > 1


def test_importances_equal_normalized_mse_reduction(spark, games):
    step_data = games.assign(
        reb=10 * (games.signal > 0) + 6 * (games.noise > 0), split="train"
    )
    train_df = spark.createDataFrame(pa.table(step_data))
    trainer = TreeTrainer(train_df, FEATURES)
    models = {
        ("reb", str(n)): trainer.fit("reb", BoostingParams(n, 1, rate=0.2))
        for n in (1, 2)
    }
    metrics = measure(train_df, models)
    mse_by_round = [
        step_data.reb.var(ddof=0),
        *(metrics[*key, "train"].rmse ** 2 for key in models),
    ]
    mse_reduction = -np.diff(mse_by_round)
    assert models["reb", "2"].importances(spark) == pytest.approx(
        [*mse_reduction / mse_reduction.sum(), 0]
    )
