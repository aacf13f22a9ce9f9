"""Test the linear model jobs against NumPy and pandas on the DuckDB-built feature table."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from formcast.features.table import FEATURES
from formcast.models import backtest, comparison, selection
from formcast.models.data import ModelData
from formcast.models.linear import PREFERRED_PENALTIES, PREFERRED_RIDGE_PENALTIES
from formcast.models.scoring import score_models
from formcast.plans import feature_groups, player_models
from formcast.queries import sql, training
from formcast.session import run_concurrently
from formcast.settings import TARGETS, SplitDates
from formcast.sources.schemas import GAME_LOGS, TEAM_GAMES
from formcast.sources.tables import load
from tests.helpers import run_sql

COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def games(data_dir):
    table = run_sql(sql.load_statement("build_features"), data_dir).to_pandas()
    return table[table.include_in_training == 1].dropna(subset=[*FEATURES, *TARGETS])


@pytest.fixture(scope="module")
def train(games):
    return games[games.game_date < date(2023, 4, 1)]


@pytest.fixture(scope="module")
def val(games):
    return games[games.game_date.between(date(2023, 4, 1), date(2023, 12, 31))]


def reference_ridge_forecasts(train_df, test_df, target, alpha, columns=COLUMNS):
    """Return ridge forecasts, solved as least squares on the penalty-augmented design matrix."""
    x = train_df[columns].to_numpy(float)
    y = train_df[target].to_numpy(float)
    design = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(len(columns))])
    response = np.concatenate([y - y.mean(), np.zeros(len(columns))])
    weights = np.linalg.lstsq(design, response, rcond=1e-11)[0]
    return (test_df[columns].to_numpy(float) - x.mean(axis=0)) @ weights + y.mean()


def mae(forecasts, df, target):
    return np.abs(forecasts - df[target]).mean()


def test_scores_all_models_in_one_python_udf_pass(model_data, capsys):
    score_models(
        model_data.split("val"), comparison.fit_sweep_models(model_data), ["game_id"]
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_backtest_trains_only_on_games_before_each_season(model_data, games):
    records = backtest.backtest_by_season(model_data)
    season_starts = games.groupby("season_id").game_date.min()
    expected = [
        season
        for season, start in season_starts.items()
        if (games.game_date < start).sum() > 81
    ]
    assert [record["season_id"] for record in records[::3]] == expected
    for record in records:
        target = record["target"]
        season_df = games[games.season_id == record["season_id"]]
        train_df = games[games.game_date < season_df.game_date.min()]
        forecasts = reference_ridge_forecasts(
            train_df, season_df, target, PREFERRED_RIDGE_PENALTIES[target].alpha
        )
        assert (record["fit_rows"], record["test_rows"]) == (
            len(train_df),
            len(season_df),
        )
        assert record["model_mae"] == pytest.approx(
            mae(forecasts, season_df, target), rel=1e-8
        )
        recent_mean = season_df[f"{target}_last_5"]
        assert record["baseline_mae"] == pytest.approx(
            mae(recent_mean, season_df, target)
        )


def test_coefficient_table_satisfies_lasso_optimality_conditions(model_data, train):
    coefficients = pd.DataFrame(selection.build_coefficient_table(model_data))
    x = train[COLUMNS].to_numpy(float)
    for target, target_df in coefficients.groupby("target"):
        w = target_df.coefficient.to_numpy()
        alpha = PREFERRED_PENALTIES[target].alpha
        residuals = train[target].to_numpy() - x @ w - target_df.intercept.iloc[0]
        neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(x)
        assert residuals.mean() == pytest.approx(0, abs=1e-5)
        assert np.abs(neg_gradient).max() <= alpha + 1e-5
        assert neg_gradient[w != 0] == pytest.approx(
            alpha * np.sign(w[w != 0]), abs=1e-5
        )
        expected_ranks = target_df.coefficient.abs().rank(
            method="first", ascending=False
        )
        assert target_df["rank"].tolist() == expected_ranks.tolist()
    assert (
        coefficients[coefficients.feature == "is_season_opener"]
        .max_abs_coef.eq(0)
        .all()
    )


def test_feature_correlations_match_pandas(model_data, train):
    expected = train[COLUMNS].corr()
    matrix = pd.DataFrame(
        selection.correlation_matrix(model_data)
    ).correlation.to_numpy()
    assert matrix == pytest.approx(expected.to_numpy().ravel(), abs=1e-9, nan_ok=True)

    pairs = pd.DataFrame(selection.find_redundant_pairs(model_data))
    above_threshold = np.argwhere(np.triu(expected.abs().to_numpy() > 0.95, 1))
    actual_pairs = set(zip(pairs.feature_1, pairs.feature_2, strict=True))
    assert actual_pairs == {(FEATURES[i], FEATURES[j]) for i, j in above_threshold}
    assert pairs.feature_2[:2].tolist() == ["recent_min_avg", "days_norm"]
    occurrences = pd.concat([pairs.feature_1, pairs.feature_2]).value_counts()
    assert pairs.pairs_2.tolist() == occurrences[pairs.feature_2].tolist()
    pair_counts = pd.DataFrame(selection.count_redundant_pairs(model_data))
    assert (
        pair_counts.pairs.tolist()
        == occurrences[pair_counts.feature].tolist()
        == list(occurrences[:10])
    )


def test_target_correlations_match_pandas(model_data, train):
    result = pd.DataFrame(selection.target_correlations(model_data))
    values = train[[*FEATURES, *TARGETS]]
    expected = {"pearson": values.corr(), "spearman": values.round(9).rank().corr()}
    is_weak = expected["pearson"].loc[COLUMNS, list(TARGETS)].abs().max(axis=1) < 0.05
    for target, target_df in result.groupby("target"):
        assert target_df.is_weak.tolist() == is_weak.tolist()
        for method, matrix in expected.items():
            expected_corr = matrix.loc[COLUMNS, target]
            assert target_df[method].tolist() == pytest.approx(
                expected_corr.tolist(), abs=1e-9, nan_ok=True
            )
            ranked = target_df.dropna(subset=f"{method}_rank").sort_values(
                f"{method}_rank"
            )
            assert (
                ranked.feature.tolist()
                == expected_corr.abs().round(9).nlargest(20).index.tolist()
            )


def test_feature_groups_are_compared_on_the_same_games(spark, data_dir, train, val):
    actual = training.compare_feature_groups(spark, data_dir).toPandas()
    actual = actual[actual.target == "pts"].set_index("feature_set")
    feature_counts = {
        "standard": 81,
        "no_shots": 61,
        "no_trends": 74,
        "with_efficiency": 88,
    }
    feature_counts |= {"with_matchups": 87, "with_opponent": 84, "with_all": 97}
    assert actual.n_features.to_dict() == feature_counts

    join_key = ["player_id", "game_id"]
    for name in ("efficiency_rates", "matchup_history", "opponent_context"):
        extra_df = (
            run_sql(sql.load_statement(name), data_dir).to_pandas().set_index(join_key)
        )
        train, val = (
            df.join(extra_df.select_dtypes(float), on=join_key) for df in (train, val)
        )
    added_columns = list(train.columns[-16:])
    train, val = (df.fillna(train[added_columns].mean()) for df in (train, val))
    for name, columns in {
        "with_all": COLUMNS + added_columns,
        "no_shots": COLUMNS[:-20],
    }.items():
        for metric, df in {"train_mae": train, "val_mae": val}.items():
            forecasts = reference_ridge_forecasts(train, df, "pts", 10, columns)
            assert actual.loc[name, metric] == pytest.approx(mae(forecasts, df, "pts"))


def test_top_players_by_minutes_get_optimal_per_player_models(
    model_data, data_dir, games, train, tmp_path
):
    logs = load(model_data.spark, data_dir, GAME_LOGS)
    scored = player_models.train_player_models(
        model_data, logs, str(tmp_path), 60
    ).toPandas()
    train_minutes = (
        logs.select("player_id", "game_id", "minutes")
        .distinct()
        .toPandas()
        .merge(train)
    )
    top_player_ids = train_minutes.groupby("player_id").minutes.sum().nlargest(60).index
    assert len(scored) == 3 * (games.game_date >= date(2024, 1, 1)).sum()
    assert (scored.scope == "player").equals(scored.player_id.isin(top_player_ids))
    shared = scored[(scored.scope == "shared") & (scored.target == "reb")]
    ols_objective = (
        (reference_ridge_forecasts(train, train, "reb", 0) - train.reb) ** 2
    ).mean() / 2
    assert (
        shared.predicted.equals(shared.shared_predicted)
        and shared.fit_rows.eq(len(train)).all()
    )
    assert shared.objective.unique().tolist() == pytest.approx([ols_objective])

    for model in pd.read_parquet(tmp_path / "player_models").itertuples():
        player_df = train[train.player_id == model.player_id]
        x = player_df[list(model.features)].to_numpy(float)
        residuals = (
            player_df[model.target].to_numpy(float)
            - x @ model.weights
            - model.intercept
        )
        neg_gradient = x.T @ residuals / len(player_df)
        is_nonzero = model.weights != 0
        assert np.abs(neg_gradient).max() < 1 + 1e-5
        assert neg_gradient[is_nonzero] == pytest.approx(
            np.sign(model.weights[is_nonzero]), abs=1e-5
        )
        penalty = np.abs(model.weights).sum()
        assert model.objective == pytest.approx((residuals**2).mean() / 2 + penalty)
        predictions = scored[
            (scored.player_id == model.player_id) & (scored.target == model.target)
        ]
        x = predictions.merge(games, on=["player_id", "game_id"])[COLUMNS].to_numpy(
            float
        )
        assert predictions.predicted.tolist() == pytest.approx(
            x @ model.weights + model.intercept
        )


def test_comparisons_are_empty_without_training_data(model_data, data_dir, tmp_path):
    data = ModelData(
        model_data.rows, FEATURES, SplitDates(date(2000, 1, 1), date(2020, 1, 1))
    )
    logs, teams = (
        load(data.spark, data_dir, table) for table in (GAME_LOGS, TEAM_GAMES)
    )
    assert (
        selection.find_redundant_pairs(data)
        == selection.count_redundant_pairs(data)
        == []
    )
    assert player_models.train_player_models(
        data, logs, f"{tmp_path}/players"
    ).isEmpty()
    assert feature_groups.compare_feature_groups(
        data, logs, teams, f"{tmp_path}/groups"
    ).isEmpty()


def test_training_queries_run_on_dirty_data(spark, league_dir):
    expected_counts = {
        training.train_linear_models: 27,
        training.goal_scorecard: 9,
        training.coefficient_table: 243,
        training.validate_pruning: 3,
        training.compare_feature_groups: 21,
        training.ridge_forecast_next_games: len(
            run_sql(sql.load_statement("forecast_next_games"), league_dir)
        ),
    }
    actual_counts = run_concurrently(
        spark, lambda query: query(spark, league_dir).count(), expected_counts
    )
    assert actual_counts == list(expected_counts.values())


def test_goal_tiers_are_evaluated_independently():
    tiers = comparison.build_goal_scorecard("reb", mae=2.0, baseline_mae=2.0)
    assert [tier["goal_met"] for tier in tiers] == [False, True, False]
    assert not tiers[0]["beats_baseline"]
    assert comparison.summarize_goals("reb", None, None) == {
        "beats_baseline": None,
        "tiers_met": [],
    }
