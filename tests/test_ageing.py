"""Test feature drift and recency weighting against NumPy references and synthetic concept drift."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from formcast.models.data import ModelData
from formcast.models.linear import fit_linear, ridge
from formcast.models.recency import MonthlyMoments
from formcast.models.store import load_model
from formcast.operators.drift import MIN_BIN_PROPORTION, measure_distribution_shift
from formcast.plans import ageing
from formcast.session import session_settings
from formcast.settings import SplitDates
from tests.helpers import FORCE_SKEW_SPLIT_CONF, make_df, shuffled_rows
from tests.planted import FEATURES

EMPTY_TRAIN_SPLITS = SplitDates(date(2000, 1, 1), date(2024, 1, 1))


def reference_drift_metrics(before, after, bins=10):
    """Compute sample sizes, means, the KS statistic and PSI by brute-force pairwise comparison."""
    ks = max(abs((before <= x).mean() - (after <= x).mean()) for x in [*before, *after])

    def bin_proportions(values):
        ranks = np.array([(before < x).sum() + (before <= x).sum() for x in values])
        bin_indices = np.minimum(ranks * bins // (2 * len(before)), bins - 1)
        return np.maximum(
            np.bincount(bin_indices, minlength=bins) / len(values), MIN_BIN_PROPORTION
        )

    psi = (
        (bin_proportions(after) - bin_proportions(before))
        * np.log(bin_proportions(after) / bin_proportions(before))
    ).sum()
    return [len(before), len(after), before.mean(), after.mean(), ks, psi]


def as_model_data(spark, games, dates=SplitDates()):
    return ModelData(spark.createDataFrame(pa.table(games)), FEATURES, dates)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SKEW_SPLIT_CONF], ids=["whole", "split_over_tasks"]
)
def test_drift_metrics_match_brute_force_reference(spark, settings):
    rng = np.random.default_rng(1)
    is_late = np.arange(500) >= 300
    columns = {
        "moved": rng.normal(size=500) + is_late,
        "tied": rng.poisson(2 + is_late),
        "rare": (rng.random(500) < 0.03 + 0.1 * is_late).astype(int),
    }
    df = spark.createDataFrame(pa.table({"late": is_late, **columns}))
    with session_settings(spark, settings):
        actual = measure_distribution_shift(df, list(columns), "late").collect()
    assert {name: metrics for name, *metrics in actual} == {
        name: pytest.approx(reference_drift_metrics(values[~is_late], values[is_late]))
        for name, values in columns.items()
    }


def test_drift_metrics_handle_constant_null_and_non_finite_values(spark):
    schema = "late boolean, same double, fell double, gone double, blank double"
    rows = [
        (False, 0.3, 5.0, 1.0, None),
        (False, math.nan, 5.0, 3.0, None),
        (True, 0.1 + 0.2, 4.0, math.inf, None),
        (None, 9.0, 9.0, 9.0, 9.0),
    ]
    df = make_df(spark, schema, rows)
    actual = measure_distribution_shift(df, df.columns[1:], "late").collect()
    disjoint_psi = 2 * (1 - MIN_BIN_PROPORTION) * math.log(1 / MIN_BIN_PROPORTION)
    assert {name: metrics for name, *metrics in actual} == {
        "same": pytest.approx([1, 1, 0.3, 0.3, 0, 0]),
        "fell": pytest.approx([2, 1, 5, 4, 1, disjoint_psi]),
        "gone": [2, 0, 2, None, None, None],
    }
    assert measure_distribution_shift(
        make_df(spark, schema, []), ["same"], "late"
    ).isEmpty()


def test_drift_metrics_avoid_shuffling_one_row_per_value(spark):
    df = spark.range(5000).selectExpr("id AS rising", "id >= 2500 AS late")
    with shuffled_rows(spark) as shuffle_counts:
        (actual,) = measure_distribution_shift(df, ["rising"], "late").collect()
    assert actual[:6] == ("rising", 2500, 2500, 1249.5, 3749.5, 1)
    assert 0 < sum(shuffle_counts) < 1000


def test_only_drifted_feature_is_flagged(spark, games, tmp_path):
    drifted_games = games.assign(
        noise=games.noise + (games.game_date >= date(2024, 1, 1))
    )
    report_df = ageing.write_feature_drift(
        as_model_data(spark, drifted_games), f"{tmp_path}/drift"
    )
    shift_by_feature = dict(report_df.select("feature", "shift").collect())
    assert shift_by_feature == {
        "signal": "stable",
        "noise": "large",
        "constant": "stable",
    }


def test_weighted_ridge_matches_closed_form(data, games):
    train = games[games.game_date < data.dates.train_end]
    dates = pd.to_datetime(train.game_date).dt
    moments = MonthlyMoments.of(data)
    weights = 2 ** ((12 * (dates.year - 2022) + dates.month).to_numpy() / 4)
    weights /= weights.mean()
    x = np.column_stack([train.signal, train.noise, np.ones(len(train))])
    expected = np.linalg.solve(
        (x.T * weights) @ x + np.diag([7, 7, 0]), x.T * weights @ train.reb
    )
    model = fit_linear(moments.weighted(4), ["signal", "noise"], "reb", ridge(7))
    assert [*model.weights, model.intercept] == pytest.approx(expected)
    assert moments.effective_games(4) == pytest.approx(
        weights.sum() ** 2 / (weights**2).sum()
    )
    assert moments.weighted(None).products == pytest.approx(data.train_moments.products)
    assert moments.effective_games(1e-6) == pytest.approx(2 * 31)
    with pytest.raises(ValueError, match="positive"):
        moments.weights(0)


def test_short_half_life_performs_best_after_concept_drift(spark, games, tmp_path):
    drifted_games = games.assign(
        reb=games.reb.where(games.game_date < date(2023, 1, 1), 20 - games.reb)
    )
    trials_df = ageing.compare_recency_weights(
        as_model_data(spark, drifted_games), str(tmp_path), [1, 12]
    )
    reb_trials = trials_df.filter("target = 'reb'").orderBy("val_mae").collect()
    assert [(t.half_life_months, t.is_best) for t in reb_trials] == [
        (1, 1),
        (12, 0),
        (None, 0),
    ]
    assert reb_trials[0].gain_pct > 50 and reb_trials[-1].gain_pct == 0
    assert load_model(spark, f"{tmp_path}/reb").weights[0] < -5


def test_empty_training_set_yields_no_trials_and_null_shift(spark, games, tmp_path):
    data = as_model_data(spark, games, EMPTY_TRAIN_SPLITS)
    assert ageing.compare_recency_weights(data, f"{tmp_path}/recency").isEmpty()
    report_df = ageing.write_feature_drift(data, f"{tmp_path}/drift")
    assert {row.shift for row in report_df.collect()} == {None}
