"""Tests for linear solvers on a design matrix with constant, duplicate and collinear columns."""

import numpy as np
import pytest

from formcast.models.linear import OLS, fit_linear, lasso, ridge
from formcast.operators.moments import Moments

FEATURES = (
    "a",
    "b",
    "wide",
    "copy_of_a",
    "on",
    "off",
    "constant",
    "wide_rescaled",
    "noise",
)


@pytest.fixture(
    params=[(400, 0), (400, 1), (6, 2)], ids=["tall", "another", "too_few_rows"]
)
def problem(request):
    n, seed = request.param
    rng = np.random.default_rng(seed)
    a, b, noise = rng.normal(size=(3, n))
    wide = rng.uniform(0, 300, n)
    on = np.arange(n) % 2
    x = np.column_stack(
        [a, a + 0.1 * b, wide, a, on, 1 - on, np.full(n, 0.1), wide / 300, noise]
    )
    y = 3 * a - b + 0.01 * wide + 2 * on + rng.normal(size=n)
    return x, y, Moments.of((*FEATURES, "y"), np.column_stack([x, y]))


def test_ols_returns_minimum_norm_solution(problem):
    x, y, moments = problem
    model = fit_linear(moments, FEATURES, "y", OLS)
    expected = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    assert model.weights == pytest.approx(expected, abs=1e-6)
    assert np.mean(x @ model.weights + model.intercept) == pytest.approx(y.mean())
    assert model.weights[FEATURES.index("constant")] == 0


@pytest.mark.parametrize("alpha", [0.01, 10])
def test_ridge_matches_closed_form_solution(problem, alpha):
    x, y, moments = problem
    centred = x - x.mean(axis=0)
    expected = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(len(FEATURES)), centred.T @ y
    )
    model = fit_linear(moments, FEATURES, "y", ridge(alpha))
    assert model.weights == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("alpha", [0.001, 0.1, 1, 1e6])
def test_lasso_satisfies_kkt_conditions(problem, alpha):
    x, y, moments = problem
    model = fit_linear(moments, FEATURES, "y", lasso(alpha))
    weights = np.array(model.weights)
    neg_gradient = x.T @ (y - x @ weights - model.intercept) / len(y)
    assert np.abs(neg_gradient).max() <= alpha + 1e-7
    assert neg_gradient[weights != 0] == pytest.approx(
        alpha * np.sign(weights[weights != 0]), abs=1e-7
    )
    weights_by_feature = dict(zip(FEATURES, weights, strict=True))
    assert weights_by_feature["a"] == pytest.approx(weights_by_feature["copy_of_a"])
    assert weights_by_feature["on"] == pytest.approx(-weights_by_feature["off"])


@pytest.mark.parametrize("penalty", [OLS, ridge(1), lasso(0.1)])
def test_single_row_yields_intercept_only_model(penalty):
    model = fit_linear(
        Moments.of(("x", "y"), np.array([[3.0, 8.0]])), ["x"], "y", penalty
    )
    assert (model.weights, model.intercept) == ((0,), 8)


def test_penalty_names():
    assert [p.name for p in (OLS, ridge(10.0), lasso(0.001))] == [
        "ols",
        "ridge_10",
        "lasso_0.001",
    ]
