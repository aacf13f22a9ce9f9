"""Least-squares, ridge and lasso models, solved from the moments of the training data.

Spark runs the single pass that scales with the number of games. The remaining problem has one
equation per feature. Features are not scaled and the intercept is not penalised.

The feature table is collinear by design: one-hot encodings keep every level, and some features
duplicate others. Among the equally good fits, the minimum-norm solution is returned, so weights
are reproducible and comparable across features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from formcast.operators.moments import Moments

# Correlation matrix eigenvalues below this are treated as exact linear dependencies.
RANK_TOLERANCE = 1e-10
GRADIENT_TOLERANCE = 1e-9
MAX_LASSO_STEPS = 5000


@dataclass(frozen=True)
class Penalty:
    """Regularisation type and strength, which determine the objective to minimise.

    With SSE the sum of squared errors over n games:
    ``ols``: SSE. ``ridge``: SSE + alpha * sum(w^2). ``lasso``: SSE / 2n + alpha * sum(|w|).
    """

    kind: Literal["ols", "ridge", "lasso"]
    alpha: float = 0.0

    @property
    def name(self) -> str:
        return "ols" if self.kind == "ols" else f"{self.kind}_{self.alpha:g}"


OLS = Penalty("ols")


def ridge(alpha: float) -> Penalty:
    return Penalty("ridge", alpha)


def lasso(alpha: float) -> Penalty:
    return Penalty("lasso", alpha)


PENALTY_GRID = (
    OLS,
    *map(ridge, (0.01, 0.1, 1, 10)),
    *map(lasso, (0.001, 0.01, 0.1, 1)),
)

# Per target: the preferred penalty for interpreting coefficients, and the best ridge penalty.
PREFERRED_PENALTIES = {"pts": lasso(0.01), "reb": OLS, "ast": lasso(0.001)}
PREFERRED_RIDGE_PENALTIES = {"pts": ridge(10), "reb": ridge(1), "ast": ridge(0.1)}


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0
    penalty: Penalty = OLS


def fit_linear(
    moments: Moments, features: Sequence[str], target: str, penalty: Penalty = OLS
) -> LinearModel:
    """Regress ``target`` on ``features``. Constant features get weight 0."""
    x_idx = moments.places(features)
    y_idx = moments.places([target])[0]
    non_constant = moments.varies[x_idx]
    covariance = (
        moments.products[np.ix_(x_idx[non_constant], x_idx[non_constant])] / moments.n
    )
    target_cov = moments.products[x_idx[non_constant], y_idx] / moments.n
    weights = np.zeros(len(x_idx))
    if penalty.kind == "lasso":
        weights[non_constant] = _solve_lasso(covariance, target_cov, penalty.alpha)
    else:
        weights[non_constant] = _solve_min_norm(
            covariance, target_cov, penalty.alpha / moments.n
        )
    intercept = moments.mean[y_idx] - moments.mean[x_idx] @ weights
    return LinearModel(
        tuple(features), tuple(weights.tolist()), float(intercept), penalty
    )


def objective(model: LinearModel, moments: Moments, target: str) -> float:
    """Return the training loss SSE / 2n + alpha * sum(|w|) of a lasso or least-squares model."""
    indices = moments.places([*model.features, target])
    weights = np.append(model.weights, -1)
    sse = weights @ moments.products[np.ix_(indices, indices)] @ weights
    penalty = model.penalty.alpha * np.abs(model.weights).sum()
    return float(sse / (2 * moments.n) + penalty)


def _solve_min_norm(
    covariance: np.ndarray, rhs: np.ndarray, l2_penalty: float = 0.0
) -> np.ndarray:
    """Return the minimum-norm solution w of (covariance + l2_penalty * I) w = rhs.

    Linear dependencies are detected on standardised features, so units cannot mask them.
    """
    scale = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    basis, _ = np.linalg.qr(
        eigenvectors[:, eigenvalues > RANK_TOLERANCE] * scale[:, None]
    )
    reduced_cov = basis.T @ covariance @ basis + l2_penalty * np.eye(basis.shape[1])
    return basis @ np.linalg.solve(reduced_cov, basis.T @ rhs)


def _solve_lasso(
    covariance: np.ndarray, target_cov: np.ndarray, alpha: float
) -> np.ndarray:
    """Solve the lasso with the active-set method of Osborne, Presnell and Turlach (2000)."""
    scale = np.sqrt(np.diag(covariance))
    jittered_cov = covariance + np.diag(scale**2) * RANK_TOLERANCE / 100
    weights = np.zeros(len(target_cov))
    signs = np.zeros(len(target_cov))
    for _ in range(MAX_LASSO_STEPS):
        active = signs != 0
        candidate = np.zeros(len(target_cov))
        candidate[active] = np.linalg.solve(
            jittered_cov[np.ix_(active, active)],
            target_cov[active] - alpha * signs[active],
        )
        flipped = np.flatnonzero(candidate * signs < 0)
        if flipped.size:
            # Step only until the first weight reaches 0, then remove it from the active set.
            step_sizes = weights[flipped] / (weights[flipped] - candidate[flipped])
            weights += step_sizes.min() * (candidate - weights)
            weights[flipped[step_sizes.argmin()]] = signs[
                flipped[step_sizes.argmin()]
            ] = 0
            continue
        weights = candidate
        neg_gradient = target_cov - jittered_cov @ weights
        kkt_violation = (np.abs(neg_gradient) - alpha) / scale
        if not (kkt_violation > GRADIENT_TOLERANCE).any():
            tied_signs = np.sign(neg_gradient) * (kkt_violation > -GRADIENT_TOLERANCE)
            return _equalize_collinear_weights(covariance, weights, tied_signs)
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    raise ArithmeticError(f"the lasso did not converge in {MAX_LASSO_STEPS} steps")


def _equalize_collinear_weights(
    covariance: np.ndarray, weights: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Distribute lasso weights evenly over collinear features, preserving the fit and ``signs``."""
    rhs = covariance @ weights
    active = signs != 0
    while active.any():
        candidate = np.zeros(len(weights))
        candidate[active] = _solve_min_norm(
            covariance[np.ix_(active, active)], rhs[active]
        )
        if (candidate * signs >= 0).all():
            same_fit = np.allclose(covariance @ candidate, rhs, rtol=1e-9, atol=1e-9)
            return candidate if same_fit else weights
        active[(candidate * signs).argmin()] = False
    return weights
