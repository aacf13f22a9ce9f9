"""Feature selection: find redundant and uninformative features, and validate dropping them.

Selection statistics are computed on the training split. Results have one record per feature or
feature pair.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, product
from math import copysign

from formcast.models.comparison import (
    safe_difference,
    argmin_error,
    rank_by_magnitude,
    fit_sweep_models,
)
from formcast.models.data import ModelData, NoTrainingGamesError
from formcast.models.linear import PREFERRED_PENALTIES, PENALTY_GRID, fit_linear
from formcast.models.scoring import measure
from formcast.operators.correlation import spearman_correlations
from formcast.operators.frames import Record
from formcast.session import limit_codegen_method_size
from formcast.settings import TARGETS

REDUNDANT_CORRELATION = 0.95
WEAK_CORRELATION = 0.05
NEAR_ZERO_WEIGHT = 0.01
MAX_ERROR_CHANGE = 0.02
TOP_FEATURES = 20
WEIGHT_TIE_TOLERANCE = 5e-9

MATRIX_SCHEMA = "feature_1 string, feature_2 string, correlation double"
PAIR_SCHEMA = """
    feature_1 string, feature_2 string, correlation double, rank int, pairs_1 int, pairs_2 int"""
REDUNDANCY_SCHEMA = "feature string, pairs int, rank int"
CORRELATION_SCHEMA = """
    target string, feature string, pearson double, spearman double, pearson_rank int,
    spearman_rank int, is_weak boolean"""
COEFFICIENT_SCHEMA = """
    target string, feature string, coefficient double, intercept double, rank int,
    max_abs_coef double, near_zero boolean"""
DECISION_SCHEMA = """
    feature string, max_abs_corr double, max_abs_coef double, kept boolean, reason string,
    partner string"""
VERDICT_SCHEMA = """
    target string, n_kept int, full_mae double, reduced_mae double, difference double,
    accepted boolean, all_accepted boolean"""


def correlation_matrix(data: ModelData) -> list[Record]:
    """Return Pearson's r for every ordered pair of features, or None if either is constant."""
    return [
        {
            "feature_1": a,
            "feature_2": b,
            "correlation": data.train_moments.correlation(a, b),
        }
        for a, b in product(data.features, repeat=2)
    ]


def find_redundant_pairs(data: ModelData) -> list[Record]:
    """Return highly correlated feature pairs, strongest first, with each feature's pair count.

    The result is empty if there are no training games.
    """
    try:
        moments = data.train_moments
    except NoTrainingGamesError:
        return []
    correlations = {
        pair: r
        for pair in combinations(data.features, 2)
        if abs(r := moments.correlation(*pair) or 0) > REDUNDANT_CORRELATION
    }
    pair_counts = Counter(feature for pair in correlations for feature in pair)
    ranks = rank_by_magnitude(list(correlations.values()))
    return [
        {
            "feature_1": first,
            "feature_2": second,
            "correlation": correlations[first, second],
            "rank": rank,
            "pairs_1": pair_counts[first],
            "pairs_2": pair_counts[second],
        }
        for rank, (first, second) in sorted(zip(ranks, correlations, strict=True))
    ]


def count_redundant_pairs(data: ModelData, top_n: int = 10) -> list[Record]:
    """Return the ``top_n`` features by redundant pair count. Ties keep the feature order."""
    pairs = find_redundant_pairs(data)
    pair_counts = Counter(
        pair[field] for pair in pairs for field in ("feature_1", "feature_2")
    )
    ranked_features = sorted(
        pair_counts, key=lambda name: (-pair_counts[name], data.features.index(name))
    )
    return [
        {"feature": feature, "pairs": pair_counts[feature], "rank": rank}
        for rank, feature in enumerate(ranked_features[:top_n], 1)
    ]


def max_abs_target_correlation(data: ModelData, feature: str) -> float | None:
    """Return a feature's largest absolute Pearson's r with any target, or None if undefined."""
    correlations = (
        data.train_moments.correlation(feature, target) for target in TARGETS
    )
    return max((abs(r) for r in correlations if r is not None), default=None)


def _is_weak_correlation(max_abs_corr: float | None) -> bool:
    return max_abs_corr is not None and max_abs_corr < WEAK_CORRELATION


def target_correlations(data: ModelData) -> list[Record]:
    """Compute Pearson and Spearman correlations per feature and target, ranking the strongest."""
    with limit_codegen_method_size(data.spark):
        spearman_rows = spearman_correlations(
            data.split("train"), data.features, TARGETS
        ).collect()
    rho = {(row.target, row.feature): row.spearman for row in spearman_rows}
    records = []
    for target in TARGETS:
        columns = {
            "pearson": [
                data.train_moments.correlation(name, target) for name in data.features
            ],
            "spearman": [rho[target, name] for name in data.features],
        }
        for method in ("pearson", "spearman"):
            columns[f"{method}_rank"] = rank_by_magnitude(columns[method], TOP_FEATURES)
        records += [
            {
                "target": target,
                "feature": feature,
                **{name: values[i] for name, values in columns.items()},
                "is_weak": _is_weak_correlation(
                    max_abs_target_correlation(data, feature)
                ),
            }
            for i, feature in enumerate(data.features)
        ]
    return records


def build_coefficient_table(data: ModelData) -> list[Record]:
    """Fit each target with ``PREFERRED_PENALTIES`` and rank its coefficients by magnitude."""
    models = {
        t: fit_linear(data.train_moments, data.features, t, PREFERRED_PENALTIES[t])
        for t in TARGETS
    }
    weights = {
        target: _snap_near_ties(model.weights) for target, model in models.items()
    }
    max_abs_coefs = [
        max(map(abs, per_target)) for per_target in zip(*weights.values(), strict=True)
    ]
    return [
        {
            "target": target,
            "feature": data.features[i],
            "coefficient": weights[target][i],
            "intercept": model.intercept,
            "rank": rank,
            "max_abs_coef": max_abs_coefs[i],
            "near_zero": max_abs_coefs[i] < NEAR_ZERO_WEIGHT,
        }
        for target, model in models.items()
        for i, rank in enumerate(rank_by_magnitude(weights[target]))
    ]


def _snap_near_ties(weights: Sequence[float]) -> list[float]:
    """Equalise magnitudes that differ only by floating-point noise, as for duplicate features."""
    magnitudes = sorted(map(abs, weights))
    return [
        copysign(magnitudes[bisect_left(magnitudes, abs(w) - WEIGHT_TIE_TOLERANCE)], w)
        for w in weights
    ]


def decide_feature_pruning(data: ModelData) -> list[Record]:
    """Return a keep or drop decision for each feature, in order, with the reason for any drop.

    In each redundant pair, the feature with the smaller maximum absolute coefficient is dropped,
    even if the other is dropped too. The remaining features are dropped if they are weakly
    correlated with every target and have near-zero coefficients.
    """
    max_abs_coefs = {
        record["feature"]: record["max_abs_coef"]
        for record in build_coefficient_table(data)
    }
    redundant_with: dict[str, str] = {}
    for pair in find_redundant_pairs(data):
        weaker, stronger = sorted(
            (pair["feature_2"], pair["feature_1"]), key=max_abs_coefs.get
        )
        redundant_with.setdefault(weaker, stronger)

    decisions = []
    for feature in data.features:
        max_abs_corr = max_abs_target_correlation(data, feature)
        reason = None
        if feature in redundant_with:
            reason = "redundant"
        elif (
            _is_weak_correlation(max_abs_corr)
            and max_abs_coefs[feature] < NEAR_ZERO_WEIGHT
        ):
            reason = "weak"
        decisions.append(
            {
                "feature": feature,
                "max_abs_corr": max_abs_corr,
                "max_abs_coef": max_abs_coefs[feature],
                "kept": reason is None,
                "reason": reason,
                "partner": redundant_with.get(feature),
            }
        )
    return decisions


def validate_pruning(data: ModelData, selected_features: Sequence[str]) -> list[Record]:
    """Refit each target on ``selected_features`` and check the change in validation MAE.

    A refit is accepted if it is within ``MAX_ERROR_CHANGE`` of the best model on all features.
    """
    reduced_models = {
        (target, "reduced"): fit_linear(
            data.train_moments, selected_features, target, penalty
        )
        for target, penalty in PREFERRED_PENALTIES.items()
    }
    results = measure(data.split("val"), fit_sweep_models(data) | reduced_models)
    records = []
    for target in TARGETS:
        val_maes = [
            results[target, penalty.name, "val"].mae for penalty in PENALTY_GRID
        ]
        full_mae = val_maes[argmin_error(val_maes)]
        reduced_mae = results[target, "reduced", "val"].mae
        mae_delta = safe_difference(reduced_mae, full_mae)
        records.append(
            {
                "target": target,
                "n_kept": len(selected_features),
                "full_mae": full_mae,
                "reduced_mae": reduced_mae,
                "difference": mae_delta,
                "accepted": mae_delta is not None and abs(mae_delta) < MAX_ERROR_CHANGE,
            }
        )
    all_accepted = all(record["accepted"] for record in records)
    return [{**record, "all_accepted": all_accepted} for record in records]
