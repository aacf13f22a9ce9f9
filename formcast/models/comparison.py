"""Compare models against each other, the baseline and the error goals.

Results have one record per model, so they are returned as plain lists. An error metric is None
when there were no games to evaluate, and None propagates to every value derived from it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from formcast.functions.numbers import DECIMALS
from formcast.models.boosting import TreeModel
from formcast.models.data import ModelData
from formcast.models.linear import PENALTY_GRID, LinearModel, fit_linear
from formcast.models.scoring import (
    BASELINE,
    Blend,
    CandidateModels,
    build_baseline_models,
    measure,
)
from formcast.operators.frames import Record
from formcast.settings import ERROR_GOALS, TARGETS

# Weights of the lasso, sampled-tree and capped-tree models in each candidate blend.
BLEND_MEMBERS = ("lasso", "sampled", "capped")
BLEND_WEIGHTS = {
    "equal": (1 / 3, 1 / 3, 1 / 3),
    "tree_focus": (0.2, 0.4, 0.4),
    "best_model_focus": (0.1, 0.45, 0.45),
    "linear_boost": (0.3, 0.35, 0.35),
}

SWEEP_SCHEMA = """
    target string, model string, train_mae double, train_rmse double, train_r2 double,
    val_mae double, val_rmse double, val_r2 double, baseline_mae double, gain_pct double,
    is_best boolean"""
SCORECARD_SCHEMA = """
    target string, tier int, goal double, model_mae double, baseline_mae double, gain_pct double,
    beats_baseline boolean, gap double, goal_met boolean"""
BLEND_SCHEMA = """
    blend string, w_lasso double, w_sampled double, w_capped double, val_mae double,
    lasso_mae double, sampled_mae double, capped_mae double, baseline_mae double,
    is_best boolean"""
LEADERBOARD_SCHEMA = """
    target string, model string, n_test bigint, val_mae double, test_mae double, test_rmse double,
    test_r2 double, gap double, gap_pct double, gain_pct double, rank int, published boolean"""
IMPORTANCE_SCHEMA = "target string, feature string, importance double, rank int"


def safe_difference(value: float | None, base: float | None) -> float | None:
    return None if value is None or base is None else value - base


def safe_percent(numerator: float | None, denominator: float | None) -> float | None:
    return (
        None if numerator is None or not denominator else 100 * numerator / denominator
    )


def gain_pct(mae: float | None, baseline_mae: float | None) -> float | None:
    """Return the percentage reduction in MAE relative to the baseline."""
    return safe_percent(safe_difference(baseline_mae, mae), baseline_mae)


def argmin_error(errors: Sequence[float | None]) -> int:
    """Return the index of the lowest error, taking the first on ties or if all are None."""
    return min(range(len(errors)), key=lambda i: _error_sort_key(errors[i]))


def _error_sort_key(error: float | None) -> float:
    return math.inf if error is None else error


def rank_by_magnitude(
    values: Sequence[float | None], top_n: int | None = None
) -> list[int | None]:
    """Return each value's 1-based rank by descending magnitude. Ties keep their input order.

    The rank is None for None values and for values outside the ``top_n``.
    """
    non_null_indices = [i for i, value in enumerate(values) if value is not None]
    sorted_indices = sorted(
        non_null_indices, key=lambda i: -round(abs(values[i]), DECIMALS)
    )[:top_n]
    ranks = {i: rank for rank, i in enumerate(sorted_indices, 1)}
    return [ranks.get(i) for i in range(len(values))]


def fit_sweep_models(data: ModelData) -> dict[tuple[str, str], LinearModel]:
    """Fit a linear model on the training split for each target and penalty in ``PENALTY_GRID``."""
    return {
        (target, penalty.name): fit_linear(
            data.train_moments, data.features, target, penalty
        )
        for target in TARGETS
        for penalty in PENALTY_GRID
    }


def evaluate_linear_sweep(data: ModelData) -> list[Record]:
    """Compute training and validation metrics for all 27 sweep models in two scans."""
    results = measure(
        data.split("train", "val"), build_baseline_models() | fit_sweep_models(data)
    )
    records = []
    for target in TARGETS:
        baseline_mae = results[target, BASELINE, "val"].mae
        val_maes = [
            results[target, penalty.name, "val"].mae for penalty in PENALTY_GRID
        ]
        for i, penalty in enumerate(PENALTY_GRID):
            metrics = {
                f"{split}_{metric}": getattr(
                    results[target, penalty.name, split], metric
                )
                for split in ("train", "val")
                for metric in ("mae", "rmse", "r2")
            }
            records.append(
                {
                    "target": target,
                    "model": penalty.name,
                    **metrics,
                    "baseline_mae": baseline_mae,
                    "gain_pct": gain_pct(val_maes[i], baseline_mae),
                    "is_best": i == argmin_error(val_maes),
                }
            )
    return records


def build_goal_scorecard(
    target: str, mae: float | None, baseline_mae: float | None
) -> list[Record]:
    """Return one record per tier of the target's ``ERROR_GOALS``, each evaluated independently."""
    improvement = safe_difference(baseline_mae, mae)
    return [
        {
            "target": target,
            "tier": tier,
            "goal": goal,
            "model_mae": mae,
            "baseline_mae": baseline_mae,
            "gain_pct": gain_pct(mae, baseline_mae),
            "beats_baseline": None if improvement is None else improvement > 0,
            "gap": safe_difference(mae, goal),
            "goal_met": None if mae is None else mae <= goal,
        }
        for tier, goal in enumerate(ERROR_GOALS[target], 1)
    ]


def summarize_goals(
    target: str, mae: float | None, baseline_mae: float | None
) -> Record:
    """Summarise the output of ``build_goal_scorecard`` for manifests."""
    tiers = build_goal_scorecard(target, mae, baseline_mae)
    return {
        "beats_baseline": tiers[0]["beats_baseline"],
        "tiers_met": [tier["tier"] for tier in tiers if tier["goal_met"]],
    }


def blend_search(
    data: ModelData, target: str, members: tuple[LinearModel, TreeModel, TreeModel]
) -> tuple[list[Record], Blend]:
    """Return the validation MAE of each candidate blend and its members, and the best blend."""
    blends = {name: Blend(members, weights) for name, weights in BLEND_WEIGHTS.items()}
    models_by_name = {**dict(zip(BLEND_MEMBERS, members, strict=True)), **blends}
    candidates = build_baseline_models([target]) | {
        (target, name): model for name, model in models_by_name.items()
    }
    results = measure(data.split("val"), candidates)
    mae = {name: results[target, name, "val"].mae for _, name in candidates}
    best_name = list(blends)[argmin_error([mae[name] for name in blends])]
    records = [
        {
            "blend": name,
            **{
                f"w_{m}": weight
                for m, weight in zip(BLEND_MEMBERS, blend.weights, strict=True)
            },
            "val_mae": mae[name],
            **{f"{member}_mae": mae[member] for member in (*BLEND_MEMBERS, BASELINE)},
            "is_best": name == best_name,
        }
        for name, blend in blends.items()
    ]
    return records, blends[best_name]


def build_leaderboard(
    data: ModelData, models: CandidateModels, select_on: str = "test"
) -> list[Record]:
    """Rank ``models`` and the baseline per target by test MAE, and mark one as ``published``.

    The published model has the lowest MAE on the ``select_on`` split. Selecting on ``val`` keeps
    its test MAE an unbiased estimate.
    """
    results = measure(data.split("val", "test"), {**build_baseline_models(), **models})
    records = []
    for target in TARGETS:
        names = sorted(name for model_target, name in models if model_target == target)
        best_name = names[
            argmin_error([results[target, name, select_on].mae for name in names])
        ]
        test_results = {
            name: results[target, name, "test"] for name in (BASELINE, *names)
        }
        ranked = sorted(
            test_results.items(),
            key=lambda item: (_error_sort_key(item[1].mae), item[0]),
        )
        for rank, (name, test_metrics) in enumerate(ranked, 1):
            val_mae = results[target, name, "val"].mae
            gap = safe_difference(test_metrics.mae, val_mae)
            records.append(
                {
                    "target": target,
                    "model": name,
                    "n_test": test_metrics.n,
                    "val_mae": val_mae,
                    "test_mae": test_metrics.mae,
                    "test_rmse": test_metrics.rmse,
                    "test_r2": test_metrics.r2,
                    "gap": gap,
                    "gap_pct": safe_percent(gap, val_mae),
                    "gain_pct": gain_pct(test_metrics.mae, test_results[BASELINE].mae),
                    "rank": rank,
                    "published": name == best_name,
                }
            )
    return records


def tree_importance(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> list[Record]:
    """Rank the features of each target's boosted model by importance (share of total gain)."""
    records = []
    for target, model in models.items():
        importances = dict(zip(model.features, model.importances(spark), strict=True))
        ranked = sorted(importances.items(), key=lambda item: -item[1])
        records += [
            {
                "target": target,
                "feature": feature,
                "importance": importance,
                "rank": rank,
            }
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]
    return records
