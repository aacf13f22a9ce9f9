"""Jobs that detect feature drift and evaluate recency weighting of training games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formcast.functions.literals import literal
from formcast.models.comparison import gain_pct, argmin_error
from formcast.models.data import ModelData, NoTrainingGamesError
from formcast.models.linear import PREFERRED_RIDGE_PENALTIES, fit_linear
from formcast.models.recency import MonthlyMoments
from formcast.models.scoring import measure
from formcast.models.store import save_model
from formcast.operators.drift import measure_distribution_shift
from formcast.operators.frames import Record, extend, from_records
from formcast.session import limit_codegen_method_size
from formcast.sources.outputs import write_table

# Conventional population stability index (PSI) thresholds for moderate and large shifts.
MODERATE_SHIFT = 0.1
LARGE_SHIFT = 0.25
HALF_LIVES_MONTHS = (48, 24, 12, 6, 3)

WEIGHTING_SCHEMA = """
    target string, half_life_months double, effective_games double, val_mae double,
    val_rmse double, gain_pct double, is_best boolean"""


def write_feature_drift(data: ModelData, path: str, split: str = "test") -> DataFrame:
    """Write each feature's drift between the training games and a later ``split``.

    ``shift`` is ``stable``, ``moderate`` or ``large``, or null if either split has no games.
    """
    games = data.split("train", split)
    severity_expr = f"""
        CASE WHEN psi >= {literal(LARGE_SHIFT)} THEN 'large'
            WHEN psi >= {literal(MODERATE_SHIFT)} THEN 'moderate'
            WHEN psi IS NOT NULL THEN 'stable' END"""
    with limit_codegen_method_size(data.spark):
        drift_df = measure_distribution_shift(
            games, data.features, f"split = {literal(split)}"
        )
        return write_table(extend(drift_df, {"shift": severity_expr}), path)


def compare_recency_weights(
    data: ModelData, output_dir: str, half_lives: Sequence[float] = HALF_LIVES_MONTHS
) -> DataFrame:
    """Write the validation errors of recency-weighted ridge models and save the best per target.

    Game weights decay exponentially with each of ``half_lives``, in months. An unweighted baseline
    is always included, with a null half-life, and ``gain_pct`` is relative to it. Ties go to the
    longer half-life. Without training games, the table is empty and no models are saved.
    """
    candidate_half_lives = [None, *sorted(set(half_lives), reverse=True)]
    try:
        records = _evaluate_half_lives(data, candidate_half_lives, output_dir)
    except NoTrainingGamesError:
        records = []
    return write_table(
        from_records(data.spark, records, WEIGHTING_SCHEMA), f"{output_dir}/trials"
    )


def _evaluate_half_lives(
    data: ModelData, half_lives: Sequence[float | None], output_dir: str
) -> list[Record]:
    monthly_moments = MonthlyMoments.of(data)
    weighted_moments = {
        str(half_life): monthly_moments.weighted(half_life) for half_life in half_lives
    }
    models = {
        (target, name): fit_linear(moments, data.features, target, penalty)
        for target, penalty in PREFERRED_RIDGE_PENALTIES.items()
        for name, moments in weighted_moments.items()
    }
    metrics = measure(data.split("val"), models)
    records = []
    for target in PREFERRED_RIDGE_PENALTIES:
        trials = [metrics[target, name, "val"] for name in weighted_moments]
        best_half_life = half_lives[argmin_error([trial.mae for trial in trials])]
        save_model(
            data.spark, models[target, str(best_half_life)], f"{output_dir}/{target}"
        )
        records += [
            {
                "target": target,
                "half_life_months": half_life,
                "effective_games": monthly_moments.effective_games(half_life),
                "val_mae": trial.mae,
                "val_rmse": trial.rmse,
                "gain_pct": gain_pct(trial.mae, trials[0].mae),
                "is_best": half_life == best_half_life,
            }
            for half_life, trial in zip(half_lives, trials, strict=True)
        ]
    return records
