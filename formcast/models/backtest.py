"""Walk-forward backtest against the baseline: retrain before each season and test on that season."""

from functools import reduce
from operator import add

from formcast.functions.literals import literal
from formcast.functions.numbers import flag
from formcast.models.comparison import gain_pct
from formcast.models.data import ModelData
from formcast.models.linear import PREFERRED_RIDGE_PENALTIES, fit_linear
from formcast.models.scoring import BASELINE, build_baseline_models, measure
from formcast.operators.frames import Record, aggregate, extend
from formcast.operators.moments import compute_moments_by_group
from formcast.settings import TARGETS

BACKTEST_SCHEMA = """
    season_id string, target string, fit_rows bigint, test_rows bigint, model_mae double,
    baseline_mae double, gain_pct double"""


def backtest_by_season(data: ModelData) -> list[Record]:
    """Return the error per season and target of a ridge model fitted on all earlier games.

    A season is skipped unless its earlier games outnumber the features. Moments are computed once
    per interval between season starts and then summed, so the backtest takes three scans
    regardless of the number of seasons.
    """
    season_starts = dict(
        aggregate(data.rows, ["season_id"], {"start": "min(game_date)"}).collect()
    )
    start_dates = sorted(set(season_starts.values()))
    interval_expr = " + ".join(
        ["0", *(flag(f"game_date >= {literal(day)}") for day in start_dates)]
    )
    interval_moments = compute_moments_by_group(
        data.rows, (*data.features, *TARGETS), interval_expr
    )

    train_moments_by_season = {}
    for season, start in sorted(season_starts.items()):
        prior_moments = [
            moments
            for index, moments in interval_moments.items()
            if index <= start_dates.index(start)
        ]
        if sum(moments.n for moments in prior_moments) > len(data.features):
            train_moments_by_season[season] = reduce(add, prior_moments)

    models = {
        (target, f"before {season}"): fit_linear(
            train_moments, data.features, target, penalty
        )
        for season, train_moments in train_moments_by_season.items()
        for target, penalty in PREFERRED_RIDGE_PENALTIES.items()
    }
    metrics = measure(
        extend(data.rows, {"split": "season_id"}), build_baseline_models() | models
    )
    records = []
    for season, train_moments in train_moments_by_season.items():
        for target in TARGETS:
            model_metrics = metrics[target, f"before {season}", season]
            baseline_mae = metrics[target, BASELINE, season].mae
            records.append(
                {
                    "season_id": season,
                    "target": target,
                    "fit_rows": train_moments.n,
                    "test_rows": model_metrics.n,
                    "model_mae": model_metrics.mae,
                    "baseline_mae": baseline_mae,
                    "gain_pct": gain_pct(model_metrics.mae, baseline_mae),
                }
            )
    return records
