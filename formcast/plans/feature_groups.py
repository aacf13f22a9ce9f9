"""Feature ablation: measure each feature group's contribution by removing or adding it."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcast.features import opponents, player
from formcast.features.player import DATED_GAME_KEY, GAME_KEY
from formcast.features.table import FEATURE_GROUPS
from formcast.models.data import ModelData, NoTrainingGamesError
from formcast.models.linear import PREFERRED_RIDGE_PENALTIES, fit_linear
from formcast.models.scoring import measure
from formcast.operators.frames import Record, aggregate, from_records
from formcast.plans.features import write_by_year
from formcast.session import new_scratch_path, limit_codegen_method_size
from formcast.settings import TARGETS
from formcast.sources.outputs import write_table

COMPARISON_SCHEMA = """
    target string, feature_set string, n_features int, train_mae double, val_mae double,
    val_rmse double"""


class OptionalFeatureGroup(NamedTuple):
    """Features outside the standard table, and a function to build them from logs and team games."""

    columns: tuple[str, ...]
    build: Callable[[DataFrame, DataFrame], DataFrame]


class FeatureToggles(NamedTuple):
    """The ``FEATURE_GROUPS`` to exclude from the standard set, and the optional groups to add."""

    off: tuple[str, ...] = ()
    on: tuple[str, ...] = ()


OPTIONAL_GROUPS = {
    "efficiency": OptionalFeatureGroup(
        tuple(player.EFFICIENCY_RATES),
        lambda logs, _: player.compute_game_features(
            logs, player.efficiency_features()
        ),
    ),
    "matchups": OptionalFeatureGroup(
        opponents.MATCHUP_MEAN_COLUMNS, lambda logs, _: opponents.matchup_history(logs)
    ),
    "opponent": OptionalFeatureGroup(
        opponents.OPPONENT_STAT_COLUMNS, opponents.opponent_context
    ),
}
FEATURE_SETS = {
    "standard": FeatureToggles(),
    "no_shots": FeatureToggles(off=("shot_location",)),
    "no_trends": FeatureToggles(off=("trends",)),
    **{f"with_{group}": FeatureToggles(on=(group,)) for group in OPTIONAL_GROUPS},
    "with_all": FeatureToggles(on=tuple(OPTIONAL_GROUPS)),
}


def compare_feature_groups(
    data: ModelData,
    logs: DataFrame,
    team_games: DataFrame,
    path: str,
    feature_sets: Mapping[str, FeatureToggles] = FEATURE_SETS,
) -> DataFrame:
    """Write the error metrics of each target's ridge model for each feature set.

    Missing optional features are imputed with their training mean, so that all sets use the same
    games. One scan fits all the models and another scores them. Without training games, the table
    is empty.
    """
    required_cols = (*DATED_GAME_KEY, "include_in_training", *data.features, *TARGETS)
    games, optional_cols = data.split("train", "val").select(*required_cols), []
    for name, group in OPTIONAL_GROUPS.items():
        if any(name in toggles.on for toggles in feature_sets.values()):
            group_df = group.build(logs, team_games).select(*GAME_KEY, *group.columns)
            games, optional_cols = games.join(group_df, list(GAME_KEY), "left"), [
                *optional_cols,
                *group.columns,
            ]
    games = write_by_year(games, new_scratch_path(data.spark, "feature-groups"))
    if optional_cols:
        train_df = ModelData(games, data.features, data.dates).split("train")
        means_df = aggregate(
            train_df, [], {name: f"coalesce(avg({name}), 0)" for name in optional_cols}
        )
        with limit_codegen_method_size(data.spark):
            games = games.fillna(means_df.first().asDict())
    extended_data = ModelData(games, (*data.features, *optional_cols), data.dates)
    columns_by_set = {
        name: _resolve_feature_columns(data, toggles)
        for name, toggles in feature_sets.items()
    }
    return write_table(
        from_records(
            data.spark,
            _evaluate_feature_sets(extended_data, columns_by_set),
            COMPARISON_SCHEMA,
        ),
        path,
    )


def _resolve_feature_columns(data: ModelData, toggles: FeatureToggles) -> list[str]:
    excluded_cols = {name for group in toggles.off for name in FEATURE_GROUPS[group]}
    optional_cols = [
        name for group in toggles.on for name in OPTIONAL_GROUPS[group].columns
    ]
    return [
        *(name for name in data.features if name not in excluded_cols),
        *optional_cols,
    ]


def _evaluate_feature_sets(
    data: ModelData, feature_sets: Mapping[str, list[str]]
) -> list[Record]:
    try:
        moments = data.train_moments
    except NoTrainingGamesError:
        return []
    models = {
        (target, name): fit_linear(moments, features, target, penalty)
        for target, penalty in PREFERRED_RIDGE_PENALTIES.items()
        for name, features in feature_sets.items()
    }
    metrics = measure(data.split("train", "val"), models)
    return [
        {
            "target": target,
            "feature_set": name,
            "n_features": len(model.features),
            "train_mae": metrics[target, name, "train"].mae,
            "val_mae": metrics[target, name, "val"].mae,
            "val_rmse": metrics[target, name, "val"].rmse,
        }
        for (target, name), model in models.items()
    ]
