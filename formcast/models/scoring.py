"""Applying models to games. Any number of models is scored in one scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from formcast.functions.literals import array, literal
from formcast.models.baseline import baseline_feature
from formcast.models.boosting import TreeModel
from formcast.models.layout import VECTOR_COLUMN, assemble_features
from formcast.models.linear import LinearModel
from formcast.operators.frames import project
from formcast.operators.metrics import regression_metrics
from formcast.session import limit_codegen_method_size
from formcast.settings import TARGETS

BASELINE = "baseline"


@dataclass(frozen=True)
class Blend:
    """A weighted sum of other models' forecasts."""

    members: tuple[LinearModel | TreeModel, ...]
    weights: tuple[float, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(name for member in self.members for name in member.features)
        )


Model = LinearModel | TreeModel | Blend

# Models by the target they forecast and their name.
CandidateModels = Mapping[tuple[str, str], Model]


class RegressionMetrics(NamedTuple):
    """How a model did on a set of games. Without games the metrics are None."""

    n: int = 0
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


class EvaluationResults(dict[tuple[str, str, str], RegressionMetrics]):
    """``Accuracy`` by target, model name and split."""

    def __missing__(self, key: tuple[str, str, str]) -> RegressionMetrics:
        return RegressionMetrics()


def as_blend(model: Model) -> Blend:
    return model if isinstance(model, Blend) else Blend((model,), (1.0,))


def build_baseline_models(
    targets: Sequence[str] = TARGETS,
) -> dict[tuple[str, str], Model]:
    """The five-game mean of each target, as a model that copies that feature."""
    return {(t, BASELINE): LinearModel((baseline_feature(t),), (1.0,)) for t in targets}


def score_models(
    games: DataFrame, models: CandidateModels, keep: Sequence[str]
) -> DataFrame:
    """One row per game and model: ``keep``, ``target``, ``model``, ``actual`` and ``predicted``."""
    targets, names = zip(*models, strict=True)
    return _predict(games, models, keep).selectExpr(
        *keep,
        f"{array(map(literal, targets))}[place] AS target",
        f"{array(map(literal, names))}[place] AS model",
        "actual",
        "predicted",
    )


def score_blend_members(
    games: DataFrame, blends: Mapping[str, Blend], keep: Sequence[str]
) -> DataFrame:
    """Per game and ``target``: ``keep``, ``actual``, and what its blend's ``members`` forecast."""
    games, outputs = _with_member_predictions(games, list(blends.values()))
    forecasts = [
        array(outputs[member] for member in blend.members) for blend in blends.values()
    ]
    target = f"{array(map(literal, blends))}[place] AS target"
    rows = _explode_predictions(games, list(blends), forecasts, keep)
    return rows.selectExpr(*keep, target, "actual", "predicted AS members")


def measure(games: DataFrame, models: CandidateModels) -> EvaluationResults:
    """The accuracy of every model on each ``split`` of ``games``."""
    keys = list(models)
    metrics = regression_metrics(_predict(games, models, ["split"]), ["place", "split"])
    with limit_codegen_method_size(games.sparkSession):
        measured = metrics.select(
            "place", "split", *RegressionMetrics._fields
        ).collect()
    return EvaluationResults(
        ((*keys[place], split), RegressionMetrics(*figures))
        for place, split, *figures in measured
    )


def _predict(
    games: DataFrame, models: CandidateModels, keep: Sequence[str]
) -> DataFrame:
    """Per game and ``place`` in ``models``."""
    blends = [as_blend(model) for model in models.values()]
    games, outputs = _with_member_predictions(games, blends)

    def weighted_sum(blend: Blend) -> str:
        terms = zip(blend.weights, blend.members, strict=True)
        return " + ".join(
            f"{literal(weight)} * {outputs[member]}" for weight, member in terms
        )

    targets = [target for target, _ in models]
    return _explode_predictions(
        games, targets, [weighted_sum(blend) for blend in blends], keep
    )


def _with_member_predictions(
    games: DataFrame, blends: Sequence[Blend]
) -> tuple[DataFrame, dict[Model, str]]:
    """Add each member's forecast, once however many blends have it, and tell where it is."""
    members = list(
        dict.fromkeys(member for blend in blends for member in blend.members)
    )
    linear = [member for member in members if isinstance(member, LinearModel)]
    trees = [member for member in members if isinstance(member, TreeModel)]
    outputs: dict[Model, str] = {
        member: f"_linear[{i}]" for i, member in enumerate(linear)
    }
    outputs |= {member: f"_trees_{i}" for i, member in enumerate(trees)}

    if linear:
        games = games.withColumn("_linear", _predict_linear(linear))
    for features in dict.fromkeys(member.features for member in trees):
        games = assemble_features(games, features)
        for member in (member for member in trees if member.features == features):
            renamed = {member.ensemble.predictionCol: outputs[member]}
            games = member.ensemble.transform(games, renamed)
        games = games.drop(VECTOR_COLUMN)
    return games, outputs


def _explode_predictions(
    games: DataFrame,
    targets: Sequence[str],
    forecasts: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    # For a plain explode Catalyst adds a check for empty arrays, which runs every model again.
    return (
        project(
            games, keep, {"_actuals": array(targets), "_forecasts": array(forecasts)}
        )
        .selectExpr(
            *keep, "_actuals", "posexplode_outer(_forecasts) AS (place, predicted)"
        )
        .selectExpr(*keep, "place", "_actuals[place] AS actual", "predicted")
    )


def _predict_linear(models: Sequence[LinearModel]) -> Column:
    """An array of all models' forecasts, from one matrix product per Arrow batch.

    Written out as column arithmetic, a sweep's thousands of terms would outgrow code generation.
    """
    features = list(dict.fromkeys(name for model in models for name in model.features))
    weights = np.zeros((len(features), len(models)))
    for i, model in enumerate(models):
        weights[[features.index(name) for name in model.features], i] = model.weights
    intercepts = np.array([model.intercept for model in models])

    @arrow_udf("array<double>")
    def forecast(rows: pa.Array) -> pa.Array:
        values = (
            rows.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), len(weights))
        )
        forecasts = values @ weights + intercepts
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(intercepts)
        return pa.ListArray.from_arrays(
            offsets, pa.array(forecasts.ravel(), from_pandas=True)
        )

    return forecast(expr(array(f"double({name})" for name in features)))
