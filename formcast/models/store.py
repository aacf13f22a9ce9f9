"""Save and load models. Each model is a folder with a ``model.json`` that lists its features."""

from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from formcast.models.boosting import BoostingParams, TreeModel
from formcast.models.linear import LinearModel, Penalty
from formcast.models.scoring import Blend, Model
from formcast.sources import files


def describe_model(model: Model) -> files.JsonDocument:
    """Return a model's type and hyperparameters, without its fitted parameters."""
    if isinstance(model, Blend):
        members = [describe_model(member) for member in model.members]
        return {
            "type": "blend",
            "settings": {"weights": model.weights, "members": members},
        }
    if isinstance(model, TreeModel):
        return {
            "type": "trees",
            "settings": asdict(model.settings),
            "grown_depth": model.settings.levels,
            "grown_leaves": max(model.leaf_counts()),
            "partitions": model.partitions,
        }
    return {"type": "linear", "settings": asdict(model.penalty)}


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model, including a blend's members and weights. ``model.json`` is written last."""
    metadata = {**describe_model(model), "features": model.features}
    if isinstance(model, Blend):
        for i, member in enumerate(model.members):
            save_model(spark, member, f"{folder}/member_{i}")
    elif isinstance(model, TreeModel):
        files.mark_overwritable(spark, f"{folder}/ensemble")
        model.ensemble.write().overwrite().save(f"{folder}/ensemble")
    else:
        metadata |= {"weights": model.weights, "intercept": model.intercept}
    files.write_document(spark, f"{folder}/model.json", metadata)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model that ``save_model`` wrote to ``folder``."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    features = tuple(metadata["features"])
    settings = metadata["settings"]
    match metadata["type"]:
        case "blend":
            weights = tuple(settings["weights"])
            members = (
                load_model(spark, f"{folder}/member_{i}") for i in range(len(weights))
            )
            return Blend(tuple(members), weights)
        case "trees":
            ensemble = GBTRegressionModel.load(f"{folder}/ensemble")
            return TreeModel(
                features, BoostingParams(**settings), metadata["partitions"], ensemble
            )
        case "linear":
            weights = tuple(metadata["weights"])
            return LinearModel(
                features, weights, metadata["intercept"], Penalty(**settings)
            )
    raise ValueError(f"unknown model type {metadata['type']!r} in {folder}")
