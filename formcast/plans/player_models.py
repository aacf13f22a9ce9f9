"""Train per-player models for the top players by minutes, with a shared model as the fallback."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from formcast.features.player import DATED_GAME_KEY, GAME_KEY, add_minutes_played
from formcast.functions.literals import array, lookup, is_in
from formcast.functions.numbers import zero_if_negligible
from formcast.models.data import ModelData
from formcast.models.linear import PREFERRED_PENALTIES, fit_linear, lasso, objective
from formcast.models.scoring import score_models
from formcast.models.store import save_model
from formcast.operators.frames import (
    Record,
    aggregate,
    broadcast_if_bounded,
    extend,
    from_records,
    project,
)
from formcast.operators.moments import compute_moments_by_group
from formcast.operators.ranking import top_k_rows
from formcast.settings import TARGETS
from formcast.sources.outputs import write_table

DEFAULT_PLAYER_MODEL_COUNT = 100
# Each player has few games relative to the feature count, so use L1 to zero out most weights.
PLAYER_MODEL_PENALTY = lasso(1.0)

MODEL_SCHEMA = """
    player_id bigint, target string, features array<string>, weights array<double>,
    intercept double, fit_rows bigint, objective double"""
SCORED_SCHEMA = """
    player_id bigint, game_id string, target string, game_date date, scope string, fit_rows bigint,
    objective double, actual bigint, predicted double, shared_predicted double"""


def train_player_models(
    data: ModelData,
    logs: DataFrame,
    output_dir: str,
    n_players: int = DEFAULT_PLAYER_MODEL_COUNT,
) -> DataFrame:
    """Train and save the per-player and shared models, and write their test set predictions.

    The top ``n_players`` by training minutes get their own models; all others use the shared ones.
    Per-player moments are aggregated in a single scan, so no player's rows are ever collected into
    one task. If the training split is empty, the output is empty.
    """
    spark = data.spark
    path = f"{output_dir}/scored_games"
    if data.split("train").isEmpty():
        return write_table(from_records(spark, [], SCORED_SCHEMA), path)
    shared_models = {
        t: fit_linear(data.train_moments, data.features, t, PREFERRED_PENALTIES[t])
        for t in TARGETS
    }
    for target, model in shared_models.items():
        save_model(spark, model, f"{output_dir}/shared_models/{target}")
    player_models = from_records(
        spark, _fit_per_player_models(data, logs, n_players), MODEL_SCHEMA
    )
    player_models = write_table(player_models, f"{output_dir}/player_models")

    feature_vector = {"_values": array(f"double({name})" for name in data.features)}
    candidates = {(target, "shared"): model for target, model in shared_models.items()}
    scored = score_models(
        extend(data.split("test"), feature_vector),
        candidates,
        [*DATED_GAME_KEY, *feature_vector],
    )
    scored = scored.join(
        broadcast_if_bounded(player_models, n_players * len(TARGETS)),
        ["player_id", "target"],
        "left",
    )
    objectives = {
        t: objective(model, data.train_moments, t) for t, model in shared_models.items()
    }
    terms = "zip_with(_values, weights, (value, weight) -> value * weight)"
    columns = {
        "scope": "IF(weights IS NULL, 'shared', 'player')",
        "fit_rows": f"coalesce(fit_rows, {data.train_moments.n})",
        "objective": zero_if_negligible(
            f"coalesce(objective, {lookup('target', objectives)})"
        ),
        "actual": "actual",
        "predicted": f"coalesce(aggregate({terms}, intercept, (a, b) -> a + b), predicted)",
        "shared_predicted": "predicted",
    }
    return write_table(
        project(scored, [*GAME_KEY, "target", "game_date"], columns), path
    )


def _fit_per_player_models(
    data: ModelData, logs: DataFrame, n_players: int
) -> Iterator[Record]:
    train = data.split("train")
    minutes_agg = {"minutes": "coalesce(sum(minutes), 0)"}
    player_minutes = aggregate(
        add_minutes_played(train, logs), ["player_id"], minutes_agg
    )
    top_players = top_k_rows(
        player_minutes, "minutes DESC, player_id", n_players
    ).collect()
    if not top_players:
        return
    top_player_games = train.filter(
        is_in("player_id", (row.player_id for row in top_players))
    )
    moments_by_player = compute_moments_by_group(
        top_player_games, (*data.features, *TARGETS), "player_id", merge_tasks=1
    )
    for player_id, moments in moments_by_player.items():
        for target in TARGETS:
            model = fit_linear(moments, data.features, target, PLAYER_MODEL_PENALTY)
            yield {
                "player_id": player_id,
                "target": target,
                "features": model.features,
                "weights": model.weights,
                "intercept": model.intercept,
                "fit_rows": moments.n,
                "objective": objective(model, moments, target),
            }
