"""Synthetic games with a known signal, for testing what the models learn."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from formcast.settings import TARGETS

FEATURES = ("signal", "noise", "constant")


def make_nonlinear_games() -> pd.DataFrame:
    """Generate games where ``pts`` is a step function of ``abs(signal)``.

    A linear model cannot fit this relationship.
    """
    rng = np.random.default_rng(0)
    signal, noise = rng.uniform(-1, 1, (2, 1600))
    return pd.DataFrame(
        {
            "player_id": np.arange(1600) % 7,
            "game_id": [f"{i:04d}" for i in range(1600)],
            "game_date": [date(2022, 2, 1) + timedelta(i // 2) for i in range(1600)],
            "signal": signal,
            "noise": noise,
            "pts": np.where(np.abs(signal) > 0.5, 30, 10) + rng.integers(0, 3, 1600),
            "reb": (10 + 9 * signal).round().astype(int),
            "ast": (5 - 4 * signal).round().astype(int),
            "min_role": rng.choice(["Star", "Bench", None], 1600, p=[0.6, 0.38, 0.02]),
            **dict.fromkeys(
                ("constant", "include_in_training", "is_home", "rest_days"), 1
            ),
            **dict.fromkeys(
                ("pts_last_5", "reb_last_5", "ast_last_5", "recent_min_avg"), 12.0
            ),
            **dict.fromkeys(("season_id", "player_name"), "any"),
        }
    )


def make_games_df(spark: SparkSession, n_games: int) -> DataFrame:
    """Generate ``n_games`` games on a single date, with targets correlated with ``signal``.

    The result has one partition per core.
    """
    return spark.range(n_games).selectExpr(
        *("id AS player_id", "'g' AS game_id", "DATE '2020-01-01' AS game_date"),
        *("sin(id) AS signal", "cos(sqrt(2) * id) AS noise", "1 AS constant"),
        *(f"bigint(9 * sin(id) + id % 5) AS {target}" for target in TARGETS),
    )
