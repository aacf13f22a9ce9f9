"""Test conformal intervals and seed ensembles on synthetic errors and games."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formcast.queries import training
from formcast.sources.schemas import GAME_LOGS, SHOTS
from tests.helpers import column, write_records
from tests.planted import FEATURES
from tests.test_worked_examples import log

ERRORS_SCHEMA = "target string, role string, predicted double, abs_error double"


@pytest.mark.parametrize("n_games", [0, 6])
def test_seed_ensemble_is_empty_without_training_data(spark, tmp_path, n_games):
    write_records(GAME_LOGS.path(str(tmp_path)), GAME_LOGS, map(log, range(n_games)))
    write_records(SHOTS.path(str(tmp_path)), SHOTS, [])
    scored_df = training.train_seed_ensemble(spark, str(tmp_path))
    assert scored_df.isEmpty() and len(scored_df.columns) == 19
