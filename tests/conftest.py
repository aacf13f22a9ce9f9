import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from formcast.models.data import ModelData
from formcast.plans.features import read_model_data, write_features
from formcast.session import create_session, session_settings
from formcast.sources.schemas import GAME_LOGS, SHOTS
from formcast.sources.tables import load
from tests.helpers import FORCE_SKEW_SPLIT_CONF
from tests.league import write_league
from tests.planted import FEATURES, make_nonlinear_games


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Boosting runs thousands of stages, and each allocates one block to broadcast its tasks.
        "spark.broadcast.blockSize": "256k",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def split_everything(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, FORCE_SKEW_SPLIT_CONF):
        yield


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("league"))
    write_league(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def model_data(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> ModelData:
    features_dir = str(tmp_path_factory.mktemp("features"))
    write_features(
        load(spark, data_dir, GAME_LOGS), load(spark, data_dir, SHOTS), features_dir
    )
    return read_model_data(spark, features_dir)


@pytest.fixture(scope="session")
def games() -> pd.DataFrame:
    return make_nonlinear_games()


@pytest.fixture(scope="session")
def data(spark: SparkSession, games: pd.DataFrame) -> ModelData:
    """Return model input built from synthetic games with a known signal."""
    return ModelData(spark.createDataFrame(pa.table(games)).coalesce(1), FEATURES)
