import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import Texts, documents, make_synthetic_texts


@pytest.fixture(scope="session")
def texts() -> Texts:
    return make_synthetic_texts()


@pytest.fixture(scope="session")
def docs(
    spark: SparkSession, texts: Texts, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    documents(spark, texts).repartition(3).write.parquet(path)
    return spark.read.parquet(path)
