import pyarrow.parquet as pq

from formcast.llm import queries
from formcast.llm.__main__ import main
from tests.helpers import assert_same_rows
from tests.llm.samples import documents


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, {1: "the cat", 2: None}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_counts", "--data", str(tmp_path), "--output", f"{tmp_path}/counts"])
    assert_same_rows(
        pq.read_table(tmp_path / "counts"), queries.token_counts(spark, str(tmp_path))
    )
