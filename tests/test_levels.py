"""Tests that frequency tables are exact regardless of how values are range-partitioned."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from formcast.operators import levels
from formcast.operators.correlation import spearman_correlations
from formcast.session import session_settings
from tests.helpers import shuffled_rows


@pytest.mark.usefixtures("split_everything")
def test_frequencies_across_chunks_and_ranges_match_pandas_groupby(spark, monkeypatch):
    rng = np.random.default_rng(0)
    mostly_zero = np.where(rng.random(400) < 0.6, 0, rng.integers(-30, 30, 400))
    with_nans = np.where(rng.random(400) < 0.2, np.nan, rng.normal(size=400))
    pdf = pd.DataFrame({"a": mostly_zero, "b": with_nans, "w": rng.random(400), "n": 1})
    monkeypatch.setattr(levels, "CHUNK_CELLS", 100)
    df = spark.createDataFrame(pa.table(pdf))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        result = levels.rank_distinct_values(
            df, ["a", "b"], {"n": "1"}, {"w": "w"}, True
        ).toPandas()
    for col_index, name in enumerate("ab"):
        actual = result[result.place == col_index].sort_values("level")
        expected = pdf.groupby(name).sum()
        assert actual.n.tolist() == expected.n.tolist() and set(actual.n_all) == {
            expected.n.sum()
        }
        assert actual.n_below.tolist() == (expected.n.cumsum() - expected.n).tolist()
        np.testing.assert_allclose(actual.w, expected.w)
        np.testing.assert_allclose(actual.n_mass, expected.n * expected.index)


def test_spearman_does_not_shuffle_one_row_per_value(spark):
    df = spark.range(5000).selectExpr("id AS up", "-id AS down", "id DIV 100 AS y")
    with shuffled_rows(spark) as shuffle_counts:
        rows = spearman_correlations(df, ["up", "down"], ["y"]).collect()
    rho = np.corrcoef(np.arange(5000), np.arange(5000) // 100)[0, 1]
    assert {row.feature: row.spearman for row in rows} == pytest.approx(
        {"up": rho, "down": -rho}
    )
    assert 0 < sum(shuffle_counts) < 1000
