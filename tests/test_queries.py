"""Test every query that has a SQL equivalent against that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from formcast.queries import sql
from formcast.queries.catalog import QUERIES
from formcast.session import session_settings
from tests.helpers import FORCE_SKEW_SPLIT_CONF, assert_same_rows, run_sql

SCENARIOS = {
    "sample_tables": ("data_dir", {}),
    "damaged_tables_with_hot_players_split": ("league_dir", FORCE_SKEW_SPLIT_CONF),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield the input directory and a future for each selected query, run in a thread pool."""
    fixture_name, settings = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def run_query(name):
        return QUERIES[name](spark, input_dir).toArrow()

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield input_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(scenario, name):
    input_dir, futures = scenario
    expected = run_sql(sql.load_statement(name), input_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
