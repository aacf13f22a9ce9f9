from datetime import date

import pyarrow.parquet as pq
import pytest

from formcast import cli
from formcast.queries import sql
from formcast.settings import CohortRule, SplitDates
from tests.helpers import assert_same_rows, write_merged_league, run_sql


@pytest.fixture
def command(spark, league_dir, tmp_path):
    return lambda *args: cli.main(
        [*args, "--data", league_dir, "--output", str(tmp_path)]
    )


def test_cli_options_populate_run_context(spark):
    command_line = "run --data in --output out --models shared --seasons 2022-23 --cohort-size 5 --tune"
    args = cli.build_parser().parse_args(
        [*command_line.split(), "--train-end", "2023-01-01"]
    )
    context = cli.build_run_context(spark, args)
    assert (context.data_dir, context.folders.raw, context.folders.models) == (
        "in",
        "out/raw",
        "shared",
    )
    assert context.cohort == CohortRule(("2022-23",), 5)
    assert context.dates == SplitDates(train_end=date(2023, 1, 1))
    assert context.training.tune


@pytest.mark.parametrize(
    ("words", "output"),
    [
        (["query", "rest_impact"], "results/queries/rest_impact"),
        (["step", "collect_game_logs"], "raw/game_logs.parquet"),
        (["validate"], "results/raw_validation/shot_checks"),
        (["ingest"], "raw/ingested/shots.parquet"),
        (["refresh"], "processed/rolling_changes"),
        (["forecast", "--baseline"], "results/next_games"),
        (["stream", "daily_shot_checks"], "streams/daily_shot_checks/table/data"),
    ],
)
def test_command_writes_output(command, tmp_path, words, output):
    command(*words)
    assert pq.read_table(tmp_path / output).num_rows > 0


def test_forecast_uses_refreshed_data(command, league_dir, tmp_path):
    command("refresh")
    command("forecast", "--baseline")
    expected = run_sql(
        sql.load_statement("forecast_next_games"),
        write_merged_league(league_dir, tmp_path),
    )
    assert_same_rows(pq.read_table(tmp_path / "results" / "next_games"), expected)
