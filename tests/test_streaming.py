"""Test that streaming jobs match batch results across micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formcast.queries import sql
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.schemas import GAME_LOGS, LOG_UPDATES, SHOTS
from formcast.sources.tables import load, load_stream
from formcast.streaming import logs, shots
from tests.helpers import assert_same_rows, run_sql, write_records

NUM_CHUNKS = 3

JOBS = {
    "stream_player_form": (logs.player_form, [GAME_LOGS]),
    "stream_game_zone_totals": (shots.game_zone_totals, [SHOTS]),
    "stream_daily_shot_checks": (shots.daily_shot_checks, [SHOTS]),
    "stream_orphan_shots": (shots.orphan_shots, [SHOTS, GAME_LOGS]),
}


@pytest.fixture
def run_with_a_stop(spark, league_dir, tmp_path, monkeypatch):
    """Stream tables in out-of-order chunks, failing once between a merge and its checkpoint commit."""
    input_dir = tmp_path / "inbox"

    def write_chunk(tables, chunk_index):
        for table in tables:
            rows = pq.read_table(table.path(league_dir))
            table_dir = input_dir / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            chunk = rows.take(list(range(chunk_index, len(rows), NUM_CHUNKS)))
            pq.write_table(chunk, table_dir / f"{chunk_index}.parquet")

    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("a made-up failure")

    def run(job, tables):
        def build_stream():
            streams = (load_stream(spark, str(input_dir), table, 1) for table in tables)
            return job(*streams, f"{tmp_path}/output")

        write_chunk(tables, 0)
        build_stream().catch_up()
        for chunk_index in range(1, NUM_CHUNKS):
            write_chunk(tables, chunk_index)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            build_stream().catch_up()
        return build_stream().catch_up()

    return run


@pytest.mark.parametrize("name", JOBS)
def test_streaming_output_matches_batch_result(run_with_a_stop, league_dir, name):
    expected = run_sql(sql.load_statement(name), league_dir)
    assert_same_rows(
        run_with_a_stop(*JOBS[name]).select(expected.column_names), expected
    )


def test_streaming_upserts_match_single_batch_merge(spark, run_with_a_stop, league_dir):
    def upsert_job(updates, output_dir):
        return logs.log_upserts(load(spark, league_dir, GAME_LOGS), updates, output_dir)

    expected = run_sql(sql.load_statement("upsert_game_logs"), league_dir).drop_columns(
        "outcome"
    )
    assert_same_rows(
        run_with_a_stop(upsert_job, [LOG_UPDATES]).select(expected.column_names),
        expected,
    )


def test_deduplicates_redelivered_shots_without_state_store(spark, tmp_path):
    made_shot = {
        "game_event_id": 1,
        "shot_zone_basic": "Left Corner 3",
        "shot_made_flag": 1,
    }
    right_corner_shot = made_shot | {"shot_zone_basic": "Right Corner 3"}
    null_shot = {"game_event_id": 2}
    common_fields = {"player_id": 7, "game_id": "g", "shot_attempted_flag": 1}
    for batch_id, batch in enumerate(
        [[made_shot, null_shot, made_shot], [null_shot, right_corner_shot, made_shot]]
    ):
        path = f"{SHOTS.path(str(tmp_path))}/{batch_id}.parquet"
        write_records(path, SHOTS, (common_fields | shot for shot in batch))
        shots_stream = load_stream(spark, str(tmp_path), SHOTS)
        (row,) = (
            shots.game_zone_totals(shots_stream, f"{tmp_path}/output")
            .catch_up()
            .collect()
        )
    assert (row.n_shots, row.three_pt_fgm, row.other_fga, row.other_fgm) == (3, 2, 1, 0)
    assert not (tmp_path / "output" / "progress" / "state").exists()
