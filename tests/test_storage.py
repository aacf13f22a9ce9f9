"""Test table storage: write/read round trips, merges and interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from formcast.session import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    session_settings,
    get_shared_dir,
)
from formcast.sources import files, outputs
from formcast.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from formcast.sources.schemas import GAME_LOGS, LOG_UPDATES
from formcast.sources.tables import load
from tests.helpers import assert_same_rows, make_df

SCHEMA = "id int, season string, x double"


@pytest.mark.parametrize(
    "write", [outputs.write_table, outputs.write_csv, outputs.write_json]
)
def test_write_overwrites_previous_output_and_round_trips(spark, tmp_path, write):
    schema = "name string, day date, x double"
    df = make_df(
        spark, schema, [('Zoë "Z", Jr.', date(2024, 2, 29), 0.1), ("007", None, None)]
    )
    write(df.union(df), str(tmp_path))
    assert_same_rows(write(df, str(tmp_path)), df)


def test_write_refuses_to_overwrite_unmanaged_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            outputs.write_table(spark.range(1), str(path))
    assert notes.read_text() == "keep"


def test_partitioned_write_preserves_special_values_and_drops_old_partitions(
    spark, tmp_path
):
    outputs.write_table(
        make_df(spark, SCHEMA, [(0, "old", 0.0)]), str(tmp_path), "season"
    )
    df = make_df(spark, SCHEMA, [(1, "022019", 1.0), (2, "", 2.0), (3, "a/b=c ", 3.0)])
    assert_same_rows(outputs.write_table(df, str(tmp_path), "season"), df)


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], partition="season")
    keyed_table.replace(
        make_df(spark, SCHEMA, [(1, "a", 1.0), (2, "b */?", 2.0), (3, None, 3.0)])
    )
    return keyed_table


def read_sorted_rows(keyed_table):
    return sorted(map(tuple, keyed_table.read().collect()))


def test_merge_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.merge(make_df(spark, SCHEMA, [(2, None, 20.0), (4, "d", 4.0)]))
    assert read_sorted_rows(table) == [
        (1, "a", 1.0),
        (2, None, 20.0),
        (3, None, 3.0),
        (4, "d", 4.0),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 1
    obsolete_dirs = table.obsolete_folders()
    assert len(obsolete_dirs) == 2 and all(
        Path(path).is_dir() for path in obsolete_dirs
    )


def test_single_key_merge_reads_and_rewrites_one_bucket(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["id"], partition="season", bucket_by=["id"]
    )
    with session_settings(spark, {BUCKETS_SETTING: "10"}):
        keyed_table.replace(
            make_df(spark, SCHEMA, [(n, "ab"[n % 2], 0.0) for n in range(400)])
        )
    files_before = set(keyed_table.read().inputFiles())
    original_scan = keyed_table._scan
    scanned_files = set()

    def spy_scan(schema, folders):
        df = original_scan(schema, folders)
        scanned_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "_scan", spy_scan)
        keyed_table.merge(make_df(spark, SCHEMA, [(7, "b", 1.0)]))
    rewritten_files = files_before - set(keyed_table.read().inputFiles())
    assert (len(files_before), len(scanned_files), len(rewritten_files)) == (20, 2, 1)
    assert read_sorted_rows(keyed_table) == [
        (n, "ab"[n % 2], float(n == 7)) for n in range(400)
    ]


def test_merge_deletes_keys_omitted_by_merge_function(spark, table):
    table.merge(
        make_df(spark, "id int", [(1,), (2,), (3,)]),
        lambda existing_df, _: existing_df.limit(0),
    )
    assert read_sorted_rows(table) == []


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    rows_before = read_sorted_rows(table)
    original_write = files.write_document

    def write_then_interrupt(*args):
        original_write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(files, "write_document", write_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.merge(make_df(spark, SCHEMA, [(1, "a", 10.0)]))
    assert read_sorted_rows(table) == rows_before


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that reports a YARN master."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/formcast/work-")
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))
