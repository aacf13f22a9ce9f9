"""Test helpers for building small DataFrames and comparing results."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from formcast.operators.frames import Record, from_records
from formcast.operators.segments import MIN_HOT_ROWS_SETTING
from formcast.sources.schemas import Table
from formcast.sources.tables import normalize_types

# Lower the hot-key threshold so that small test tables exercise the skew-handling path.
FORCE_SKEW_SPLIT_CONF = {
    MIN_HOT_ROWS_SETTING: "6",
    "spark.sql.shuffle.partitions": "12",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return from_records(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def make_typed_df(
    spark: SparkSession, table: Table, records: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame with the schema and normalized types of ``table``. Missing fields are null."""
    return normalize_types(from_records(spark, records, table.schema), table)


def write_records(path: str | Path, table: Table, records: Iterable[Record]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def column(df: DataFrame, name: str, *order: str) -> list:
    return [row[name] for row in df.orderBy(*order).collect()]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    record_counts += (
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the Parquet files or directories in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def write_merged_league(data_dir: str, parent_dir: Path) -> str:
    """Write the schedule and the latest version of each game log to a new directory and return it."""
    latest_logs_sql = """
        SELECT * EXCLUDE update_id FROM (FROM game_logs UNION ALL BY NAME FROM log_updates)
        QUALIFY row_number() OVER (
            PARTITION BY player_id, game_id ORDER BY fetched_at DESC, update_id DESC NULLS LAST
        ) = 1"""
    (output_dir := parent_dir / "merged").mkdir()
    pq.write_table(run_sql(latest_logs_sql, data_dir), output_dir / "game_logs.parquet")
    pq.write_table(
        run_sql("FROM game_schedule", data_dir), output_dir / "game_schedule.parquet"
    )
    return str(output_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and within a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=field.name
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns rounded to ignore numerical noise."""
    non_float_cols = [
        col for col in table.columns if not pa.types.is_floating(col.type)
    ]
    rounded_cols = [
        pc.round(col, 6) for col in table.columns if pa.types.is_floating(col.type)
    ]
    sort_keys = pa.table(
        {f"key_{i}": col for i, col in enumerate([*non_float_cols, *rounded_cols])}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
