"""DataFrame helpers: projections from SQL expressions, reshaping and size-checked broadcasts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.functions.literals import Value, literal
from formcast.session import checkpoint

MAX_BROADCAST_ROWS = 100_000

Record = dict[str, Any]


def extend(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Each step maps names to expressions and can use earlier steps."""
    for step in steps:
        if step:
            df = df.withColumns({name: F.expr(expr) for name, expr in step.items()})
    return df


def project(
    df: DataFrame, keep: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Select the columns in ``keep``, followed by the named expressions in ``columns``."""
    return df.selectExpr(
        *keep, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates per group. Empty ``group_cols`` always gives a single row."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in columns.items())
    )


def drop_incomplete_rows(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``numeric_cols`` is null or NaN.

    This avoids ``dropna``, which builds a single predicate over all columns. Catalyst doubles such
    a predicate for every computed column when it infers constraints for a join or checkpoint.
    """
    return df.filter(
        " AND ".join(f"nanvl({name}, NULL) IS NOT NULL" for name in numeric_cols)
    )


def to_long(
    df: DataFrame,
    keep: Sequence[str],
    label_col: str,
    rows: Mapping[Value, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each input row into one row per entry of ``rows``.

    Each entry's key is written to ``label_col``, followed by its named expressions.
    """
    value_cols = list(next(iter(rows.values())))
    stack_args = [
        arg
        for key, row in rows.items()
        for arg in (literal(key), *(row[col] for col in value_cols))
    ]
    return df.selectExpr(
        *keep,
        f"stack({len(rows)}, {', '.join(stack_args)}) AS ({label_col}, {', '.join(value_cols)})",
    )


def melt(
    df: DataFrame, keep: Sequence[str], label_col: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns``, with the column name in ``label_col`` and a double in ``value``."""
    return to_long(
        df, keep, label_col, {name: {"value": f"double({name})"} for name in columns}
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def from_records(
    spark: SparkSession, records: Iterable[Record], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per model or feature, embedded in the query plan."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, in bytes, for the source tables of ``df``."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def broadcast_if_bounded(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow join side if ``max_row_count`` is within the broadcast limit."""
    return broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize a narrow join side and broadcast it if its row count is small enough.

    Larger inputs fall back to a shuffle join, where adaptive query execution can handle skew.
    """
    checkpointed_df = checkpoint(df)
    return broadcast_if_bounded(checkpointed_df, checkpointed_df.count())
