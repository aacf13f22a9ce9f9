"""Skew-tolerant aggregation, ranking, joins, deduplication and connected components."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from formcast.llm.scratch import ScratchDirectory
from formcast.operators.frames import broadcast_if_bounded

# Target number of rows per salt value for a skewed join key.
ROWS_PER_SALT = 512
# Only this many of the most frequent keys are salted. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def add_group_aggregates(
    df: DataFrame, key: str, salt_by: Column | str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-``key`` aggregates to every row.

    Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with its input column. Groups are salted
    on ``salt_by``, so only their partial aggregates are merged in one task. ``df`` is read twice.
    """
    salted_df = _add_salt(df, salt_by)
    partials_df = salted_df.groupBy(key, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def add_group_rank(df: DataFrame, key: str, row_id: Column | str) -> DataFrame:
    """Add a zero-based row number within each ``key`` as ``rank``. ``df`` is read twice.

    Rows are ordered by a hash of ``row_id``, which must be unique within each group. The order is
    deterministic regardless of partitioning.
    """
    salted_df = _add_salt(df, row_id)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("salt"))
    counts_df = salted_df.groupBy(key, "salt").count()
    offsets_df = counts_df.select(
        key, "salt", (running_count - col("count")).alias("rank")
    )
    local_rank = row_number().over(
        Window.partitionBy(key, "salt").orderBy(xxhash64(row_id), row_id)
    )
    ranked_df = salted_df.join(offsets_df, [key, "salt"]).withColumn(
        "rank", col("rank") + local_rank - 1
    )
    return ranked_df.drop("salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    sizes: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting the keys that are skewed in ``df``.

    Rows with a skewed key are salted on ``salt_by``, and the matching lookup rows are replicated
    for each salt. ``sizes`` gives the row ``count`` per key; without it ``df`` is read twice.
    """
    spark = df.sparkSession
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    skewed_keys = (
        (df.groupBy(key).count() if sizes is None else sizes)
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            key, f"least(ceil(count / {ROWS_PER_SALT}), {n_partitions}) AS n_salts"
        )
        .toArrow()
    )
    if not len(skewed_keys):
        return df.join(lookup_df, key, how)
    salt_counts_df = broadcast(spark.createDataFrame(skewed_keys))
    n_salts = expr("coalesce(n_salts, 1)")
    salted_df = df.join(salt_counts_df, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = lookup_df.join(salt_counts_df, key, "left").withColumn(
        "salt", all_salts
    )
    return (
        salted_df.drop("n_salts")
        .join(replicated_df.drop("n_salts"), [key, "salt"], how)
        .drop("salt")
    )


def find_skewed_keys(
    df: DataFrame, key: str, max_rows: int, scratch: ScratchDirectory
) -> DataFrame | None:
    """Return the ``key`` values with more than ``max_rows`` rows, or None if there are none.

    The result is materialised, and has a broadcast hint if it is small enough.
    """
    skewed_df = df.groupBy(key).count().filter(f"count > {max_rows}").select(key)
    skewed_df = scratch.store(skewed_df, "crowded")
    n_keys = skewed_df.count()
    return broadcast_if_bounded(skewed_df, n_keys) if n_keys else None


def find_exact_duplicates(texts: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Find the documents whose text is identical to another document's.

    Returns ``doc_id``, ``n_bytes``, and the duplicate group's minimum id (``first_id``) and size
    (``n_copies``).
    """
    digests_df = texts.selectExpr(
        "doc_id", "octet_length(text) AS n_bytes", "unhex(sha2(text, 256)) AS digest"
    )
    groups_df = add_group_aggregates(
        scratch.store(digests_df, "digests"),
        "digest",
        "doc_id",
        first_id=(F.min, "doc_id"),
        n_copies=(F.sum, lit(1)),
    )
    return scratch.store(groups_df.filter("n_copies > 1").drop("digest"), "copies")


def drop_exact_duplicates(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    return texts.join(
        duplicates.filter("doc_id > first_id").select("doc_id"), "doc_id", "left_anti"
    )


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to one edge from each id to its component's minimum id.

    Uses pointer jumping, where a node's parent is its smallest neighbour. Each iteration reattaches
    the node and its other lower neighbours to its grandparent, halving path lengths. Only the
    parent key becomes skewed as a component grows, and it is used in a join of two materialised
    tables, which adaptive query execution can split.
    """
    while True:
        edges = scratch.store(
            edges.filter("high > low")
            .distinct()
            .withColumn("parent", F.min("low").over(Window.partitionBy("high"))),
            "components",
        )
        parents_df = edges.filter("low = parent").selectExpr(
            "high AS parent", "low AS grandparent"
        )
        joined_df = edges.join(parents_df, "parent", "left")
        if joined_df.filter("low != parent OR grandparent IS NOT NULL").isEmpty():
            return edges.drop("parent")
        edges = joined_df.selectExpr(
            "if(low = parent, high, low) AS high",
            "coalesce(grandparent, parent) AS low",
        )


def _add_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a ``salt`` column with enough leading hash bits for one value per shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "salt", shiftright(xxhash64(salt_by), 64 - n_partitions.bit_length())
    )
