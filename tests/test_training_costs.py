"""Test that training runs in parallel and avoids redundant work, using synthetic data."""

import json
import threading
from dataclasses import replace

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id, udf

from formcast.models import layout
from formcast.queries import training
from formcast.session import MAX_COMPILED_METHOD_BYTES, METHOD_LIMIT_SETTING
from tests.planted import FEATURES


def test_two_fits_run_concurrently_only_if_a_third_of_memory_stays_free(
    spark, monkeypatch
):
    # Simulate three executors with 6 GB heaps. A fit on six million games caches 3.3 GB.
    monkeypatch.setattr(layout, "storage_bytes", lambda _: 11 * 10**9)
    assert layout.max_concurrent_fits(spark, 6_000_000, 81) == 2
    assert layout.max_concurrent_fits(spark, 7_000_000, 81) == 1


def test_layout_limits_codegen_method_size_for_jit_compilation(spark):
    method_limit_udf = udf(
        lambda: TaskContext.get().getLocalProperty(METHOD_LIMIT_SETTING)
    )
    result = layout.build_deterministic_layout(
        spark.range(1).withColumn("limit", method_limit_udf()), ["id"]
    )
    assert result.rows.first().limit == str(MAX_COMPILED_METHOD_BYTES)


def test_precomputed_row_count_gives_same_layout(spark):
    counted, precomputed = (
        layout.build_deterministic_layout(spark.range(16_000), ["id"], n)
        for n in (None, 16_000)
    )
    assert counted[1:] == precomputed[1:] == (16_000, 2)
    id_and_partition = ("id", spark_partition_id())
    assert (
        counted.rows.select(*id_and_partition).collect()
        == precomputed.rows.select(*id_and_partition).collect()
    )
