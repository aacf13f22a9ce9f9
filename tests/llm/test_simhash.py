import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from formcast.llm import hamming, queries
from formcast.llm.corpus import read_table
from formcast.llm.groups import ROWS_PER_SALT, salted_join
from formcast.llm.scratch import ScratchDirectory
from formcast.llm.simhash import compute_fingerprints, cluster_by_simhash
from formcast.session import session_settings
from tests.helpers import make_df
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    reference_connected_components,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def reference_simhash_clusters(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, 4).items()
    }


def test_fingerprints_and_components_match_all_pairs_reference(spark, texts):
    rng = random.Random(3)
    template = generate_text(rng, 400)
    texts = texts | {
        2000 + n: apply_random_edits(rng, template, n % 9) for n in range(200)
    }
    texts |= dict.fromkeys(range(3000, 3100 + ROWS_PER_SALT), template.upper())
    actual = collect_by_doc_id(
        cluster_by_simhash(documents(spark, texts), bucket_size=64)
    )
    unsigned = {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in actual.items()
    }
    assert unsigned == reference_simhash_clusters(texts)


def test_short_text_is_one_shingle_and_tied_bits_are_zero(spark):
    texts = {1: " A\tÉ\n", 2: "a b c d e", 3: None, 4: " \r"}
    actual = collect_by_doc_id(compute_fingerprints(documents(spark, texts)))
    expected_sql = (
        "SELECT xxhash64('a É'), xxhash64('a b c d') & xxhash64('b c d e'), 0, 0"
    )
    assert (
        tuple(actual[doc_id].fingerprint for doc_id in texts)
        == spark.sql(expected_sql).first()
    )


def make_clustered_fingerprints(distance):
    """Generate distinct fingerprints in trees rooted at 0, all ones and random values.

    Each child differs from its parent by 1, ``distance`` or ``distance + 1`` bits.
    """
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(900):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return dict(zip(rng.sample(range(-99, 999), 905), set(fingerprints), strict=False))


def make_fingerprints_df(spark, fingerprints):
    signed_rows = [
        (key, (value + 2**63) % 2**64 - 2**63) for key, value in fingerprints.items()
    ]
    return make_df(spark, "id bigint, fingerprint bigint", signed_rows)


@pytest.mark.parametrize(
    ("radius", "size"), [(0, 999), (1, 8), (4, 999), (4, 24), (15, 999)]
)
def test_spanning_edges_match_reference_components_at_radius_boundary(
    spark, radius, size
):
    fingerprints = make_clustered_fingerprints(radius)
    with ScratchDirectory(spark, "test") as scratch:
        edges_df = hamming.find_spanning_edges(
            make_fingerprints_df(spark, fingerprints), radius, scratch, size
        )
        assert reference_connected_components(
            fingerprints, edges_df.collect()
        ) == reference_components(fingerprints, radius)


def test_dense_cluster_is_split_until_buckets_fit_size_limit(spark):
    with ScratchDirectory(spark, "test") as scratch:
        buckets_df = hamming.assign_buckets(
            make_fingerprints_df(spark, make_clustered_fingerprints(1)), 2, scratch, 32
        )
        assert buckets_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 32


def test_tile_pairs_are_pruned_by_popcount_difference():
    popcounts = np.repeat(
        np.array([40, 10, 14, 19, 23, 23], np.uint8), hamming.TILE_SIZE
    )
    buckets = np.repeat([0, 0, 0, 0, 0, 1], hamming.TILE_SIZE)
    tiles = hamming.build_tiles(buckets, popcounts)
    assert popcounts[tiles[:, 0]].tolist() == [10, 14, 19, 23, 40, 23]
    pairs = zip(
        *hamming.find_candidate_tile_pairs(tiles, buckets, popcounts, 4), strict=True
    )
    assert set(pairs) == {(0, 1), (2, 3), *((tile, tile) for tile in range(6))}


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 3000) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", how="left")
        actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(30_000))
    assert actual.value.equals(-actual.key.where(actual.key < 2000))
    assert actual.task[actual.key == 0].nunique() > 3


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in reference_simhash_clusters(
            texts
        ).items()
    ]
    assert sorted(queries.simhash_components(spark, data_dir).collect()) == sorted(
        expected
    )
