import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import near_duplicates, queries
from formcast.llm.arrays import RaggedArray
from formcast.llm.corpus import read_table
from formcast.llm.groups import connected_components
from formcast.llm.lsh_forest import LshForestConfig
from formcast.llm.near_duplicates import (
    SimilarityConfig,
    cluster_with_link_counts,
    cluster_near_duplicates,
)
from formcast.llm.scratch import ScratchDirectory
from formcast.llm.shingle_blocks import Block
from formcast.operators import frames
from formcast.session import session_settings
from tests.helpers import make_df
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_thue_morse_pair,
    generate_text,
)


def reference_similarity_join(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        shingle_sets[doc_id] = set(map(hash, shingles if words else [text or ""]))
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        doc_id: (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts
    }


def extract_duplicate_groups(rows_by_id):
    return {doc_id: row[:2] for doc_id, row in rows_by_id.items()}


def test_link_counts_and_clusters_match_all_pairs_comparison(docs, texts):
    expected = reference_similarity_join(texts)
    assert collect_by_doc_id(cluster_with_link_counts(docs)) == expected
    assert collect_by_doc_id(cluster_near_duplicates(docs)) == extract_duplicate_groups(
        expected
    )


SETS_STRATEGY = st.lists(
    st.sets(st.integers(-4, 4), min_size=1), min_size=1, max_size=6
)


@settings(deadline=None)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_serialized_blocks_preserve_exact_sizes_and_overlaps(left, right):
    def round_trip(sets):
        shingles = RaggedArray.from_lengths(
            np.concatenate([*map(list, sets)]), [*map(len, sets)]
        )
        return Block.from_bytes(
            Block.of(*[np.arange(len(sets))] * 2, shingles).to_bytes()
        )

    block = round_trip(left)
    assert block.sizes().tolist() == list(map(len, left))
    assert block.overlaps(round_trip(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
    assert not np.triu(
        block.overlaps(block) - block.overlaps(round_trip(left)), 1
    ).any()


@pytest.mark.parametrize(("gap", "shingle"), [("", 5), (" ", 1024)])
def test_texts_crafted_for_hash_collisions_are_not_linked(spark, gap, shingle):
    docs = documents(spark, dict(enumerate(make_thue_morse_pair(gap))))
    assert collect_by_doc_id(
        cluster_with_link_counts(docs, SimilarityConfig(shingle=shingle))
    ) == {0: (0, 0, 0), 1: (1, 1, 0)}


def test_handles_multi_block_cluster_transitive_chain_and_threshold_boundary(spark):
    rng = random.Random(8)
    base, chain, boundary = (
        generate_text(rng, size).replace("\n", " ") for size in (200, 500, 14)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(150)]
    texts += [
        " ".join(chain.split()[start : start + 100]) for start in range(0, 400, 8)
    ]
    texts += [" ".join(boundary.split()[:size]) for size in (14, 12, 10)]
    texts = dict(zip(rng.sample(range(999), len(texts)), texts, strict=True))
    actual = collect_by_doc_id(
        cluster_with_link_counts(
            documents(spark, texts), SimilarityConfig(block_documents=16)
        )
    )
    assert actual == reference_similarity_join(texts)
    assert [actual[doc_id].n_links for doc_id in list(texts)[-3:]] == [1, 1, 0]


def test_finds_links_missed_by_first_blocks_among_unresolved_documents(spark):
    rng = random.Random(2)
    template = generate_text(rng, 200).replace("\n", " ")
    variants = [template] * 30 + [
        apply_random_edits(rng, template, 4) for _ in range(60)
    ]
    texts = [
        apply_random_edits(rng, variant, 1) for variant in variants for _ in range(3)
    ]
    texts = dict(zip(rng.sample(range(999), len(texts)), texts, strict=True))
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_documents=8)
    )
    assert collect_by_doc_id(clusters_df) == extract_duplicate_groups(
        reference_similarity_join(texts)
    )


def test_tile_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_tiles = near_duplicates._SimilarityJoin._tiles
    tile_counts = []

    def spy_tiles(*args):
        tile_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(near_duplicates._SimilarityJoin, "_tiles", spy_tiles)
    rng = random.Random(3)
    template = generate_text(rng, 200)
    for size in (1000, 2000):
        docs = documents(
            spark,
            {n: f"{apply_random_edits(rng, template, 1)} {n}" for n in range(size)},
        )
        clusters_df = cluster_near_duplicates(
            docs, SimilarityConfig(block_documents=16)
        )
        assert clusters_df.groupBy("class_id").count().collect() == [(0, size)]
    assert tile_counts == pytest.approx([2 * 1000 / 16, 2 * 2000 / 16], rel=0.1)


@pytest.mark.parametrize(("row_bound", "broadcast"), [(2, True), (1, False)])
def test_broadcasts_candidates_only_within_row_limit(
    spark, monkeypatch, row_bound, broadcast
):
    original_blocks = near_duplicates._SimilarityJoin._blocks
    plans = []

    def spy_blocks(*args):
        plans.append(
            (blocks := original_blocks(*args))
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )
        return blocks

    monkeypatch.setattr(near_duplicates._SimilarityJoin, "_blocks", spy_blocks)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", row_bound)
    rng = random.Random(4)
    text = generate_text(rng, 200)
    texts = {1: text, 2: f"{text} more", 3: generate_text(rng, 200), 4: text}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_by_doc_id(
            cluster_with_link_counts(documents(spark, texts))
        ) == reference_similarity_join(texts)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [broadcast]


def test_lsh_prefixes_shorten_to_meet_target_recall_and_further_for_small_nodes(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, (1500, 50), np.uint64)
    shingle_sets = RaggedArray.from_matrix(
        np.stack([hashes[:, :45], hashes[:, 5:]], axis=1).reshape(-1, 45)
    )

    def measure_recall(config, target):
        table = pa.table(
            {
                "doc_id": np.arange(len(shingle_sets)),
                "labels": config.labels(shingle_sets),
            }
        )
        nodes_df = config.shared_nodes(spark.createDataFrame(table), 0.8, target)
        counts_df = (
            nodes_df.selectExpr("node", "doc_id DIV 2 AS pair")
            .groupBy("node", "pair")
            .count()
        )
        return counts_df.filter("count = 2").select("pair").distinct().count() / len(
            hashes
        )

    fixed_depth_config = LshForestConfig(trees=5, small_node=0)
    for target, depth in ((0.6, 8), (0.9, 4)):
        expected_recall = fixed_depth_config.recall(0.8, depth)
        standard_error = (expected_recall * (1 - expected_recall) / len(hashes)) ** 0.5
        assert expected_recall >= target > fixed_depth_config.recall(0.8, depth + 1)
        assert measure_recall(fixed_depth_config, target) == pytest.approx(
            expected_recall, abs=3 * standard_error
        )
    assert measure_recall(LshForestConfig(trees=5), 0.6) > 0.95
    with pytest.raises(ValueError, match="cannot reach"):
        measure_recall(LshForestConfig(trees=1), 0.9)


def test_connected_components_handles_long_paths(spark):
    shuffled_ids = random.Random(1).sample(range(100, 130), 30)
    edges = [
        (max(pair), min(pair))
        for path in (range(20), shuffled_ids)
        for pair in pairwise(path)
    ]
    with ScratchDirectory(spark, "test") as scratch:
        components = connected_components(
            make_df(spark, "high bigint, low bigint", edges * 2), scratch
        ).collect()
    assert sorted(components) == [
        (n, n // 100 * 100) for n in (*range(1, 20), *range(101, 130))
    ]


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_doc_id(
        queries.near_duplicates(spark, data_dir)
    ) == reference_similarity_join(texts)
