"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles.

An LSH forest groups candidates into nodes, and their shingle sets are then compared exactly.
Document pairs are never materialized as rows. Candidates are partitioned into blocks of bounded
size, each serialized into one compact row, and two blocks that share a node form a tile. Each tile
compares its documents with one matrix product and returns a link count and a cluster per document.

A large candidate group (``crowd``) of near duplicates spans many blocks. For clustering, each
block is compared only with the first, and further tiles are formed only between documents that
remain in different clusters. Only counting links requires all of the group's tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
)

from formcast.llm.arrays import (
    DisjointSets,
    RaggedArray,
    factorize,
    nest,
    lengths_to_offsets,
)
from formcast.llm.corpus import prepare_texts
from formcast.llm.groups import (
    connected_components,
    find_exact_duplicates,
    salted_join,
    drop_exact_duplicates,
)
from formcast.llm.hashing import ngram_hashes
from formcast.llm.lsh_forest import LshForestConfig
from formcast.llm.scratch import ScratchDirectory, materialize
from formcast.llm.shingle_blocks import Block
from formcast.llm.tasks import Batches, map_batches, map_text_batches, rebatch_by_key
from formcast.llm.words import split_words
from formcast.operators.frames import broadcast_if_bounded

# A document with more shingles than this counts as several documents toward the block size.
TYPICAL_SHINGLE_COUNT = 1024
# Number of a candidate group's blocks that are collected into one list and aggregated together.
ROSTER_BLOCKS = 64

_MATCHES_SCHEMA = (
    "lot string, found array<struct<doc_id bigint, root bigint, n_links bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and candidate search settings for linking near duplicates.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by
    64-bit hash, so false positives can only result from hash collisions.

    Attributes:
        similarity: Minimum Jaccard similarity for two shingle sets to be linked.
        shingle: Number of words per shingle. A shorter text forms a single shingle.
        recall: Minimum probability of finding a link at exactly ``similarity``. Recall is higher
            for more similar pairs, and identical texts are always linked.
        forest: Parameters of the LSH forest that generates candidates.
        block_documents: Target number of documents per block of a candidate group.
    """

    similarity: float = 0.8
    shingle: int = 5
    recall: float = 0.9999
    forest: LshForestConfig = LshForestConfig()
    block_documents: int = 1024


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    The cost is linear in the size of a group of near duplicates. Edge cases and long texts are
    handled as in ``cluster_with_link_counts``.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        join = _SimilarityJoin(prepare_texts(docs), likeness, scratch)
        # All blocks after a group's first share one ``camp``, so they pair only with first blocks.
        assignments = join.seats.withColumn("camp", expr("if(part = 0, '', 'later')"))
        components = connected_components(
            _edges(join.compare(assignments, join.leaves)), scratch
        )
        if unresolved := join.undecided(assignments.filter("part > 0"), components):
            components = connected_components(
                components.union(_edges(join.compare(*unresolved))), scratch
            )
        clusters = join.for_all_copies(
            components.selectExpr("high AS first_id", "low AS class_id")
        )
        return materialize(clusters.select("doc_id", "class_id"), "classes")


def cluster_with_link_counts(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like ``cluster_near_duplicates``, but add ``n_links``, the number of other documents linked.

    Counting compares every pair of distinct texts in a candidate group, although each text is
    shuffled in full only once, and afterwards only as a small delta from the others.

    A text without words is linked only to its exact duplicates, with null treated as empty. The
    similarity threshold is inclusive. A very long text is loaded whole and needs about 20 times its
    size in memory. Rows with a null id are dropped, rows with the same id count as one document,
    other columns are ignored, and empty input returns no rows.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        join = _SimilarityJoin(prepare_texts(docs), likeness, scratch)
        links = join.compare(join.seats.withColumn("camp", lit("")), join.leaves)
        components = connected_components(_edges(links), scratch).selectExpr(
            "high AS first_id", "low AS class_id"
        )
        link_counts = links.groupBy(col("doc_id").alias("first_id")).agg(
            F.sum("n_links").alias("n")
        )
        clusters = join.for_all_copies(link_counts.join(components, "first_id", "left"))
        n_links_expr = "coalesce(n, 0) + coalesce(n_copies - 1, 0) AS n_links"
        return materialize(
            clusters.selectExpr("doc_id", "class_id", n_links_expr), "classes"
        )


class _SimilarityJoin:
    """Candidate generation and verification for distinct texts that share an LSH forest node.

    Attributes:
        leaves: One row per ``node`` with multiple texts and ``doc_id`` in that node.
        seats: Block assignments. Each candidate id has a weight (``room``), a candidate group
            (``crowd``), a partition within that group (``part``), and a ``block`` key built from
            the group and partition.
    """

    def __init__(
        self, texts: DataFrame, likeness: SimilarityConfig, scratch: ScratchDirectory
    ) -> None:
        self._texts = texts
        self._likeness = likeness
        self._scratch = scratch
        self._copies = find_exact_duplicates(texts, scratch)
        labels_df = map_text_batches(
            drop_exact_duplicates(texts, self._copies),
            partial(_label, likeness=likeness),
            "doc_id bigint, room bigint, labels array<binary>",
        )
        labels_df = scratch.store(labels_df, "labels")
        leaves = likeness.forest.shared_nodes(
            labels_df, likeness.similarity, likeness.recall
        )
        self.leaves = scratch.store(leaves, "leaves")

        # A document's candidate group is keyed by the smallest id in any of its nodes.
        nodes = self.leaves.groupBy("node").agg(
            expr("min(doc_id) hub"), expr("count(*) count")
        )
        nodes = scratch.store(nodes.filter("count > 1"), "nodes")
        candidate_groups = (
            salted_join(self.leaves, nodes, "node", "doc_id", sizes=nodes)
            .groupBy("doc_id")
            .agg(F.min("hub").cast("string").alias("crowd"))
        )
        self.seats = self._deal(
            candidate_groups.join(labels_df.select("doc_id", "room"), "doc_id")
        )

    def compare(self, assignments: DataFrame, leaves: DataFrame) -> DataFrame:
        """Compare blocks that share a node, skipping pairs with the same nonempty ``camp``.

        Returns ``doc_id``, a ``root`` reachable through its links, and ``n_links``. Each document
        pair belongs to at most one tile, so a document's link counts can be summed.
        """
        tile_index = self._scratch.store(self._tiles(assignments, leaves), "tiles")
        tiles = salted_join(tile_index, self._blocks(assignments), "block", "tile")
        similarity = Fraction(self._likeness.similarity).limit_denominator(10_000)
        matches = map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile"),
            partial(_verify_candidates, similarity=similarity),
            _MATCHES_SCHEMA,
        )
        links = (
            matches.repartition("lot")
            .select("lot", inline("found"))
            .groupBy("lot", "doc_id", "root")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return self._scratch.store(links.drop("lot"), "links")

    def undecided(
        self, assignments: DataFrame, components: DataFrame
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return new assignments and leaves for documents that share a node with another cluster.

        A cluster larger than one block gets its own ``crowd`` and ``camp``, since it need not be
        compared with itself. Returns None if every node contains a single cluster.
        """
        if assignments.isEmpty():
            return None
        clustered = assignments.join(
            components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
        )
        clustered = clustered.selectExpr(
            "doc_id", "room", "crowd", "coalesce(low, doc_id) AS class_id"
        )
        leaves = self._scratch.store(
            self.leaves.join(clustered, "doc_id"), "later-leaves"
        )
        mixed_nodes = leaves.groupBy("node").agg(
            expr("min(class_id) < max(class_id) AS mixed"), count("*").alias("count")
        )
        mixed_nodes = self._scratch.store(mixed_nodes.filter("mixed"), "mixed-nodes")
        if mixed_nodes.isEmpty():
            return None
        leaves = salted_join(
            leaves, mixed_nodes.select("node"), "node", "doc_id", sizes=mixed_nodes
        )
        members = self._scratch.store(leaves.drop("node").distinct(), "undecided")
        large_clusters = self._divided(members, "class_id")
        exclusion_key = "if(parts IS NULL, '', concat('class ', class_id))"
        regrouped = members.join(large_clusters, "class_id", "left").selectExpr(
            "doc_id",
            "room",
            f"{exclusion_key} AS camp",
            f"coalesce(nullif({exclusion_key}, ''), crowd) AS crowd",
        )
        return self._deal(regrouped), leaves.select("node", "doc_id")

    def for_all_copies(self, results: DataFrame) -> DataFrame:
        """Join every ``doc_id`` to the ``results`` for the ``first_id`` with identical text."""
        canonical_ids = self._texts.select("doc_id").join(
            self._copies, "doc_id", "left"
        )
        canonical_ids = canonical_ids.withColumn(
            "first_id", coalesce("first_id", "doc_id")
        )
        sizes = self._copies.filter("doc_id = first_id").withColumnRenamed(
            "n_copies", "count"
        )
        joined = salted_join(
            canonical_ids, results, "first_id", "doc_id", sizes, "left"
        )
        return joined.withColumn("class_id", coalesce("class_id", "first_id"))

    def _divided(self, members: DataFrame, key: str) -> DataFrame:
        """Return the ``key`` values that exceed one block, with the number of ``parts`` needed."""
        num_parts = ceil(F.sum("room") / self._likeness.block_documents).alias("parts")
        oversized = self._scratch.store(
            members.groupBy(key).agg(num_parts).filter("parts > 1"), "divided"
        )
        return broadcast_if_bounded(oversized, oversized.count())

    def _deal(self, members: DataFrame) -> DataFrame:
        members = self._scratch.store(members, "members")
        return (
            members.join(self._divided(members, "crowd"), "crowd", "left")
            .withColumn(
                "part", expr("pmod(xxhash64(crowd, doc_id), coalesce(parts, 1))")
            )
            .withColumn("block", concat_ws(":", "crowd", "part"))
            .drop("parts")
        )

    def _tiles(self, assignments: DataFrame, leaves: DataFrame) -> DataFrame:
        """Return each ``block`` of each ``tile``, with the aggregation key (``lot``) for its results.

        Block lists are paired within each node, and the pairs are shuffled before being exploded.
        """
        block_lists = (
            leaves.join(assignments, "doc_id")
            .groupBy("node", "camp", expr(f"part DIV {ROSTER_BLOCKS} AS roster"))
            .agg(sort_array(collect_set("block")).alias("blocks"))
        )
        block_lists = self._scratch.store(block_lists, "rosters")
        other_lists = block_lists.toDF("node", "other_camp", "other_roster", "others")
        return (
            block_lists.join(
                other_lists.select("node", "other_camp").distinct(), "node"
            )
            .filter("camp = '' OR camp != other_camp")
            .join(other_lists, ["node", "other_camp"])
            .select("blocks", "others", "other_roster")
            .distinct()
            .withColumn("block", explode("blocks"))
            .withColumn("other", explode("others"))
            .selectExpr(
                "block",
                "concat(least(block, other), '/', greatest(block, other)) AS tile",
                "concat(block, '/', other_roster) AS lot",
            )
            .distinct()
        )

    def _blocks(self, assignments: DataFrame) -> DataFrame:
        """Return each ``block`` with its documents serialized into the ``packed`` column.

        If the members are few enough to broadcast, all other texts are dropped without a shuffle.
        """
        duplicate_counts = self._copies.select("doc_id", "n_copies")
        members = (
            assignments.select("doc_id", "block")
            .join(duplicate_counts, "doc_id", "left")
            .fillna(1)
        )
        members = self._scratch.store(members, "seated")
        members = broadcast_if_bounded(members, members.count())
        texts = self._texts.join(members, "doc_id").repartition("block")
        serialize = partial(_pack_blocks, shingle=self._likeness.shingle)
        sorted_texts = texts.sortWithinPartitions("block", "doc_id")
        return map_batches(sorted_texts, serialize, "block string, packed binary")


def _edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("doc_id AS high", "root AS low")


def _hash_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Hash every shingle, zero-padding short texts to one full shingle."""
    words = split_words(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.ends, pad_lengths), 0)
    starts = RaggedArray.from_lengths(padded, words.lengths + pad_lengths).windows(size)
    return RaggedArray(ngram_hashes(padded, size)[starts.values], starts.offsets)


def _label(batch: pa.RecordBatch, likeness: SimilarityConfig) -> pa.RecordBatch:
    shingles = _hash_shingles(batch["text"], likeness.shingle)
    sets = RaggedArray(shingles.values, np.unique(shingles.offsets))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].filter(shingles.lengths > 0),
            "room": -(-sets.lengths // TYPICAL_SHINGLE_COUNT),
            "labels": likeness.forest.labels(sets),
        }
    )


def _group_slices(keys: pa.Array) -> list[slice]:
    """Return the row slice for each key. Equal keys must be contiguous."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            lengths_to_offsets(np.bincount(factorize(keys))).tolist()
        )
    ]


def _pack_blocks(batches: Batches, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        doc_ids = batch["doc_id"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        block_slices, serialized = _group_slices(batch["block"]), []
        for rows in block_slices:
            sets = _deduplicate_shingles(_hash_shingles(batch["text"][rows], shingle))
            serialized.append(Block.of(doc_ids[rows], n_copies[rows], sets).to_bytes())
        block_keys = batch["block"].take([rows.start for rows in block_slices])
        yield pa.record_batch({"block": block_keys, "packed": serialized})


def _deduplicate_shingles(shingles: RaggedArray) -> RaggedArray:
    sorted_hashes = map(
        np.sort, np.split(shingles.values.view(np.int64), shingles.starts[1:])
    )
    sets = [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]
    return RaggedArray.from_lengths(np.concatenate(sets), list(map(len, sets)))


def _verify_candidates(
    batches: Batches, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the linked documents, with their roots and link counts, for each block of each tile."""
    for batch in rebatch_by_key(batches, "tile"):
        matches = []
        for rows in _group_slices(batch["tile"]):
            matches += _compute_tile_links(
                list(map(Block.from_bytes, batch["packed"][rows].tolist())), similarity
            )
        row_indices = np.repeat(
            np.arange(len(matches)),
            [block_matches.shape[1] for block_matches in matches],
        )
        fields = dict(
            zip(("doc_id", "root", "n_links"), np.hstack(matches), strict=True)
        )
        yield pa.record_batch(
            {"lot": batch["lot"], "found": nest(row_indices, len(batch), fields)}
        )


def _compute_tile_links(
    blocks: list[Block], similarity: Fraction
) -> Iterator[np.ndarray]:
    """Yield a three-row array per block of a tile: linked document ids, roots and link counts.

    Each document points to the first member of its cluster in its own block, which is the same in
    most of the block's tiles. Only that first member points to the cluster's smallest id.
    """
    left, right = blocks[0], blocks[-1]
    numerator, denominator = similarity.as_integer_ratio()
    linked = left.overlaps(right) * (numerator + denominator) >= numerator * (
        left.sizes()[:, None] + right.sizes()
    )
    if left is right:
        np.fill_diagonal(linked, False)
    ids, members = np.unique(
        np.append(left.doc_ids, right.doc_ids), return_inverse=True
    )
    block_indices = np.split(members, [len(linked)])
    clusters = DisjointSets(len(ids))
    clusters.unite_where(linked, *block_indices)
    for indices, links, other_block in zip(
        block_indices, (linked, linked.T), blocks[::-1], strict=False
    ):
        cluster_roots = clusters.find(indices)
        _, first_indices, inverse = np.unique(
            cluster_roots, return_index=True, return_inverse=True
        )
        roots = indices[first_indices][inverse]
        roots[first_indices] = cluster_roots[first_indices]
        n_links = np.einsum("ij,j->i", links, other_block.n_copies)
        yield np.stack([ids[indices], ids[roots], n_links])[:, n_links > 0]
