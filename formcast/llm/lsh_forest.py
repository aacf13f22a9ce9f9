"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with its own short MinHash signature. Sorting the labels distributes the
tries across the cluster: a node is a range of labels with a common prefix, and a large node simply
spans several tasks. Each leaf starts at its full label and shortens the matched prefix one digit
at a time until the forest reaches the target recall, then continues while its node stays small.
Only dense regions of a trie stop at the target recall; elsewhere recall is much higher.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from formcast.llm.arrays import RaggedArray
from formcast.llm.hashing import mix_hashes, span_hashes
from formcast.llm.tasks import map_batches


@dataclass(frozen=True)
class LshForestConfig:
    """Parameters of an LSH forest.

    Attributes:
        trees: Number of trees, and therefore of labels per set.
        depth: Number of 16-bit digits per label.
        min_depth: Minimum prefix length to match once the target recall is reached.
        small_node: Maximum number of leaves in a node matched once the target recall is reached.
    """

    trees: int = 32
    depth: int = 8
    min_depth: int = 3
    small_node: int = 4

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets with ``similarity`` share ``depth`` digits in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def labels(self, sets: RaggedArray) -> pa.Array:
        """Compute MinHash labels, prefixed by tree index, for nonempty sets of mixed 64-bit hashes."""
        low_bits = sets.values.astype(np.uint32)
        high_bits = (sets.values >> 32).astype(np.uint32)
        multipliers = (
            mix_hashes(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)) | 1
        )
        multipliers = multipliers.astype(np.uint32).reshape(self.trees, self.depth)
        digits = np.empty((len(sets), self.trees, 1 + self.depth), np.uint16)
        digits[:, :, 0] = np.arange(self.trees)
        permuted = np.empty_like(low_bits)
        for (tree, position), multiplier in np.ndenumerate(multipliers):
            np.multiply(low_bits, multiplier, out=permuted)
            permuted += high_bits
            digits[:, tree, 1 + position] = (
                np.minimum.reduceat(permuted, sets.starts) & 0xFFFF
            )
        labels = RaggedArray.from_matrix(digits.reshape(-1, 1 + self.depth)).to_binary()
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1) * self.trees, labels)

    def shared_nodes(
        self, labels_df: DataFrame, similarity: float, recall: float
    ) -> DataFrame:
        """Generate candidate (``node``, ``doc_id``) rows from ``doc_id`` and ``labels``.

        Two sets that meet the ``similarity`` threshold share a node with probability at least
        ``recall``.
        """
        if self.recall(similarity, 1) < recall:
            raise ValueError(f"{self.trees} trees cannot reach a recall of {recall}")
        leaves = (
            labels_df.select(explode("labels").alias("label"), "doc_id")
            .repartitionByRange("label", "doc_id")
            .sortWithinPartitions("label", "doc_id")
        )
        assign_nodes = partial(self._ascend, similarity=similarity, recall=recall)
        schema = "node bigint, doc_id bigint"
        return map_batches(
            leaves, lambda batches: map(assign_nodes, filter(len, batches)), schema
        )

    def _ascend(
        self, leaves: pa.RecordBatch, similarity: float, recall: float
    ) -> pa.RecordBatch:
        """Assign sorted leaves to nodes by shortening their prefixes, and drop singletons.

        The first and last nodes may extend beyond the batch, so they are treated as large.
        """
        labels = RaggedArray.from_binary(leaves["label"], np.uint16)
        digits = labels.values.reshape(len(labels), -1)
        prefix_lengths = (
            np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1) - 1
        )
        doc_ids = leaves["doc_id"].to_numpy()
        depths = np.zeros(len(labels), np.int64)
        is_candidate = np.zeros(len(labels), bool)
        recall_reached = False
        for depth in range(self.depth, 0, -1):
            nodes = np.cumsum(np.append(False, prefix_lengths < depth))
            sizes = np.bincount(nodes)
            sizes[[0, -1]] += self.small_node + 1
            within_limits = (sizes[nodes] <= self.small_node) & (
                depth >= self.min_depth
            )
            should_ascend = within_limits | (not recall_reached)
            depths[should_ascend], is_candidate[should_ascend] = (
                depth,
                sizes[nodes[should_ascend]] > 1,
            )
            recall_reached = self.recall(similarity, depth) >= recall
        starts = labels.starts[is_candidate]
        prefix_hashes = span_hashes(
            labels.values, starts, starts + 1 + depths[is_candidate]
        )
        return pa.record_batch(
            {"node": prefix_hashes.view(np.int64), "doc_id": doc_ids[is_candidate]}
        )
