"""Count a corpus's tokens under a unigram vocabulary without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each batch's distinct
pre-tokens are therefore inserted into a trie, the forward score and token count are computed once
per node, and each document sums the counts at its pre-tokens' terminal nodes. No shuffle is needed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from formcast.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from formcast.llm.corpus import prepare_texts
from formcast.llm.tasks import map_text_batches
from formcast.llm.words import split_words

WORD_START = "▁"
# Log probability penalty for a fallback byte relative to the rarest piece, in nats.
BYTE_PENALTY = 10.0
BATCH_BYTES = 8 << 20

# With at most this many active words, Python loops are cheaper than vectorized NumPy calls.
_NARROW_LEVEL_THRESHOLD = 16


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of vocabulary pieces. State 0 is the root, and edge i leads to state i + 1.

    Attributes:
        edges: Sorted edge keys, encoded as 256 * state + byte.
        scores: Each state's log probability, or negative infinity if it is not a complete piece.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_pieces(cls, log_probabilities: Mapping[str, float]) -> Self:
        """Build the trie, adding every single byte as a fallback so any text can be segmented."""
        fallback = min(log_probabilities.values(), default=0.0) - BYTE_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(ordered)}
        edges = [256 * states[prefix[:-1]] + prefix[-1] for prefix in ordered[1:]]
        return cls(
            np.array(edges), np.array([pieces.get(p, -math.inf) for p in ordered])
        )

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 where there is no matching transition."""
        edge_keys = 256 * states + next_bytes
        next_states = np.searchsorted(self.edges, edge_keys, "right")
        return next_states * (self.edges[next_states - 1] == edge_keys)

    @cached_property
    def steps(self) -> dict[int, tuple[int, float]]:
        """Transition table mapping each edge key to its target state and that state's score."""
        return dict(
            zip(
                self.edges.tolist(), enumerate(self.scores[1:].tolist(), 1), strict=True
            )
        )


def read_sentencepiece_scores(
    path: str | Path, ranked: bool = False
) -> dict[str, float]:
    """Read a SentencePiece model's log probabilities, skipping control, unknown and byte pieces.

    Set ``ranked`` for a BPE model, whose scores only rank the pieces. Probabilities are then
    derived from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    if not ranked:
        return scores
    by_rank = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(by_rank) + 1))
    return {
        piece: -math.log(rank * harmonic) for rank, piece in enumerate(by_rank, start=1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return the token count and log probability of each document's most probable segmentation.

    Pre-tokens are split on ASCII whitespace and prefixed with ``WORD_START``. Ties between
    segmentations are broken in favor of fewer tokens. Returns ``doc_id``, ``n_pretokens``,
    ``n_tokens`` and ``log_prob`` (in nats).

    Null and empty texts produce zeros, and long pre-tokens are not truncated. Rows with a null id
    are dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no
    rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.from_pieces(pieces)
    )
    return map_text_batches(
        prepare_texts(docs),
        partial(_count_batch_tokens, vocabulary=vocabulary),
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_prob double",
        BATCH_BYTES,
    )


def viterbi_segment(
    words: RaggedArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of each word's best segmentation.

    ``words`` must be sorted, distinct and nonempty. The trie is built and scored one level at a
    time. Each node tracks its partial matches: the pieces that may still end at a descendant, each
    with the score and token count of the node where it started.
    """
    scores = np.zeros(len(words))
    counts = np.zeros(len(words), np.int64)
    lengths = words.lengths
    active = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    level = _Level(
        np.array([0, 1]), np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64)
    )
    for depth in count():
        if len(active) <= _NARROW_LEVEL_THRESHOLD:
            break
        next_bytes = words.values[words.starts[active] + depth]
        is_new_node = np.diff(256 * nodes + next_bytes, prepend=-1) != 0
        level = level.below(nodes[is_new_node], next_bytes[is_new_node], vocabulary)
        nodes = np.cumsum(is_new_node) - 1
        ended = lengths[active] == depth + 1
        last_match = level.offsets[nodes[ended] + 1] - 1
        scores[active[ended]], counts[active[ended]] = (
            level.scores[last_match],
            level.counts[last_match],
        )
        active, nodes = active[~ended], nodes[~ended]
    for word, node in zip(active, nodes, strict=True):
        suffix = words.values[words.starts[word] + depth : words.ends[word]].tobytes()
        scores[word], counts[word] = level.along_chain(node, suffix, vocabulary)
    return scores, counts


@dataclass(frozen=True)
class _Level:
    """Partial matches of the trie nodes at one depth. A node's last match starts at that node."""

    offsets: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    def below(
        self, parents: np.ndarray, next_bytes: np.ndarray, vocabulary: Vocabulary
    ) -> "_Level":
        sizes = np.diff(self.offsets)[parents]
        matches = concat_ranges(self.offsets[parents], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        states = vocabulary.follow(self.states[matches], np.repeat(next_bytes, sizes))
        scores = self.scores[matches]
        counts = self.counts[matches]

        totals = scores + vocabulary.scores[states]
        best_scores = np.maximum.reduceat(totals, starts)
        tied_counts = np.where(
            totals == np.repeat(best_scores, sizes), counts + 1, np.iinfo(np.int64).max
        )
        min_counts = np.minimum.reduceat(tied_counts, starts)

        active = np.flatnonzero(states)
        ends = np.cumsum(states > 0)[starts + sizes - 1]
        return _Level(
            np.append(0, ends + np.arange(1, len(ends) + 1)),
            np.insert(states[active], ends, 0),
            np.insert(scores[active], ends, best_scores),
            np.insert(counts[active], ends, min_counts),
        )

    def along_chain(
        self, node: int, suffix: bytes, vocabulary: Vocabulary
    ) -> tuple[float, int]:
        """Return the best score and token count after consuming ``suffix`` from ``node``."""
        node_slice = slice(*self.offsets[node : node + 2])
        transitions = vocabulary.steps
        fields = (
            field[node_slice].tolist()
            for field in (self.states, self.scores, self.counts)
        )
        matches = list(zip(*fields, strict=True))
        for byte in suffix:
            next_matches, best = [], (-math.inf, 0)
            for state, score, n_tokens in matches:
                if transition := transitions.get(256 * state + byte):
                    next_matches.append((transition[0], score, n_tokens))
                    best = max(best, (score + transition[1], -n_tokens - 1))
            matches = [*next_matches, (0, best[0], -best[1])]
        return matches[-1][1:]


def _count_batch_tokens(batch: pa.RecordBatch, vocabulary: Broadcast) -> pa.RecordBatch:
    words = split_words(batch["text"])
    encoded = words.spellings().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    pretokens = pc.binary_replace_slice(
        encoded.dictionary.take(order), 0, 0, WORD_START
    )
    scores, counts = viterbi_segment(
        RaggedArray.from_binary(pretokens), vocabulary.value
    )
    inverse_order = np.empty(len(order), np.int64)
    inverse_order[order] = np.arange(len(order))
    terminals = inverse_order[encoded.indices.to_numpy()]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_pretokens": words.counts,
            "n_tokens": words.by_text(counts[terminals]).sums(),
            "log_prob": words.by_text(scores[terminals]).sums(),
        }
    )
