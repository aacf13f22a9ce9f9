import math
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from formcast.llm import queries
from formcast.llm.arrays import RaggedArray
from formcast.llm.corpus import read_table
from formcast.llm.token_counts import (
    BYTE_PENALTY,
    WORD_START,
    Vocabulary,
    count_tokens,
    read_sentencepiece_scores,
    viterbi_segment,
)
from formcast.llm.tokenizing import vocabulary_path
from tests.llm.samples import collect_by_doc_id, split_words


@pytest.fixture(scope="module")
def pieces():
    return read_sentencepiece_scores(
        vocabulary_path(queries.COUNTING_VOCABULARY), ranked=True
    )


def reference_segmenter(pieces):
    """Return a function giving the score and token count of a single word's best segmentation."""
    scores = {bytes([byte]): min(pieces.values()) - BYTE_PENALTY for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    max_piece_len = max(map(len, scores))

    @cache
    def segment(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = (
                s
                for s in range(max(end - max_piece_len, 0), end)
                if word[s:end] in scores
            )
            best.append(
                max((best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in starts)
            )
        return best[-1][0], -best[-1][1]

    return segment


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.sets(
        st.text("abéc", min_size=1, max_size=12).map(str.encode),
        min_size=25,
        max_size=60,
    ),
)
def test_prefix_sharing_preserves_scores_and_ties_prefer_fewer_tokens(pieces, words):
    words = sorted(words)
    actual = viterbi_segment(
        RaggedArray.from_binary(pa.array(words)), Vocabulary.from_pieces(pieces)
    )
    assert list(zip(*actual, strict=True)) == list(
        map(reference_segmenter(pieces), words)
    )


def test_document_totals_equal_sum_over_pretokens(docs, texts, pieces):
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    actual = collect_by_doc_id(count_tokens(docs, pieces))
    segment = reference_segmenter(pieces)
    for doc_id, text in texts.items():
        expected, row = [
            segment(WORD_START.encode() + word) for word in split_words(text)
        ], actual[doc_id]
        assert (row.n_pretokens, row.n_tokens) == (
            len(expected),
            sum(count for _, count in expected),
        )
        assert row.log_prob == pytest.approx(sum(score for score, _ in expected))


def test_query_matches_tokenizers_unigram_model(spark, data_dir, pieces):
    model = Unigram([("<unk>", -100.0), *pieces.items()], 0, False)
    actual = collect_by_doc_id(queries.token_counts(spark, data_dir))
    for doc_id, text, *_ in read_table(spark, data_dir, "documents").collect():
        if text.isascii():
            tokens = [
                t.value
                for word in text.split()
                for t in model.tokenize(WORD_START + word)
            ]
            assert actual[doc_id].n_tokens == len(tokens)
            assert actual[doc_id].log_prob == pytest.approx(
                sum(map(pieces.get, tokens))
            )
