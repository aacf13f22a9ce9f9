from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from formcast.llm import queries
from formcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    pack_documents,
)
from formcast.llm.packing_plan import (
    best_fit_decreasing,
    dissolve_underfilled_packs,
    enumerate_full_patterns,
    nonnegative_least_squares,
    plan_packs,
)
from formcast.llm.tokenizing import vocabulary_path
from formcast.session import session_settings
from tests.helpers import assert_same_rows, make_df

TOKENIZER_PATH = vocabulary_path(queries.PACKING_TOKENIZER)


def test_patterns_are_unique_and_fill_the_window():
    expected = [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]
    assert list(enumerate_full_patterns(6, 3, 6)) == expected


@pytest.mark.parametrize("seed", range(6))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    target = rng.integers(0, 1000, 41) * np.linspace(1, seed / 5, 41) ** 3
    columns = np.array(
        [(*pattern, 0, 0)[:3] for pattern in enumerate_full_patterns(40, 3, 40)]
    )
    matrix = np.array([np.bincount(column, minlength=41)[1:] for column in columns]).T
    weights = nonnegative_least_squares(columns, target)
    neg_gradient = matrix.T @ (target[1:] - matrix @ weights)
    assert weights.min() >= 0
    assert neg_gradient.max() < 1e-3
    assert np.abs(neg_gradient[weights > 0]).max() < 1e-3


@pytest.mark.parametrize("most", [1, 3, 50, 10**12])
def test_plan_uses_each_chunk_exactly_once(most):
    histogram = np.append(0, np.random.default_rng(1).integers(0, most, 64))
    used_counts = Counter()
    for pattern, repeats in plan_packs(histogram, 3):
        assert sum(pattern) <= 64 and repeats > 0
        for size in pattern:
            used_counts[size] += repeats
    assert [used_counts[size] for size in range(65)] == histogram.tolist()


def test_least_squares_uses_fewer_packs_than_best_fit_decreasing():
    histogram = np.bincount([4, 3], [3000, 6000], 11).astype(int)
    assert plan_packs(histogram, 3) == [((4, 3, 3), 3000)]
    assert sum(repeats for _, repeats in best_fit_decreasing(histogram)) == 3500


def test_underfilled_packs_are_dissolved_only_when_it_saves_space():
    high_waste = [((60, 40), 50), ((55,), 50)]
    low_waste = [((60, 40), 5000), ((55,), 50)]
    assert dissolve_underfilled_packs(high_waste, 100, 0.02) == (
        high_waste[:1],
        {55: 50},
    )
    assert dissolve_underfilled_packs(low_waste, 100, 0.02) == (low_waste, {})
    assert dissolve_underfilled_packs([((7,), 1)], 100, 0.02) == ([((7,), 1)], {})
    assert dissolve_underfilled_packs([], 100, 0.02) == ([], {})


def verify_packing_and_get_fill_ratio(packed_df, texts, window):
    """Assert that every document token is packed exactly once, and return the fill ratio."""
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 77, window).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    restored = defaultdict(dict)
    token_counts = Counter()
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :]
        restored[chunk.doc_id, chunk.doc_tokens].update(
            enumerate(ids[: chunk.length], chunk.start)
        )
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert restored[doc_id, len(ids)] == dict(enumerate(ids))
    assert token_counts.total() == sum(map(len, restored.values()))
    for sequence_id, row in sequences.items():
        padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert row.n_tokens == token_counts[sequence_id] <= window
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [77] * padding
    return token_counts.total() / (window * len(sequences))


@pytest.mark.parametrize("window", [2048, 100])
def test_documents_round_trip_through_packed_sequences(docs, texts, window):
    verify_packing_and_get_fill_ratio(
        pack(chunk_documents(docs, TOKENIZER_PATH, 1, window), window), texts, window
    )


@pytest.mark.parametrize("window", [2048, 1000])
def test_duplicates_just_over_half_a_window_are_split_to_fill_it(spark, window):
    texts = dict.fromkeys(range(200), " one two three four five" * (window // 10 + 3))
    texts |= {200: None, 201: "", 202: texts[0] * 3}
    rows = [(doc_id, text, "mine") for doc_id, text in texts.items()]
    docs_df = make_df(
        spark, "doc_id long, text string, length string", [*rows, *rows[:50]]
    )
    packed_df = pack_documents(docs_df, TOKENIZER_PATH, 1, window=window)
    assert verify_packing_and_get_fill_ratio(packed_df, texts, window) > 0.98


def test_tied_lengths_pack_deterministically_across_partitionings(spark):
    rows = [(i, 0, 3 + i % 2, "stale", "mine") for i in range(300)]
    chunks_df = make_df(
        spark, "doc_id long, start long, length long, offset string, size string", rows
    )
    baseline = pack(chunks_df, 10).toArrow()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(pack(chunks_df.repartition(5), 10), baseline)
    assert set(baseline["size"].to_pylist()) == {"mine"}


def test_query_padding_is_under_one_percent(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    n_tokens, n_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert 0.99 < n_tokens / (2048 * n_sequences) <= 1
