import random

import pytest

from formcast.llm import queries
from formcast.llm.corpus import prepare_texts
from formcast.llm.repeated_passages import (
    END_OF_TEXT,
    find_duplicate_spans,
    remove_repeated_passages,
)
from tests.helpers import assert_same_rows, run_sql
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_thue_morse_pair,
    split_words,
)


def assert_removal_matches_reference(result_df, texts, window):
    actual, seen = collect_by_doc_id(result_df), set()
    assert actual.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, removed, row = split_words(texts[doc_id]), set(), actual[doc_id]
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {position for span in row.spans for position in range(*span)} == removed
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == (texts[doc_id] or "")


def test_removal_matches_brute_force_reference(docs, texts):
    assert_removal_matches_reference(remove_repeated_passages(docs), texts, 20)


def test_removal_handles_graph_with_branches_and_cycles(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(60)}
    texts |= {70: "x y z " * 20, 71: "y z x " * 9}
    assert_removal_matches_reference(
        remove_repeated_passages(documents(spark, texts), 12), texts, 12
    )


@pytest.mark.parametrize(("gap", "window"), [("", 20), (" ", 20), (" ", 1025)])
def test_adversarial_hash_collisions_are_not_treated_as_duplicates(spark, gap, window):
    prefix, suffix = (
        " ".join(f"{side}{n}" for n in range(2 * window)) for side in "pq"
    )
    texts = {
        n: f"{prefix} {middle} {suffix}"
        for n, middle in enumerate(make_thue_morse_pair(gap))
    }
    assert_removal_matches_reference(
        remove_repeated_passages(documents(spark, texts), window), texts, window
    )


def test_spans_end_where_duplicates_diverge_and_record_their_source(spark):
    texts = {
        1: "p a b c d e f g h",
        2: "a b c d e f g h q",
        3: "r s e f g h",
        4: "r s e f g h",
    }
    assert sorted(
        find_duplicate_spans(prepare_texts(documents(spark, texts)), 3).collect()
    ) == [
        (2, 0, 6, 1, 1),
        (2, 4, 8, 1, 5),
        (3, 2, 6, 1, 5),
        (4, 0, END_OF_TEXT, 3, 0),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, data_dir)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
