import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.arrays import RaggedArray
from formcast.llm.automaton import SEPARATOR, Automaton
from formcast.llm.contamination import find_contamination
from tests.helpers import assert_same_rows, make_df, run_sql
from tests.llm.samples import collect_by_doc_id, documents

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"


def find_word_matches(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.lists(st.integers(SEPARATOR, 2), max_size=40),
    st.integers(1, 9),
)
def test_automaton_finds_all_pattern_occurrences(sequences, noise, ngram_size):
    sequences = [*sequences, [0, 1, 2]]
    stream = [
        token for sequence in sequences for token in (*sequence, *sequence[1:], *noise)
    ]
    pattern_sources = {}
    for source_id, sequence in enumerate(sequences):
        for start in range(max(len(sequence) - ngram_size + 1, 1) if sequence else 0):
            pattern_sources.setdefault(
                tuple(sequence[start : start + ngram_size]), set()
            ).add(source_id)
    expected = [
        (start + len(pattern), len(pattern), sorted(source_ids))
        for pattern, source_ids in pattern_sources.items()
        for start in range(len(stream))
        if tuple(stream[start : start + len(pattern)]) == pattern
    ]
    token_ids = RaggedArray.from_lengths(
        np.concatenate(sequences), list(map(len, sequences))
    )
    automaton = Automaton.build(token_ids, ngram_size)
    matches = zip(*automaton.scan(np.array(stream)), strict=True)
    actual = [
        (end, size, automaton.sources_of([state]).tolist())
        for end, size, state in matches
    ]
    assert actual == sorted(expected)


def test_hits_items_and_spans_match_brute_force_search(spark, docs, texts):
    source_texts = [text for text in texts.values() if text and 800 < len(text) < 2000]
    items = [
        (10, source_texts[0][40:400].replace(" ", " -- "), "ONE, two!"),
        (9, source_texts[0][300:600], None),
        (9, source_texts[0][300:600], ""),
        (None, max(filter(None, texts.values()), key=len)[-200:], "?!"),
        (2, "ha " * 20, "ΣΑΣ é"),
    ]
    items_by_ngram = {}
    for item_id, *fields in items:
        for words in filter(
            None, ([match[0] for match in find_word_matches(text)] for text in fields)
        ):
            for start in range(max(len(words) - 12, 1)):
                items_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                    item_id
                )

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    ngram_sizes = set(map(len, items_by_ngram))
    actual = collect_by_doc_id(
        find_contamination(docs, benchmark_df, ("question", "answer"))
    )
    for doc_id, text in texts.items():
        matches, hits, matched_items, row = (
            find_word_matches(text),
            set(),
            set(),
            actual[doc_id],
        )
        words = [match[0] for match in matches]
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_items |= item_ids - {None}
        assert (row.n_words, row.n_hit) == (len(words), len(hits))
        assert row["items"] == sorted(map(str, matched_items))
        assert row.contaminated == (bool(hits) and 20 * len(hits) >= len(words))
        span_starts, span_ends = (
            sorted(i for i in hits if i + step not in hits) for step in (-1, 1)
        )
        assert row.spans == [
            (first, last + 1, matches[first].start(), matches[last].end())
            for first, last in zip(span_starts, span_ends, strict=True)
        ]
    assert sum(row.contaminated for row in actual.values()) >= 5


def test_matches_respect_word_and_document_boundaries_and_threshold_is_inclusive(spark):
    texts = {1: "x red", 2: "fox x", 3: "bred foxes"}
    texts |= {4: "red fox" + " x" * 38, 5: "red fox" + " x" * 39}
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, "Red fox")])
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts).coalesce(1), benchmark_df)
    )
    assert [actual[i].n_hit for i in texts] == [0, 0, 0, 2, 2]
    assert [i for i in texts if actual[i].contaminated] == [4]
    empty_benchmark_result = find_contamination(
        documents(spark, texts), benchmark_df.limit(0)
    )
    assert empty_benchmark_result.filter("n_hit > 0").isEmpty()


def test_10_mb_benchmark_uses_single_scan_without_shuffle(spark, tmp_path):
    # Synthetic benchmark items that all share the same prefix.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(50_000)]
    items = [["answer", "this", *rng.choices(vocabulary, k=78)] for _ in range(20_000)]
    texts = {
        doc_id: " ".join(" ".join(item[: doc_id % 30]) for item in rng.sample(items, 3))
        for doc_id in range(200)
    }
    matches_by_doc = {doc_id: (set(), set()) for doc_id in texts}
    ngram_positions = {}
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in texts.items()):
        for start in range(len(words) - 12):
            ngram_positions.setdefault(tuple(words[start : start + 13]), []).append(
                (doc_id, start)
            )
    for item_id, words in enumerate(items):
        for offset in range(len(words) - 12):
            for doc_id, start in ngram_positions.get(
                tuple(words[offset : offset + 13]), ()
            ):
                matches_by_doc[doc_id][0].update(range(start, start + 13))
                matches_by_doc[doc_id][1].add(str(item_id))

    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    benchmark_df = make_df(
        spark, "item_id bigint, text string", enumerate(map(" ".join, items))
    )
    result_df = find_contamination(docs, benchmark_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan"),
        plan.count("MapInArrow"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    expected = {
        doc_id: (len(hits), sorted(item_ids))
        for doc_id, (hits, item_ids) in matches_by_doc.items()
    }
    assert {
        doc_id: (row.n_hit, row["items"])
        for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected
    with pytest.raises(ValueError, match="more than"):
        find_contamination(docs, benchmark_df, max_benchmark_bytes=10 << 20)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, data_dir)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
