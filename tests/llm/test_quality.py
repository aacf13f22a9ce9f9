import math
import random
from collections import Counter

import pytest

from formcast.llm import quality, queries
from formcast.llm.corpus import read_table
from formcast.llm.quality import screen_documents
from formcast.llm.risk import RiskConstraint, binomial_upper_bound, certify_cutoffs
from tests.helpers import column, make_df
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_counts_match_reference_and_only_base_rule_applies_without_labels(
    spark, docs, texts
):
    verdicts = collect_by_doc_id(
        screen_documents(docs, make_df(spark, LABELS_SCHEMA, [])).verdicts
    )
    assert verdicts.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference_counts(text)
        assert {name: verdicts[doc_id][name] for name in expected} == expected
        assert verdicts[doc_id].kept is not expected["base_failed"]


def test_rejects_low_quality_and_toxic_text_even_when_unlabelled(spark):
    rng = random.Random(1)
    # The corruptions and the toxic term "grolk" are synthetic test data.
    corruptions = {
        1: str.upper,
        2: lambda t: t.replace(" ", " | "),
        3: lambda t: f"Grolk, {t} grolk!",
    }
    texts = {
        i: corruptions.get(i % 10, str)(generate_text(rng, 60)) for i in range(700)
    }
    labels = [
        (i, int(i % 10 not in (1, 2)), 1 if i % 10 == 3 else None) for i in range(500)
    ]
    edge_case_labels = [labels[0], (None, 0, 1), (600, None, 1), (9999, 0, 0)]
    screening = screen_documents(
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )
    assert column(screening.blocked_terms, "term", "term") == ["grolk"]
    verdicts = collect_by_doc_id(screening.verdicts)
    assert {i for i, row in verdicts.items() if not row.kept} == {
        i for i in texts if i % 10 in corruptions
    }
    assert [verdicts[i].worst_rule for i in (601, 602, 603)] == [
        "capitals",
        "symbols",
        "blocked_words",
    ]


@pytest.mark.parametrize("n_edits", [0, 3])
def test_duplicates_of_long_toxic_text_count_once(spark, n_edits):
    rng = random.Random(2)
    # The texts and the toxic terms "grolk" and "snarb" are synthetic test data.
    toxic_terms = {3: "grolk", 4: "snarb"}
    common_words = generate_text(rng, 300).split()
    texts = {
        i: " ".join([*rng.sample(common_words, 60), toxic_terms.get(i % 10, "")])
        for i in range(600)
    }
    long_toxic_text = f"{generate_text(rng, 8000)} grolk"
    texts |= {
        i: apply_random_edits(rng, long_toxic_text, n_edits) for i in range(600, 900)
    }
    labels = [(i, 1, int(i % 10 in toxic_terms or i >= 600)) for i in range(100, 900)]
    screening = screen_documents(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert column(screening.blocked_terms, "term", "term") == ["grolk", "snarb"]
    verdicts = collect_by_doc_id(screening.verdicts)
    assert [verdicts[i].kept for i in range(600)] == [
        i % 10 not in toxic_terms for i in range(600)
    ]


def test_blocks_all_toxic_terms_whether_blocklist_is_broadcast_or_joined(
    spark, monkeypatch
):
    rng = random.Random(4)
    # These toxic terms are synthetic test data.
    toxic_terms = [f"grolk{i}" for i in range(2500)]
    texts = {i: " ".join(rng.sample(toxic_terms, len(toxic_terms))) for i in range(40)}
    texts |= {
        40: "Grolk999, or grolk999 and grolk7!",
        41: "kind words",
        42: None,
        43: "",
    }
    input_dfs = documents(spark, texts), make_df(
        spark, LABELS_SCHEMA, [(i, 1, 1) for i in range(40)]
    )
    screening = screen_documents(*input_dfs)
    assert column(screening.blocked_terms, "term", "term") == sorted(toxic_terms)
    verdicts = collect_by_doc_id(screening.verdicts)
    assert [verdicts[i].n_blocked_words for i in texts] == [2500] * 40 + [3, 0, 0, 0]
    monkeypatch.setattr(quality, "MAX_SHIPPED_BYTES", 100)
    joined_df = screen_documents(*input_dfs).verdicts
    assert collect_by_doc_id(joined_df.select(screening.verdicts.columns)) == verdicts


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 59), (3, 200), (40, 41), (250, 1000)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.0125)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.0125, rel=1e-6)


def test_upper_bound_is_one_when_events_equal_trials():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(7, 7, 0.05) == 1


def test_more_strata_need_more_samples_and_small_strata_are_pooled(spark):
    def compute_cutoffs(stratum_sizes):
        rows = [
            (name, 0.5, True)
            for name, size in stratum_sizes.items()
            for _ in range(size)
        ]
        rows += [(name, 3.0, False) for name in stratum_sizes]
        holdout_df = make_df(spark, "stratum string, score double, clean boolean", rows)
        cutoffs = certify_cutoffs(
            holdout_df, [1, 2, 3], RiskConstraint(min_clean=60)
        ).collect()
        return {row.stratum: row.cutoff for row in cutoffs}

    assert compute_cutoffs({"a": 65}) == {"a": 2}
    assert compute_cutoffs({"a": 65, "b": 90, "c": 50, None: 40}) == {
        "a": math.inf,
        "b": 2,
        None: 2,
    }


def test_risk_bound_holds_in_all_strata_when_scores_are_uninformative(spark):
    rng = random.Random(3)
    rows = [(str(i % 20), rng.random(), i % 3 == 0) for i in range(30_000)]
    holdout_df = make_df(spark, "stratum string, score double, clean boolean", rows)
    candidates = [1 - step / 100 for step in range(25)]
    cutoffs = certify_cutoffs(
        holdout_df, candidates, RiskConstraint(false_rejection=0.15)
    ).collect()
    assert len(cutoffs) == 20
    assert all(0.85 <= row.cutoff < 1 and row.risk_bound <= 0.15 for row in cutoffs)


def test_query_agrees_with_sample_labels(spark, data_dir):
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    clean_keep_rate, low_quality_keep_rate = labelled_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0 AND NOT base_failed)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
    ).first()
    assert clean_keep_rate >= 0.95
    assert low_quality_keep_rate <= 0.05
