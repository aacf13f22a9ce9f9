import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from formcast.llm import bwt, queries, repeated_bytes
from formcast.llm.arrays import RaggedArray
from formcast.llm.corpus import read_table
from formcast.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.samples import collect_by_doc_id, documents, generate_text


def reference_span_removal(texts, min_bytes):
    """Return each document's ID, byte length, removed spans and remaining bytes, keyed by ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(content[start : start + min_bytes])
            for start in range(len(content) - min_bytes + 1)
        ]
        for doc_id, content in encoded.items()
    }
    hash_counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    results = {}
    for doc_id, content in encoded.items():
        removed_mask = np.zeros(len(content), bool)
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if hash_counts[window_hash] > 1:
                removed_mask[start : start + min_bytes] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            doc_id,
            len(content),
            [tuple(span) for span in spans.tolist()],
            remaining,
        )
    return results


@pytest.mark.parametrize("block_rows", [7, 64, bwt.BLOCK_ROWS])
def test_bwt_matches_naive_suffix_sort(tmp_path, block_rows):
    rng = random.Random(block_rows)
    strings = [bytes(rng.choices(b"\0aab\xfe", k=rng.randrange(25))) for _ in range(30)]
    strings += strings[:3]
    suffixes = sorted(
        (string[start:], index, string[start - 1] if start else bwt.NO_SYMBOL)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    collection = RaggedArray.from_binary(pa.array(strings))
    symbols, lcp = bwt.transform(collection, tmp_path.as_uri(), block_rows)
    assert symbols.tolist() == [symbol for *_, symbol in suffixes]
    expected_lcp = [
        len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(suffixes)
    ]
    assert lcp.tolist() == [0, *expected_lcp]
    assert not list(tmp_path.iterdir())


def test_repeat_lengths_are_capped_at_max_lcp(tmp_path):
    strings = RaggedArray.from_binary(pa.array([b"a" * 300, b"xyx"]))
    actual = bwt.compute_longest_repeats(strings, tmp_path.as_uri()).tolist()
    assert actual == [
        *(min(suffix_len, bwt.MAX_LCP) for suffix_len in range(300, 0, -1)),
        1,
        0,
        1,
    ]


def test_removal_matches_brute_force_reference(docs, texts):
    assert collect_by_doc_id(remove_repeated_bytes(docs)) == reference_span_removal(
        texts, 200
    )


def make_overlapping_texts():
    """Build texts that embed one passage in partly matching contexts, plus exact duplicates."""
    rng = random.Random(7)
    passage = generate_text(rng, 60)[:170]
    contexts = [
        ["".join(rng.choices("ab", [9, 1], k=70)) for _ in range(2)] for _ in range(150)
    ]
    return dict(
        enumerate(
            [passage.join(pair) for pair in contexts] + [generate_text(rng, 90)] * 600
        )
    )


def test_skewed_anchor_is_extended_without_missing_repeats(spark):
    result_df = remove_repeated_bytes(
        documents(spark, make_overlapping_texts()), anchor_pieces=1
    )
    assert collect_by_doc_id(result_df) == reference_span_removal(
        make_overlapping_texts(), 200
    )


def test_nothing_is_removed_when_lcp_array_is_zeroed(spark, monkeypatch):
    def sort_suffixes_with_zero_lcp(batches, **kwargs):
        """Zero the LCP array. Runs in a worker, where ``_sort_suffixes`` is not monkeypatched."""
        original_transform = bwt.transform

        def transform_with_zero_lcp(*args):
            symbols, lcp = original_transform(*args)
            return symbols, 0 * lcp

        with mock.patch.object(bwt, "transform", transform_with_zero_lcp):
            return list(repeated_bytes._sort_suffixes(batches, **kwargs))

    monkeypatch.setattr(repeated_bytes, "_sort_suffixes", sort_suffixes_with_zero_lcp)
    actual = collect_by_doc_id(
        remove_repeated_bytes(
            documents(spark, make_overlapping_texts()), anchor_pieces=20
        )
    )
    assert {
        doc_id: row.kept.decode() for doc_id, row in actual.items()
    } == make_overlapping_texts()


def test_removal_matches_reference_on_binary_alphabet(spark):
    rng = random.Random(2)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(200))) for i in range(120)}
    result_df = remove_repeated_bytes(
        documents(spark, texts), min_bytes=18, anchor_pieces=3
    )
    assert collect_by_doc_id(result_df) == reference_span_removal(texts, 18)


def test_query_matches_reference_on_sample_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_span_removal(
            texts, 200
        ).values()
    }
    assert collect_by_doc_id(queries.repeated_bytes(spark, data_dir)) == expected
