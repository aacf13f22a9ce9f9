import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formcast.llm import dac, queries
from formcast.llm.arrays import RaggedArray
from formcast.llm.token_store import write_tokens
from formcast.llm.tokenizing import ChunkEncoder, vocabulary_path
from tests.helpers import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_doc_id

TOKENIZER_PATH = vocabulary_path(queries.STORE_TOKENIZER)
FRAGMENTS = [*" \n\t\r.,!?'sSaZ9é́  　\x85\x1c漢Σ🙂", " the", "<|endoftext|>", "'ll"]


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.STORE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_chunked_encoding_matches_full_text_under_cache_eviction(name):
    definition = vocabulary_path(name).read_text()
    encoder = ChunkEncoder(definition, capacity=2000)
    tokenizer = Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        )
    )
    def check_encoding(texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_list().to_pylist()
        assert actual == [encode_full_text(tokenizer, text) for text in texts]

    check_encoding()


def test_texts_are_not_chunked_for_unsupported_pre_tokenizer():
    definition = json.loads(vocabulary_path(queries.PACKING_TOKENIZER).read_text())
    definition["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    definition = json.dumps(definition)
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer = Tokenizer.from_str(definition)
    actual = ChunkEncoder(definition).encode(pa.array(texts))
    assert actual.to_list().to_pylist() == [
        encode_full_text(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("bits", [0, 1, 7, 16, 23, 32])
@pytest.mark.parametrize("count", [1, 256, 5001])
def test_dac_round_trips_with_full_scan_and_random_access(bits, count):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    lengths = np.array([count // 3, 0, count - count // 3])
    encoded = dac.encode(
        np.array([-4, 0, 2**62]),
        RaggedArray.from_lengths(ids.astype(np.uint32), lengths),
    )
    reader = dac.Reader(pa.BufferReader(encoded))
    doc_ids, decoded = reader.documents()
    assert (doc_ids.tolist(), decoded.lengths.tolist()) == (
        [-4, 0, 2**62],
        lengths.tolist(),
    )
    assert np.array_equal(decoded.values, ids)
    positions = rng.permutation(count)
    assert np.array_equal(reader.ids_at(positions), ids[positions])
    with pytest.raises(IndexError):
        reader.ids_at([count])


def test_small_ids_compress_well_and_point_lookup_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 400_000), 60_000).astype(
        np.uint32
    )
    encoded = dac.encode(np.array([0]), RaggedArray.from_lengths(ids, [len(ids)]))
    assert len(dac.find_optimal_widths(ids)) > 2
    assert len(encoded) < len(ids)

    class CountingFile:
        n_bytes = 0

        def read_at(self, size, offset):
            self.n_bytes += size
            return encoded[offset : offset + size]

    file = CountingFile()
    assert dac.Reader(file).ids_at([ids.argmax()]) == [60_000]
    assert file.n_bytes < len(encoded) / 25


def test_store_holds_single_token_stream_ordered_by_doc_id(
    spark, docs, texts, tmp_path
):
    store = write_tokens(docs, TOKENIZER_PATH, 1, str(tmp_path / "with space"))
    # Simulate a partial shard left behind by a failed task.
    Path(tmp_path, "with space", "shards", "000000-00000-lost.dac").write_bytes(
        b"TOKEN"
    )
    tokenizer, rows, stream = (
        Tokenizer.from_file(str(TOKENIZER_PATH)),
        collect_by_doc_id(store.documents()),
        [],
    )
    for doc_id in sorted(texts):
        ids = [*encode_full_text(tokenizer, texts[doc_id]), 1]
        assert rows.pop(doc_id)[1:] == (
            len(stream),
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        stream += ids
    assert not rows

    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    positions_df = make_df(
        spark,
        "position bigint",
        [(p,) for p in [*valid_positions, 0, None, -1, len(stream)]],
    )
    assert sorted(store.tokens_at(positions_df).collect()) == [
        (p, stream[p]) for p in sorted(set(valid_positions))
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, TOKENIZER_PATH, 1, store.folder)


def test_query_returns_checksums_of_stored_tokens(spark, tmp_path):
    rows = [(7, "Hello there"), (3, None)]
    make_df(spark, "doc_id bigint, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    hello_ids = [
        *encode_full_text(Tokenizer.from_file(str(TOKENIZER_PATH)), "Hello there"),
        1,
    ]
    assert sorted(queries.stored_tokens(spark, str(tmp_path)).collect()) == [
        (3, 0, 1, zlib.crc32(np.array([1], "<u4"))),
        (7, 1, 3, zlib.crc32(np.array(hello_ids, "<u4"))),
    ]
