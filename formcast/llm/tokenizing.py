"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once.

Byte-level BPE tokenizers pre-tokenize a text with a regex and encode each piece independently.
Texts are split into chunks at offsets where that regex always splits, and the token ids of each
chunk are cached across batches. The result is identical to encoding each text whole. Texts are
not split for tokenizers with any other pipeline.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from formcast.llm.arrays import RaggedArray
from formcast.llm.tasks import Batches, release_memory, rebatch_by_size
from formcast.llm.words import is_any_of

BATCH_BYTES = 4 << 20
CHUNK_CACHE_BYTES = 48 << 20
CHUNKS_PER_CALL = 64

_CHUNK_BATCH_SIZE = 4096

# The (normalizer, pre-tokenizer) pairs of the two pipelines with known split points: plain
# byte-level BPE, and lowercase BPE with end-of-word markers.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_PIPELINE = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_END_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Printable ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = b".,;:!?"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, whose size depends only on its vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_batches(
    batches: Batches, definition: str, end_id: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield each batch's ``doc_id`` values and ``text`` token ids, with ``end_id`` appended per row."""
    encoder = _get_encoder(definition)
    for batch in rebatch_by_size(batches, BATCH_BYTES):
        ids = encoder.encode(batch["text"])
        terminated_ids = RaggedArray.from_lengths(
            np.insert(ids.values, ids.ends, end_id), ids.lengths + 1
        )
        yield batch["doc_id"].to_numpy().copy(), terminated_ids


class ChunkEncoder:
    """Encodes texts without special tokens, caching up to ``capacity`` bytes of chunks and ids."""

    def __init__(self, definition: str, capacity: int = CHUNK_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spell = _get_word_formatter(json.loads(definition))
        self._capacity = capacity
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.from_binary(column)
        split_offsets = (
            _find_safe_split_offsets(texts) if self._spell else np.unique(texts.offsets)
        )
        chunks = (
            RaggedArray(texts.values, split_offsets)
            .to_binary(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        self._forget_rare_chunks()
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, texts.offsets)
        ]
        return RaggedArray(ids.values.to_numpy(), token_offsets.astype(np.int64))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, encoding and caching any cache misses.

        The large cache is probed against the few requested chunks to keep the hash table small.
        """
        release_memory()
        request_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[request_indices[hits]] = hits
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        batches = (
            misses.slice(start, _CHUNK_BATCH_SIZE)
            for start in range(0, len(misses), _CHUNK_BATCH_SIZE)
        )
        encoded = [self._encode_chunks(batch.to_pylist()) for batch in batches]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        release_memory()
        return self._ids.take(cache_indices)

    def _forget_rare_chunks(self) -> None:
        while self._chunks.nbytes + self._ids.nbytes > self._capacity:
            keep_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._chunks, self._ids = self._chunks.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = (self._uses[keep_indices] + 1) // 2

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Encode chunks. A space followed by ASCII letters skips pre-tokenization as a fast path."""
        tokenize = self._tokenizer.model.tokenize
        format_word = self._spell
        ids, slow_path_indices = [], []
        for chunk in chunks:
            if (
                format_word
                and chunk[0] == " "
                and (word := chunk[1:]).isalpha()
                and word.isascii()
            ):
                ids.append([token.id for token in tokenize(format_word(word))])
            else:
                slow_path_indices.append(len(ids))
                ids.append([])
        for chunk_indices in batched(slow_path_indices, CHUNKS_PER_CALL):
            encoding = self._tokenizer.encode(
                [chunks[i] for i in chunk_indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for word_index, token_id in zip(
                encoding.word_ids, encoding.ids, strict=True
            ):
                ids[chunk_indices[word_index]].append(token_id)
        return pa.array(ids, self._ids.type)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def _get_word_formatter(config: dict) -> Callable[[str], str] | None:
    """Return a function that formats a word following a space as the tokenizer's model expects it.

    Returns None if the tokenizer's split points are not known.
    """
    for token in config["added_tokens"]:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        if depends_on_context or not re.fullmatch(r"<\|\w+\|>", token["content"]):
            return None
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    if pipeline == _BYTE_LEVEL_PIPELINE:
        return "Ġ{}".format
    return str.lower if pipeline == _WORD_END_PIPELINE else None


def _find_safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the text boundaries and the byte offsets where both known pipelines always split.

    Splits fall before a space that precedes a word, before punctuation that follows a word, and on
    both sides of a single newline. The first and last byte of each text are skipped because they
    lack a neighbour on one side.
    """
    data = texts.values
    is_candidate = is_any_of(data, b" \n" + _PUNCTUATION).copy()
    non_empty = texts.lengths > 0
    is_candidate[texts.starts[non_empty]] = is_candidate[texts.ends[non_empty] - 1] = (
        False
    )
    positions = np.flatnonzero(is_candidate)
    prev_bytes = data[positions - 1]
    current_bytes = data[positions]
    next_is_non_space = is_any_of(data[positions + 1], _NON_SPACE_LEAD_BYTES)
    space_splits = (current_bytes == ord(" ")) & next_is_non_space
    newline_splits = (
        (current_bytes == ord("\n"))
        & next_is_non_space
        & is_any_of(prev_bytes, _NON_SPACE_LEAD_BYTES)
    )
    punctuation_splits = is_any_of(current_bytes, _PUNCTUATION) & is_any_of(
        prev_bytes, _ALPHANUMERIC
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = space_splits | newline_splits | punctuation_splits
    is_split[positions[newline_splits] + 1] = is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
