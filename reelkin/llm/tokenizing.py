"""Text tokenisation inside Spark tasks."""

import json
import os
import re
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelkin.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_slices,
    lengths_to_offsets,
)

_CACHE_MAX_BYTES = 2**26
_CACHE_SLOTS = 2**23
_CHUNKS_PER_CALL = 64
_CALLS_PER_BATCH = 64

# Chunks that start with a space are concatenated for encoding, with this separator after each.
_CHUNK_SEPARATOR = " 0"

# Tokenizer components that are known never to operate across a ``_chunk_bounds`` boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_TAG_PATTERN = re.compile("<[A-Za-z_|/]+>")

# UTF-8 leading bytes that can start neither a Unicode whitespace character nor an added token.
_IS_NON_SPACE_BYTE = np.zeros(256, dtype=bool)
_IS_NON_SPACE_BYTE[0x21:0x7F] = _IS_NON_SPACE_BYTE[0xC3:0xE1] = _IS_NON_SPACE_BYTE[
    0xE4:
] = True
_IS_NON_SPACE_BYTE[ord("<")] = False


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes documents with a broadcast ``tokenizers`` definition and an end-of-text token.

    Texts are split into chunks at boundaries that a word-level BPE cannot merge across, and each
    distinct chunk is encoded once. This gives the same ids as encoding the whole text, at a
    fraction of the cost. Tokenizers without that guarantee fall back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.end_id = end_id
        self.n_ids = max(*tokenizer.get_vocab().values(), end_id) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._by_chunk = _supports_chunking(json.loads(tokenizer.to_str()))
        # Each Python worker loads a broadcast once, so a cache stored in it is reused across tasks.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the per-text offsets."""
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = _ChunkCache(
                _load_tokenizer(worker_state["definition"]), self.dtype, self._by_chunk
            )
        data, offsets = flatten_bytes(texts)
        chunk_offsets = (
            _chunk_bounds(data, offsets) if self._by_chunk else np.unique(offsets)
        )
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            worker_state["memo"].ids_of(chunks.dictionary).take(chunks.indices)
        )
        token_offsets = (
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // self.dtype.itemsize
        )
        terminated_ids = np.insert(ids.view(self.dtype), token_offsets[1:], self.end_id)
        return terminated_ids, token_offsets + np.arange(len(token_offsets))


class _ChunkCache:
    """Per-worker cache that maps chunks to their packed token ids. It is cleared when full."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, allow_concat: bool):
        self._tokenizer = tokenizer
        self._dtype = dtype
        self._may_join = allow_concat
        self._forget()

    def _forget(self) -> None:
        self._entry_of_slot = np.zeros(_CACHE_SLOTS, dtype=np.int32)
        self._chunks = self._ids = pa.array([b""], pa.large_binary())

    def ids_of(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of each chunk. Chunks must be distinct and non-empty."""
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_MAX_BYTES:
            self._forget()
        data, offsets = flatten_bytes(chunks)
        slots = hash_slices(data, offsets[:-1], offsets[1:]).view(np.int64) & (
            _CACHE_SLOTS - 1
        )
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), chunks).to_numpy(
            zero_copy_only=False
        )
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_word = (
            (first_byte == ord(" ")) & _IS_NON_SPACE_BYTE[second_byte] & self._may_join
        )

        word_misses = np.flatnonzero(is_miss & is_word)
        other_misses = np.flatnonzero(is_miss & ~is_word)
        encoded = [
            self._together(chunks.take(word_misses)),
            self._one_by_one(chunks.take(other_misses)),
        ]
        misses = np.append(word_misses, other_misses)
        entries[misses] = len(self._chunks) + np.arange(len(misses))
        self._chunks, self._ids = (
            pa.concat_arrays([self._chunks, chunks.take(misses)]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        self._entry_of_slot[slots[misses]] = entries[misses]
        return self._ids.take(entries)

    def _together(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        """Encode concatenated chunks, then split the result at the separator's token id.

        Long texts encode twice as fast as single words.
        """
        separator_ids = self._tokenizer.encode(
            _CHUNK_SEPARATOR, add_special_tokens=False
        ).ids
        is_joinable = pc.invert(pc.match_substring(chunks, _CHUNK_SEPARATOR.strip()))
        joinable = _decode_chunks(chunks.filter(is_joinable))
        texts = [
            _CHUNK_SEPARATOR.join(group) + _CHUNK_SEPARATOR
            for group in batched(joinable, _CHUNKS_PER_CALL)
        ]
        ids, _ = self._flat_ids(texts)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(ends) != len(joinable):
            return self._one_by_one(chunks)
        joinable_ids = to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
        other_ids = self._one_by_one(chunks.filter(pc.invert(is_joinable)))
        concat_order = np.argsort(
            ~is_joinable.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([joinable_ids, other_ids]).take(
            np.argsort(concat_order, kind="stable")
        )

    def _one_by_one(self, chunks: pa.Array) -> pa.LargeBinaryArray:
        return to_binary_array(*self._flat_ids(_decode_chunks(chunks)))

    def _flat_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for batch in batched(texts, _CALLS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self._dtype)
        return ids, lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _decode_chunks(chunks: pa.Array) -> list[str]:
    return [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]


def _chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Boundaries fall between texts, before a word's leading space, before its trailing period or
    comma, and after a newline between two non-space characters.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_non_space = _IS_NON_SPACE_BYTE.take(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= (
        is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_chunking(definition: dict) -> bool:
    """Check that a tokenizer is a plain BPE with one of the two supported pre-tokenizer setups."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def matches(config: dict, expected: dict) -> bool:
        return all(config.get(name) == value for name, value in expected.items())

    normalizers = get_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    expected_pre_tokenizers = (
        [_WORD_SPLIT, {"type": "ByteLevel"}] if normalizers else [_BYTE_SPLIT]
    )
    expected_token_flags = dict.fromkeys(["lstrip", "rstrip", "single_word"], False)
    return (
        matches(definition["model"], {"type": "BPE", "dropout": None})
        and all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and len(pre_tokenizers) == len(expected_pre_tokenizers)
        and all(map(matches, pre_tokenizers, expected_pre_tokenizers))
        and all(
            matches(token, expected_token_flags) for token in definition["added_tokens"]
        )
        and all(
            _TAG_PATTERN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )
