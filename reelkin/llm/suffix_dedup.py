"""Byte-level exact substring deduplication across documents, using a suffix array.

A suffix array and its Burrows-Wheeler transform (BWT) are built for each shard of the corpus. The
longest common prefix (LCP) array is then computed by breadth-first backward extension, shortest
prefixes first (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum
match length: suffixes that are still indistinguishable at that depth start with the same window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.arrays import (
    flatten_bytes,
    sliding_uint64,
    run_start_mask,
    concat_ranges,
    sort_with_order,
)
from reelkin.llm.repeats import EncodedUnits, remove_repeats
from reelkin.llm.winnowing import WinnowingParams

MIN_BYTES = 50

_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **layout: int
) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, ``removed`` spans and the ``kept`` bytes.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs in
    a document with a smaller ID. Substrings are matched against the original input, and repeats
    within a single document are kept. A span is a maximal run of removed bytes; it may split a
    multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID sort last. Other columns are ignored,
    and empty input returns no rows. ``layout`` is passed to ``remove_repeats`` and does not affect
    the result.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    winnowing_params = WinnowingParams(
        min_bytes, gram=max(min_bytes // 16, 1) * 8, stride=8
    )
    result = remove_repeats(docs, _SuffixMatcher(winnowing_params), **layout)
    return result.withColumnRenamed("n_units", "n_bytes")


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the rank of each suffix by prefix doubling.

    The last symbol must be smaller than all others. Each pass sorts only the suffixes still tied.
    """
    size = len(text)
    keys, depth = _pack_prefixes(text)
    suffixes = np.arange(size)
    ranks = np.empty(size, dtype=np.int64)
    tied = np.arange(size)
    while len(tied):
        order, keys = sort_with_order(keys)
        reordered = suffixes[tied] = suffixes[tied[order]]
        is_run_start = np.append(run_start_mask(keys), True)
        group_ranks = ranks[reordered] = np.maximum.accumulate(tied * is_run_start[:-1])
        (still_tied,) = np.nonzero(~(is_run_start[:-1] & is_run_start[1:]))
        tied = tied[still_tied]
        keys = group_ranks[still_tied] * size + ranks[reordered[still_tied] + depth]
        depth *= 2
    return suffixes, ranks


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor, capped at ``limit``.

    ``bwt`` is the Burrows-Wheeler transform. Level n holds suffix array intervals that share a
    prefix of n symbols. Each is extended backwards by every symbol that occurs in it. If a new
    interval ends at an unvisited boundary, the LCP there is n, and only those intervals advance to
    the next level.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_run_start = np.append(run_start_mask(bwt[symbol_order]), True)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), dtype=np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(
        is_run_start[:-1], -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        is_run_start[1:], size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, limit, dtype=np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(limit):
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < np.repeat(lows, widths))
        last_rows = rows.compress(
            next_occurrence.take(rows) >= np.repeat(highs, widths)
        )
        # The intervals of one level are disjoint, so their bounds pair up once both are sorted.
        lows = np.sort(lf_mapping.take(first_rows))
        highs = np.sort(lf_mapping.take(last_rows)) + 1
        (unvisited,) = np.nonzero(lcp.take(highs) == limit)
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = length
    return lcp[:-1]


def _pack_prefixes(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an integer; return the keys and the prefix length."""
    codes = np.cumsum(np.bincount(text) > 0) - 1
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = (63 - len(text).bit_length()) // symbol_bits
    padded = np.append(codes[text], np.zeros(depth, dtype=np.int64))
    keys = np.zeros(len(text), dtype=np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(text)]
    return keys, depth


@dataclass(frozen=True)
class _SuffixMatcher:
    anchoring: WinnowingParams
    within_documents = False

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        return sliding_uint64(data), offsets

    def spelling(self, texts: pa.Array) -> EncodedUnits:
        return EncodedUnits(*flatten_bytes(texts))

    def window_classes(self, fragments: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(fragments)
        text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        text[-1] = _END
        suffixes, ranks = suffix_array(text)
        window = self.anchoring.window
        interval_ids = np.cumsum(bounded_lcp_array(text[suffixes - 1], window) < window)
        starts = offsets[:-1] + np.arange(len(fragments))
        return interval_ids[ranks[concat_ranges(starts, np.diff(offsets) - window + 1)]]
