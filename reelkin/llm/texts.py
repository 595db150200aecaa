"""Executor-side text helpers: size-bounded batching and whitespace tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.arrow import Batches
from reelkin.llm.arrays import split_by_size, flatten_bytes, hash_slices, take_slices

BATCH_BYTES = 2**21


def split_batches_by_bytes(
    batches: Batches, column: str = "text", n_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most ``n_bytes`` of the column, plus one whole value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in split_by_size(sizes, n_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """A batch of tokenized texts: text i has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        return take_slices(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, offsets = flatten_bytes(texts)
    in_word = np.zeros(len(data) + 2, dtype=bool)
    in_word[1:-1] = ~is_space(data)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, offsets),
    )
