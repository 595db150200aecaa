"""NumPy helpers for ragged arrays: slices of a flat array, runs and 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the slice index of each element, given the lengths of consecutive slices."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative integer keys, and the sorted keys."""
    keys, index_bits = keys.astype(np.int64, copy=False), len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Pack the index into the low bits, since sort is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (2**index_bits - 1), packed >> index_bits


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most one element."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def take_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy possibly overlapping slices of a byte array into an Arrow array."""
    bounds = np.empty(2 * len(starts) + 2, dtype=np.int64)
    bounds[0], bounds[1:-1:2], bounds[2:-1:2], bounds[-1] = 0, starts, ends, len(data)
    # The even-indexed values of this view are the gaps between slices and are never read.
    return to_binary_array(data, bounds).take(np.arange(1, len(bounds) - 1, 2))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary view of consecutive slices of a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating null as empty."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a byte array."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    if len(long_ids := np.flatnonzero(lengths > 8)):
        n_tail_chunks = (lengths[long_ids] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        ids = np.repeat(long_ids, n_tail_chunks)
        tail = (
            chunks[starts[ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[ids] - offsets, 8)]
        )
        tail = mix64(tail + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_ids] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_chunks)[:-1]
        )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, n: int, stride: int = 1) -> np.ndarray:
    """Hash every complete sliding window of ``n`` hashes spaced ``stride`` apart."""
    n_grams = max(len(hashes) - (n - 1) * stride, 0)
    ngram_hashes = np.zeros(n_grams, dtype=np.uint64)
    for offset in range(0, n * stride, stride):
        ngram_hashes += hashes[offset : offset + n_grams]
        ngram_hashes *= GOLDEN_RATIO_64
    return ngram_hashes
