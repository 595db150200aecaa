"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i of a block goes to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes emit
32-bit words into one stream, so a step over all lanes takes a few vector operations. States are
checkpointed at regular intervals, so each segment can be decoded and verified independently.
"""

import zlib
from typing import NamedTuple

import numpy as np

from reelkin.llm.arrays import lengths_to_offsets

PRECISION = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(2**32)


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


class EncodedBlock(NamedTuple):
    """An encoded sequence of symbols.

    Segment s starts from row s of ``states`` at word ``word_offsets[s]`` of the payload, and
    ``checksums[s]`` is the CRC-32 of its symbols.
    """

    n_symbols: int
    n_lanes: int
    states: bytes
    word_offsets: list[int]
    checksums: list[int]
    payload: bytes


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION``, giving every observed symbol at least 1."""
    is_observed = counts > 0
    free_slots = 2**PRECISION - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(f"At most {2**PRECISION} distinct symbols can be coded.")
    frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table from ``normalize_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        """Encode symbols in reverse order, so that decoding runs forwards."""
        n_lanes = min(max(len(symbols) // STEPS_PER_SEGMENT, 1), MAX_LANES)
        segment_size = n_lanes * STEPS_PER_SEGMENT
        segments = [
            symbols[start : start + segment_size]
            for start in range(0, len(symbols), segment_size)
        ]
        states = np.full(n_lanes, _STATE_LOWER_BOUND, dtype="<u8")
        checkpoints, streams = [], []
        for segment in reversed(segments):
            streams.insert(0, self._push(segment, states))
            checkpoints.insert(0, states.tobytes())
        return EncodedBlock(
            n_symbols=len(symbols),
            n_lanes=n_lanes,
            states=b"".join(checkpoints),
            word_offsets=lengths_to_offsets([len(words) for words in streams]).tolist(),
            checksums=[zlib.crc32(segment.astype("<u4")) for segment in segments],
            payload=b"".join(words.tobytes() for words in streams),
        )

    def _push(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode symbols into ``states`` in place and return the emitted words in decoding order."""
        frequencies = self._frequencies.take(symbols)
        first_slots = self._first_slots.take(symbols)
        if not frequencies.all():
            raise ValueError("A symbol is missing from the frequency table.")
        emitted = []
        for start in reversed(range(0, len(symbols), len(states))):
            step = slice(start, start + len(states))
            frequency = frequencies[step]
            state = states[: len(frequency)]
            (overflow_lanes,) = (state >> (64 - PRECISION) >= frequency).nonzero()
            emitted.append(state[overflow_lanes])
            state[overflow_lanes] = emitted[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION) + remainder + first_slots[step]
        return np.concatenate(emitted[::-1]).astype("<u4")

    def decode(self, block: EncodedBlock) -> np.ndarray:
        """Decode all symbols in a block."""
        segments = [self.decode_segment(block, i) for i in range(len(block.checksums))]
        return np.concatenate([np.empty(0, "<u4"), *segments])

    def decode_segment(self, block: EncodedBlock, segment_idx: int) -> np.ndarray:
        """Decode and verify one segment without reading the rest of the payload."""
        n_lanes = block.n_lanes
        segment_size = block.n_lanes * STEPS_PER_SEGMENT
        states = (
            np.frombuffer(block.states, "<u8").reshape(-1, n_lanes)[segment_idx].copy()
        )
        word_start, word_end = block.word_offsets[segment_idx : segment_idx + 2]
        words = np.frombuffer(block.payload, "<u4")[word_start:word_end]
        symbols = np.empty(
            min(segment_size, block.n_symbols - segment_idx * segment_size), dtype="<u4"
        )
        for start in range(0, len(symbols), n_lanes):
            state = states[: len(symbols) - start]
            slot = state & (2**PRECISION - 1)
            symbol = symbols[start : start + n_lanes] = self._symbol_of_slot.take(
                slot.view("<i8")
            )
            state >>= PRECISION
            state *= self._frequencies.take(symbol)
            state += slot - self._first_slots.take(symbol)
            (underflow_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError(f"Segment {segment_idx} ends early.")
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        if zlib.crc32(symbols) != block.checksums[segment_idx]:
            raise CorruptBlockError(f"Segment {segment_idx} fails its checksum.")
        return symbols
