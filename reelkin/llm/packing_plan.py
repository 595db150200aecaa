"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

Planning time and plan size depend on the sequence capacity, not on the number of pieces: each
pattern of lengths is found once and then repeated as often as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths shared by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that use exactly ``counts[n]`` pieces of each length n.

    The capacity is the last index of ``counts``. Each sequence starts with the longest remaining
    pieces. If up to three more pieces fill it exactly, that pattern is repeated as often as
    possible. Pieces with no exact fit are packed by best-fit decreasing.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    residuals = np.zeros_like(counts)
    patterns = []
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            if lengths := inventory.exact_fill(inventory.opening()):
                patterns.append(PackingPattern(lengths, inventory.use_up(lengths)))
            else:
                residuals[length] = inventory.use_up((length,))
    return patterns + best_fit_decreasing(residuals)


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, processing identical sequences in bulk."""
    capacity = len(counts) - 1
    bins_by_gap = [(capacity, PackingPattern((), int(counts.sum())))]
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            gap, (lengths, n_open) = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_open, remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < n_open:
                insort(bins_by_gap, (gap, PackingPattern(lengths, n_open - n_filled)))
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in bins_by_gap if pattern.lengths]


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums reachable from their lengths.

    ``_ways[n, s]`` is the number of ordered n-tuples of available lengths that sum to s. Sums are
    small integers, so they index the array directly. The index is updated whenever a length is
    exhausted.
    """

    _MAX_FILLERS = 3

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._capacity = len(counts) - 1
        self._ways = np.zeros((self._MAX_FILLERS + 1, len(counts)), dtype=np.int64)
        self._ways[0, 0] = 1
        for n in range(1, self._MAX_FILLERS + 1):
            self._ways[n] = np.convolve(self._ways[n - 1], counts > 0)[: len(counts)]

    def opening(self) -> tuple[int, ...]:
        """Select initial pieces, longest first, until the gap is small enough for the sum index."""
        lengths, gap = [], self._capacity
        for length in np.flatnonzero(self.counts)[::-1].tolist():
            for _ in range(self.counts[length]):
                if lengths and 2 * gap <= (2 * self._MAX_FILLERS - 1) * length:
                    return tuple(lengths)
                lengths.append(length)
                gap -= length
        return tuple(lengths)

    def exact_fill(self, initial_lengths: tuple[int, ...]) -> tuple[int, ...] | None:
        """Extend ``initial_lengths`` to full capacity with the fewest pieces, or return None."""
        available = self.counts - np.bincount(
            initial_lengths, minlength=len(self.counts)
        )
        gap = self._capacity - sum(initial_lengths)
        for n in np.flatnonzero(self._ways[:, gap]):
            if (fillers := self._complement(gap, n, available)) is not None:
                return initial_lengths + fillers
        return None

    def _complement(
        self, gap: int, n: int, available: np.ndarray
    ) -> tuple[int, ...] | None:
        """Find ``n`` available pieces that sum to ``gap``, trying frequent lengths first."""
        if n == 0:
            return ()
        n_completions = self._ways[n - 1, gap::-1] if n != 2 else available[gap::-1]
        scores = available[: gap + 1] * n_completions.astype(float)
        candidates = np.flatnonzero(scores)
        for length in candidates[
            np.argsort(-scores[candidates], kind="stable")
        ].tolist():
            available[length] -= 1
            other_lengths = self._complement(gap - length, n - 1, available)
            available[length] += 1
            if other_lengths is not None:
                return (length, *other_lengths)
        return None

    def use_up(self, lengths: tuple[int, ...]) -> int:
        """Consume as many repeats of the pattern as the counts allow and return that number."""
        required = Counter(lengths)
        n_repeats = min(int(self.counts[length]) // n for length, n in required.items())
        for length, n in required.items():
            self.counts[length] -= n * n_repeats
            if not self.counts[length]:
                self._forget(length)
        return n_repeats

    def _forget(self, length: int) -> None:
        """Remove every tuple that contains ``length`` one, two or three times from the index."""
        empty, singles, pairs, triples = self._ways

        def shift(ways: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, dtype=np.int64), ways])[
                : len(ways)
            ]

        singles -= shift(empty, 1)
        pairs -= 2 * shift(singles, 1) + shift(empty, 2)
        triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(empty, 3)
