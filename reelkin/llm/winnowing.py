"""Splitting texts into fragments by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is its n-gram with the minimum hash. It depends only on the window's content, so
identical windows have the same anchor regardless of position. A fragment is a run of consecutive
windows with the same anchor, and every window belongs to exactly one fragment.
"""

from typing import NamedTuple

import numpy as np

from reelkin.llm.arrays import hash_ngrams, mix64, run_start_mask, owners, concat_ranges

MAX_FRAGMENT_WINDOWS = 128

_CACHE_BLOCK_SIZE = 2**14


class WinnowingParams(NamedTuple):
    """The window and n-gram sizes, in input units. Each input hash covers ``stride`` units."""

    window: int
    gram: int
    stride: int = 1

    @property
    def grams_per_window(self) -> int:
        """The number of n-grams in a window, each of which is a candidate anchor."""
        return self.window - self.gram + 1

    def grams(self, hashes: np.ndarray) -> np.ndarray:
        """Return the hash of the n-gram at each position."""
        return hash_ngrams(hashes, self.gram // self.stride, self.stride)


class Fragments(NamedTuple):
    """Runs of consecutive windows, each with a start position, a window count and an anchor.

    If ``recurs`` is false, the windows share one occurrence of the anchor, so they are distinct.
    """

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray

    def pick(self, indexer: np.ndarray) -> "Fragments":
        """Select fragments by boolean mask or index array."""
        return Fragments(*(column[indexer] for column in self))


def split_into_fragments(
    hashes: np.ndarray, offsets: np.ndarray, params: WinnowingParams
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments. No window crosses a text boundary."""
    positions, anchors = _find_anchor_changes(
        hashes, offsets[-1] - params.window + 1, params
    )
    (run_starts,) = np.nonzero(run_start_mask(anchors))
    changes = positions[run_starts]
    anchors = mix64(anchors[run_starts])
    recurs = np.diff(run_starts, append=len(positions)) > 1
    window_ends = np.maximum(offsets[1:] - params.window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([changes, offsets, window_ends]), kind="stable")
    bounds = bounds[run_start_mask(bounds)]
    is_within_text = bounds[:-1] < np.repeat(
        window_ends, np.diff(np.searchsorted(bounds, offsets))
    )
    change_idx = owners(
        np.diff(np.searchsorted(bounds, changes), append=len(bounds) - 1)
    )
    runs = Fragments(
        bounds[:-1],
        np.diff(bounds) * is_within_text,
        anchors[change_idx],
        recurs[change_idx],
    )

    n_parts = -(-runs.n_windows // MAX_FRAGMENT_WINDOWS)
    parts = runs.pick(owners(n_parts))
    part_offsets = concat_ranges(0, n_parts) * MAX_FRAGMENT_WINDOWS
    n_windows = np.minimum(parts.n_windows - part_offsets, MAX_FRAGMENT_WINDOWS)
    return parts._replace(starts=parts.starts + part_offsets, n_windows=n_windows)


def _find_anchor_changes(
    hashes: np.ndarray, n_windows: int, params: WinnowingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchor hashes of the windows where the anchor may have moved."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, _CACHE_BLOCK_SIZE):
        n_hashes = (
            min(_CACHE_BLOCK_SIZE, n_windows - start) + params.window - params.stride
        )
        gram_hashes = params.grams(
            np.ascontiguousarray(hashes[start : start + n_hashes])
        )
        min_hashes = _sliding_minimum(gram_hashes, params.grams_per_window)
        has_moved = run_start_mask(min_hashes)
        has_moved[1:] |= gram_hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        (moved_idx,) = np.nonzero(has_moved)
        positions.append(start + moved_idx)
        anchors.append(min_hashes[moved_idx])
    return np.concatenate(positions), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
