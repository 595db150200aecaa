"""Bags of word shingles, their BagMinHash signatures (Ertl, 2018) and their exact similarities.

The weighted Jaccard similarity of two bags is the sum of the element-wise minimum counts divided
by the sum of the maximum counts. Each component of two signatures matches with exactly that
probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    owners,
    concat_ranges,
)
from reelkin.llm.texts import split_words

_MAX_POINTS_PER_DRAW = 32
_CELLS_PER_PRODUCT = 2**22


class Bags(NamedTuple):
    """Shingle multisets for a batch of texts: distinct shingles, their counts and text indexes."""

    shingles: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "Bags":
        """Shingle the ASCII-lowercased texts. A text that is too short is padded to one shingle."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        n_padding = np.maximum(shingle_size - n_words, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_padding), 0)
        sizes = n_words + n_padding - shingle_size + 1
        starts = concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], sizes)
        shingles = mix64(hash_ngrams(padded, shingle_size)[starts])
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], counts, owners(sizes)[run_starts], sizes)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for each (shingle, occurrence number) pair, and the index of its text."""
        ranks = concat_ranges(0, self.counts).astype(np.uint64)
        return np.repeat(self.shingles, self.counts) + ranks * GOLDEN_RATIO_64, owners(
            self.sizes
        )


def compute_signatures(bags: Bags, n_components: int) -> np.ndarray:
    """Compute one signature row per bag, holding the minimum point assigned to each component.

    A shingle's weight axis is split into ranges (0, 1], (1, 2], (2, 4], ..., each with a Poisson
    process whose rate is the range's width. Each point gets a uniformly random weight level in its
    range, is accepted if the shingle's weight reaches that level, and is assigned to a random
    component. All draws are seeded by shingle and range, so bags agree on every level they share.
    Points are generated in ascending order, and a process stops once it passes the maximum of its
    bag's signature.
    """
    n_ranges = np.frexp(bags.counts - 1)[1] + 1
    shingle_ids = owners(n_ranges)
    depth = concat_ranges(0, n_ranges)
    lower_bound = (1 << depth) >> 1
    width = np.maximum(lower_bound, 1).astype(float)
    coverage = (bags.counts[shingle_ids] - lower_bound) / width
    seed, bag = (
        mix64(bags.shingles[shingle_ids] + depth.astype(np.uint64)),
        bags.owners[shingle_ids],
    )

    signatures = np.full((len(bags.sizes), n_components), np.inf)
    time, n_drawn = np.zeros(len(seed)), 0
    while len(seed):
        n_points = min(1 + n_drawn // 3, _MAX_POINTS_PER_DRAW)
        counters = np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
        bits = mix64(seed + counters[:, None] * GOLDEN_RATIO_64)
        bits32 = bits.view("<u4")
        neg_gaps = np.log((bits32[:, ::2] + 0.5) * 2.0**-32) / width
        points = time - (np.cumsum(neg_gaps, axis=0) if n_points > 1 else neg_gaps)
        time, n_drawn = points[-1].copy(), n_drawn + n_points

        (partial_ranges,) = np.nonzero(coverage < 1)
        is_rejected = (
            mix64(bits[:, partial_ranges]) * 2.0**-64 >= coverage[partial_ranges]
        )
        points[:, partial_ranges] = np.where(
            is_rejected, np.inf, points[:, partial_ranges]
        )
        flat_indexes = bag * n_components + (
            bits32[:, 1::2].astype(np.int64) * n_components >> 32
        )
        np.minimum.at(signatures.reshape(-1), flat_indexes.ravel(), points.ravel())

        (active,) = np.nonzero(time < signatures.max(axis=1)[bag])
        seed, bag, width, coverage, time = (
            x[active] for x in (seed, bag, width, coverage, time)
        )
    return signatures.astype(np.float32)


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a signed 64-bit hash for each LSH band of each signature."""
    bands = signatures.view(np.uint32).reshape(len(signatures), n_bands, -1)
    hashes = mix64(np.arange(n_bands, dtype=np.uint64))
    for component in np.moveaxis(bands, 2, 0):
        hashes = mix64(hashes + component)
    return hashes.view(np.int64)


def similarities(bags: Bags) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarities for a small set of bags.

    Only the off-diagonal entries are meaningful.
    """
    occurrences, rows = bags.occurrences()
    codes = factorize(occurrences)
    is_shared = np.bincount(codes) > 1
    (shared,) = np.nonzero(is_shared[codes])
    rows = rows[shared]
    columns = (np.cumsum(is_shared) - 1)[codes[shared]]
    n_bags = len(bags.sizes)
    n_columns = int(is_shared.sum())
    intersections = np.zeros((n_bags, n_bags))
    chunk_size = _CELLS_PER_PRODUCT // n_bags
    for start in range(0, n_columns, chunk_size):
        incidence = np.zeros(
            (n_bags, min(chunk_size, n_columns - start)), dtype=np.float32
        )
        (in_chunk,) = np.nonzero((columns >= start) & (columns < start + chunk_size))
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (bags.sizes[:, None] + bags.sizes - intersections)
