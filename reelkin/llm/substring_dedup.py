"""Word-level exact substring deduplication using seed-and-extend.

Documents are grouped by winnowed anchors, which serve as seeds. All occurrences of a seed are then
extended left and right together, one word at a time, and the group splits where their words differ.
Pairs of occurrences are never enumerated, so a passage shared by many documents costs linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from reelkin.llm.arrays import factorize, flatten_bytes, run_start_mask, concat_ranges
from reelkin.llm.repeats import EncodedUnits, remove_repeats
from reelkin.llm.texts import split_words
from reelkin.llm.winnowing import WinnowingParams

MIN_WORDS = 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, **layout: int
) -> DataFrame:
    """Return one row per document: doc_id, n_words, ``removed`` word spans and the ``kept`` text.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a run of ``min_words`` words that also starts earlier, in the same document or in one
    with a smaller ID. Runs are matched against the original input. Spans are maximal, and kept
    words are joined with a single space.

    Null and empty texts have no words, and long texts are not truncated. Among rows with the same
    ID, the earlier start position takes precedence; rows with a null ID sort last. Other columns
    are ignored, and empty input returns no rows. ``layout`` is passed to ``remove_repeats`` and
    does not affect the result.
    """
    if min_words < 2:
        raise ValueError("Passages must be at least 2 words long.")
    winnowing_params = WinnowingParams(min_words, gram=max(min_words // 3, 1))
    return remove_repeats(docs, _SeedMatcher(winnowing_params), **layout).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "removed",
        rtrim(col("kept").cast("string")).alias("kept"),
    )


def _extend_seed_groups(
    groups: np.ndarray, word_ids: np.ndarray, seeds: np.ndarray, steps: range
) -> np.ndarray:
    """Return group IDs per step: row n groups the seeds that still match after the first n steps.

    Words read past the end of a seed's fragment are arbitrary, but no window extends that far.
    """
    groups_by_step = [groups.astype(np.int64)]
    for step in steps:
        next_words = word_ids.take(seeds + step, mode="clip")
        groups_by_step.append(
            factorize(groups_by_step[-1] << 32 | next_words).astype(np.int64)
        )
    return np.stack(groups_by_step)


@dataclass(frozen=True)
class _SeedMatcher:
    anchoring: WinnowingParams
    within_documents = True

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return words.hashes(), words.offsets

    def spelling(self, texts: pa.Array) -> EncodedUnits:
        words = split_words(texts)
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(words.strings(), empty, space)
        )
        return EncodedUnits(data, words.offsets, bounds)

    def window_classes(self, fragments: pa.Array) -> np.ndarray:
        """Assign windows the same class ID if their seeds match when extended to both window ends."""
        (window, gram, _), max_extension = (
            self.anchoring,
            self.anchoring.grams_per_window - 1,
        )
        words = split_words(fragments)
        starts = concat_ranges(words.offsets[:-1], np.diff(words.offsets) - window + 1)
        gram_hashes = self.anchoring.grams(words.hashes())
        n_left = sliding_window_view(gram_hashes, max_extension + 1)[starts].argmin(
            axis=1
        )
        is_new_seed = run_start_mask(starts + n_left)
        seeds = (starts + n_left)[is_new_seed]
        seed_idx = np.cumsum(is_new_seed) - 1

        word_ids = factorize(words.strings())
        seed_groups = _extend_seed_groups(
            np.zeros_like(seeds), word_ids, seeds, range(gram)
        )[-1]
        left_groups = _extend_seed_groups(
            seed_groups, word_ids, seeds, range(-1, -max_extension - 1, -1)
        )
        right_groups = _extend_seed_groups(
            seed_groups, word_ids, seeds, range(gram, window)
        )
        composite_keys = (
            left_groups[n_left, seed_idx] * len(seeds)
            + right_groups[max_extension - n_left, seed_idx]
        )
        return factorize(composite_keys * (max_extension + 1) + n_left)
