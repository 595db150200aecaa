"""Hashed word, word bigram and byte trigram features, weighted using posterior labels.

There are too many of these features for Newton's method. Each is instead weighted by the log ratio
of its frequency in good and bad texts, and the scorer learns only one coefficient per n-gram
family, so it stays linear in all of them (Wang and Manning, "Baselines and Bigrams", 2012). Counts
and weights are fixed-point integers, so sums do not depend on the order of the texts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import GOLDEN_RATIO_64, flatten_bytes, mix64
from reelkin.llm.quality_signals import hash_normalized_words
from reelkin.llm.texts import Words

N_FAMILIES = 3
N_HASH_BUCKETS = 2**16

# The fixed-point representation of a count of one, or a weight of one nat.
FIXED_POINT_SCALE = 256

# Pseudocount that shrinks a text's mean weight towards zero, since short texts give noisy means.
SHRINKAGE_NGRAMS = 30

# Longer texts have all their n-grams counted, but are downweighted to a total of about this many.
_NGRAMS_PER_TEXT = 2_000

# A bucket gets a nonzero weight only if its count in bad texts differs from the expected count by
# more than this many standard deviations.
_MIN_DEVIATIONS = 4


class HashedNgrams(NamedTuple):
    """Hash buckets of one n-gram family. Text i spans ``slots[offsets[i] : offsets[i + 1]]``."""

    slots: np.ndarray
    offsets: np.ndarray


def extract_hashed_ngrams(texts: pa.Array, words: Words) -> list[HashedNgrams]:
    """Hash all words, word bigrams and byte trigrams, zero-padding each text's trailing n-grams."""
    unigrams = hash_normalized_words(words)
    bigrams = mix64(unigrams * GOLDEN_RATIO_64 + _next_values(unigrams, words.offsets))
    data, byte_offsets = flatten_bytes(texts)
    trigrams = data.astype(np.uint32)
    for _ in range(2):
        data = _next_values(data, byte_offsets)
        trigrams <<= 8
        trigrams |= data
    trigrams *= np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
    families = (
        (unigrams, words.offsets),
        (bigrams, words.offsets),
        (trigrams, byte_offsets),
    )
    return [HashedNgrams(_top_bits(hashes), offsets) for hashes, offsets in families]


def count_ngrams(families: list[HashedNgrams], posteriors: np.ndarray) -> np.ndarray:
    """Count n-grams by group, family and bucket. Groups are all texts, then each aspect's bad ones.

    ``posteriors`` has one row per text, with its probability of being good in each aspect.
    """
    group_probs = np.column_stack([np.ones(len(posteriors)), 1 - posteriors]).T
    counts = np.zeros((len(group_probs), N_FAMILIES, N_HASH_BUCKETS), dtype=np.int64)
    for family, (buckets, offsets) in enumerate(families):
        lengths = np.diff(offsets)
        text_weights = np.ceil(
            FIXED_POINT_SCALE * _NGRAMS_PER_TEXT / np.maximum(lengths, _NGRAMS_PER_TEXT)
        )
        for group, probs in enumerate(group_probs):
            increments = np.repeat(np.rint(text_weights * probs), lengths)
            counts[group, family] = np.bincount(buckets, increments, N_HASH_BUCKETS)
    return counts


def gram_weights(counts: np.ndarray) -> np.ndarray:
    """Compute log-ratio weights by aspect, family and bucket. Positive values indicate good text."""
    total = counts[:1] / FIXED_POINT_SCALE
    bad = counts[1:] / FIXED_POINT_SCALE
    bad_rate = bad.sum(axis=2, keepdims=True) / np.maximum(
        total.sum(axis=2, keepdims=True), 1
    )
    expected = total * bad_rate
    log_ratios = (
        np.log1p(total - bad)
        - np.log1p(total - expected)
        + np.log1p(expected)
        - np.log1p(bad)
    )
    is_significant = np.abs(bad - expected) > _MIN_DEVIATIONS * np.sqrt(
        expected * (1 - bad_rate) + 1
    )
    return np.rint(FIXED_POINT_SCALE * log_ratios * is_significant).astype(np.int16)


def mean_ngram_weights(families: list[HashedNgrams], weights: np.ndarray) -> np.ndarray:
    """Return each text's mean n-gram weights, with columns ordered by aspect and then family."""
    means = np.zeros((len(families[0].offsets) - 1, len(weights), N_FAMILIES))
    for family, (buckets, offsets) in enumerate(families):
        lengths = np.diff(offsets)
        (non_empty,) = np.nonzero(lengths)
        for aspect, table in enumerate(weights[:, family]):
            sums = np.add.reduceat(table[buckets], offsets[non_empty], dtype=np.int64)
            means[non_empty, aspect, family] = (
                sums / FIXED_POINT_SCALE / (lengths[non_empty] + SHRINKAGE_NGRAMS)
            )
    return means.reshape(-1, len(weights) * N_FAMILIES)


def _next_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shift the values left by one within each text, filling its last position with 0."""
    padded = np.zeros(len(values) + 1, dtype=values.dtype)
    padded[:-1] = values
    padded[offsets] = 0
    return padded[1:]


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize - 16)).astype(np.uint16)
