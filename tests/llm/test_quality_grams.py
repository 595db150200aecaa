"""Tests for hashed n-grams, their counts and their weights against a Python reference."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm.quality_grams import (
    N_FAMILIES,
    N_HASH_BUCKETS,
    SHRINKAGE_NGRAMS,
    FIXED_POINT_SCALE,
    HashedNgrams,
    count_ngrams,
    mean_ngram_weights,
    gram_weights,
    extract_hashed_ngrams,
)
from reelkin.llm.texts import split_words
from tests.llm.corpora import generate_text

TEXTS = [
    None,
    "the cat, The cat sat.",
    "",
    " \n",
    "a",
    "é漢 the cat",
    generate_text(1, 12, 6),
    "",
]


def compute_ngrams(texts: list[str | None]) -> list[HashedNgrams]:
    column = pa.array(texts, pa.string())
    return extract_hashed_ngrams(column, split_words(column))


def reference_ngrams(text: str | None) -> list[list]:
    data = (text or "").encode()
    words = [word.rstrip(b",.") for word in data.lower().split()]
    bigrams = [tuple(words[n : n + 2]) for n in range(len(words))]
    return [words, bigrams, [data[n : n + 3] for n in range(len(data))]]


@pytest.mark.parametrize("family", range(N_FAMILIES), ids=["words", "pairs", "triples"])
def test_buckets_counts_and_mean_weights_match_python_reference(family):
    rng = np.random.default_rng(0)
    families = compute_ngrams(TEXTS)
    expected_ngrams = [reference_ngrams(text)[family] for text in TEXTS]
    ngram_bucket_pairs = set(
        zip(sum(expected_ngrams, []), families[family].slots.tolist(), strict=True)
    )
    bucket_by_ngram = dict(ngram_bucket_pairs)
    assert (
        len(ngram_bucket_pairs)
        == len(bucket_by_ngram)
        == len(set(bucket_by_ngram.values()))
    )

    posteriors = rng.integers(0, 5, (len(TEXTS), 1)) / 4
    weights = rng.integers(
        -30_000, 30_000, (1, N_FAMILIES, N_HASH_BUCKETS), dtype=np.int16
    )
    counts, means = np.zeros((2, N_HASH_BUCKETS)), []
    for ngrams, (posterior,) in zip(expected_ngrams, posteriors):
        for ngram in ngrams:
            counts[
                :, bucket_by_ngram[ngram]
            ] += FIXED_POINT_SCALE, FIXED_POINT_SCALE * (1 - posterior)
        total = sum(int(weights[0, family, bucket_by_ngram[ngram]]) for ngram in ngrams)
        means.append(total / FIXED_POINT_SCALE / (len(ngrams) + SHRINKAGE_NGRAMS))
    assert np.array_equal(count_ngrams(families, posteriors)[:, family], counts)
    assert mean_ngram_weights(families, weights)[:, family] == pytest.approx(means)


def test_only_discriminative_ngrams_get_nonzero_weights():
    texts = [f"both {'bad' if n < 50 else 'good'}" for n in range(200)]
    weights = gram_weights(
        count_ngrams(compute_ngrams(texts), (np.arange(200) >= 50)[:, None])
    )
    bad, good, both, new = mean_ngram_weights(
        compute_ngrams(["bad", "good", "both", "new"]), weights
    )[:, 0]
    assert bad < 0 < good and both == new == 0


def test_very_long_text_is_counted_without_truncation():
    counts = count_ngrams(compute_ngrams(["word " * 600_000 + "last"]), np.ones((1, 1)))
    assert np.count_nonzero(counts[0, 0]) == 2
