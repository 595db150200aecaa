"""Tests for secret scanning. All credentials in this file are fake."""

import math
import random
import re
import string
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from reelkin.llm.secret_model import fit_randomness_model, generate_training_samples
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "Q7ZX2M9KD4WB8TNC"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*((n, generate_text(n, 300)) for n in range(20)), *EDGE_CASE_ROWS]
    )
    return fit_randomness_model(generate_training_samples(docs))


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    fitted = fit_randomness_model(
        make_df(spark, rows, "sample string, is_random boolean")
    )
    scores = spark.range(1).select(
        *(fitted.score(lit(s)) for s in ("bababa", "aaabbb", "a", ""))
    )
    alternating, repeated, *too_short = scores.first()
    assert alternating > 0 > repeated and too_short == [0, 0]


def transition_probability(samples: list[str], first: str, second: str) -> float:
    classes = [string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-"]
    source, target = (
        next(c for c in classes if character in c) for character in (first, second)
    )
    bigrams = [bigram for sample in samples for bigram in pairwise(sample)]
    after_class, after_first = (
        [b for a, b in bigrams if a in chars] for chars in (source, first)
    )
    prior = (
        (sum(b in target for b in after_class) + 1)
        / (len(after_class) + 4)
        / len(target)
    )
    return 0.25 * prior + 0.75 * (after_first.count(second) + prior) / (
        len(after_first) + 1
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    keys = [HEX_SECRET, AWS_ACCESS_KEY, "x9+Qz/7b"]
    names = ["user_name", "getUserName2", "a-b/c"]
    rows = [(sample, sample in keys) for sample in keys + names]
    fitted = fit_randomness_model(
        make_df(spark, rows, "sample string, is_random boolean")
    )
    candidates = ["9f86Qz", "username", "Z_9-a"]

    scores = (
        spark.range(1).select(*(fitted.score(lit(text)) for text in candidates)).first()
    )

    def log_ratio(bigram: tuple[str, str]) -> float:
        return math.log(
            transition_probability(keys, *bigram)
            / transition_probability(names, *bigram)
        )

    expected = [mean(map(log_ratio, pairwise(text))) for text in candidates]
    assert list(scores) == pytest.approx(expected, abs=5e-4)
