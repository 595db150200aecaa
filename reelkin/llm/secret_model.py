"""Classify strings as random or as ordinary identifiers using two character-level Markov models."""

import string
from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
    zip_with,
)

from reelkin.llm.corpus import let, sample_texts

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    character: char_class for char_class in _CHAR_CLASSES for character in char_class
}
_NON_ALPHABET_PATTERN = "[^A-Za-z0-9+/_-]"

# Interpolation weight of the character-class backoff in each transition probability.
_CLASS_BACKOFF_WEIGHT = 0.25

# Common programming words, to supplement corpora that contain little source code.
_CODE_WORDS = """
    abstract account adapter address application array async attribute backup batch binary buffer
    build button cache callback change check class click client column command component config
    connection context controller count create current customer data debug default delete dialog
    display document element enable error event exception export factory field file filter format
    function get global group handler header image import index input instance interface item job
    json key layout length library list listener load lock main manager map max message method
    model module name network node number object option output package page parser path policy
    project property provider proxy public query queue reader request resource response result
    row server service session set size source state status stream string support system table
    task test thread timeout type update user util value version view widget window worker
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log ratio of P(second | first) in random strings to identifiers, per character bigram."""

    log_ratios: tuple[float, ...]

    def score(self, candidate: Column) -> Column:
        """Return the mean log-likelihood ratio per transition, positive if the string looks random.

        Only letters, digits and ``+/_-`` are considered. A string with no transitions scores 0.
        """
        lookup_table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def mean_log_ratio(codes: Column) -> Column:
            n_transitions = greatest(size(codes) - 1, lit(0))
            bigram_indices = zip_with(
                F.slice(codes, 1, n_transitions),
                F.slice(codes, 2, n_transitions),
                lambda first, second: first * len(_ALPHABET) + second,
            )
            total = aggregate(
                bigram_indices, lit(0.0), lambda acc, idx: acc + lookup_table[idx]
            )
            return total / greatest(n_transitions, lit(1))

        codes = transform(
            _split_characters(candidate), lambda c: F.position(c, lit(_ALPHABET)) - 1
        )
        return let(codes, mean_log_ratio)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``sample`` and ``is_random``, skipping rows where either is null.

    Only the transition counts are collected to the driver, at most two per character bigram.
    """
    characters = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random", _split_characters(col("sample")).alias("characters")
    )
    transitions = characters.selectExpr(
        "*", "posexplode(slice(characters, 2, size(characters))) AS (place, second)"
    ).selectExpr("is_random", "characters[place] AS first", "second")
    counts = {True: Counter(), False: Counter()}
    for is_random, first, second, n in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        counts[is_random][first, second] = n
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(log(p_random / p_identifier), 3)
            for p_random, p_identifier in prob_pairs
        )
    )


def generate_training_samples(
    docs: DataFrame, max_texts: int = 200, n_synthetic: int = 4000
) -> DataFrame:
    """Generate ``sample`` and ``is_random`` training rows for users without labeled data.

    Identifiers are phrases formatted in common naming conventions. They come from at most
    ``max_texts`` corpus texts, plus ``n_synthetic`` phrases of common programming words. The
    ``n_synthetic`` random samples are hash digests in common key encodings.
    """
    ids = docs.sparkSession.range(n_synthetic, numPartitions=1)
    phrase_pattern = lit(r"(?<!\S)[A-Za-z][a-z]{1,15}(?: [a-z]{2,16}){2}(?!\S)")
    corpus_phrases = sample_texts(docs, max_texts).select(
        explode(regexp_extract_all("text", phrase_pattern, 0)).alias("phrase")
    )
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        _pick_by_hash(code_words, col("id"), lit(position)) for position in range(3)
    ]
    phrases = corpus_phrases.union(ids.select(concat_ws(" ", *sampled_words)))
    identifiers = phrases.select(_synthetic_identifier(lower("phrase")), lit(False))
    secrets = ids.select(_synthetic_secret(col("id")), lit(True))
    return identifiers.union(secrets).toDF("sample", "is_random")


def _split_characters(text: Column) -> Column:
    return split(regexp_replace(text, _NON_ALPHABET_PATTERN, ""), "")


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(second | first) for all bigrams, with backoff to character-class transitions."""
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (first, second), n in counts.items():
        char_totals[first] += n
        class_totals[_CHAR_TO_CLASS[first]] += n
        class_transitions[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += n

    def probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        class_prob = (class_transitions[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        prior = class_prob / len(target)
        bigram_prob = (counts[first, second] + prior) / (char_totals[first] + 1)
        return _CLASS_BACKOFF_WEIGHT * prior + (1 - _CLASS_BACKOFF_WEIGHT) * bigram_prob

    return [probability(first, second) for first in _ALPHABET for second in _ALPHABET]


def _pick_by_hash(choices: Column, *seed: Column) -> Column:
    return choices[pmod(xxhash64(*seed), size(choices)).cast("int")]


def _synthetic_identifier(phrase: Column) -> Column:
    joined = [
        replace(phrase, lit(" "), lit(separator)) for separator in ("_", "-", "/", "")
    ]
    snake_case = joined[0]
    pascal_case = replace(initcap(phrase), lit(" "))
    suffix = pmod(F.hash(phrase), lit(2100)).cast("string")
    styles = [
        *joined,
        pascal_case,
        upper(snake_case),
        concat_ws("_", snake_case, suffix),
    ]
    return _pick_by_hash(
        array(*styles, concat(pascal_case, left(suffix, lit(2)))), phrase
    )


def _synthetic_secret(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = regexp_replace(base64, "[+/=]", "")
    base36 = regexp_replace(base62, "[a-z]", "")
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        base62,
        base36,
        lower(base36),
    ]
    return _pick_by_hash(array(*encodings), seed)
