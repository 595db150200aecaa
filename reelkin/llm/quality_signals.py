"""Text metrics, heuristic labelling functions and hashed features for the quality classifier."""

import itertools
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import (
    hash_ngrams,
    hash_slices,
    mix64,
    run_start_mask,
    owners,
    concat_ranges,
)
from reelkin.llm.texts import Words, split_words

N_FEATURES = 1024

# Common English terms of abuse. Pass a custom list for other languages.
INSULTS = tuple("""
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
    """.split())

# Byte classes. Non-ASCII bytes count as letters.
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_BYTE_CLASSES = np.full(256, _SYMBOL, dtype=np.uint8)
_BYTE_CLASSES[128:] = _BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LETTER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,;:?'\"()-")] = _PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE

# Pseudocount that shrinks word shape frequencies towards zero, since they are noisy in short texts.
_SHRINKAGE_WORDS = 30

# To handle text without whitespace, a long word counts as several fixed-size pieces and is checked
# for repeated segments.
_PIECE_BYTES = 16
_SEGMENT_BYTES = 32

# Random letters are nearly uniform (evenness near 1). Natural language stays well below this value.
_NATURAL_EVENNESS = 0.8
_ALPHABET_SIZE = len(string.ascii_lowercase)

_RATIO_THRESHOLDS = np.array(
    [0.001, 0.002, 0.005, 0.01, 0.015, 0.02, *np.arange(1, 20) / 20]
)
_COUNT_THRESHOLDS = np.array([0, 1, 2, 3, 5, 7, 11, 15, 31])


class WordLists(NamedTuple):
    """Inherently abusive words, and suspect words that indicate abuse only when several occur."""

    insults: tuple[str, ...] = INSULTS
    suspects: tuple[str, ...] = ()


class TextMetrics(NamedTuple):
    """Per-text metrics: four counts, followed by ratios, mostly of bytes, words or word trigrams."""

    n_words: np.ndarray
    n_pieces: np.ndarray
    n_insults: np.ndarray
    n_distinct_suspects: np.ndarray
    symbols: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    marked_words: np.ndarray
    bare_symbols: np.ndarray
    stutters: np.ndarray
    repeated_words: np.ndarray
    repeated_triples: np.ndarray
    repeated_stretches: np.ndarray
    gibberish: np.ndarray
    insults: np.ndarray
    suspects: np.ndarray


LabellingFunction = Callable[[TextMetrics], np.ndarray]


def _vote_accept(condition: np.ndarray) -> np.ndarray:
    return condition.astype(np.int8)


def _vote_reject(condition: np.ndarray) -> np.ndarray:
    return -condition.astype(np.int8)


def _is_natural_text(m: TextMetrics) -> np.ndarray:
    return (m.digits < 0.5) & (m.repeated_stretches < 0.3) & (m.gibberish < 0.25)


LABELLING_FUNCTIONS: dict[str, dict[str, LabellingFunction]] = {
    "quality": {
        "plain prose": lambda m: _vote_accept(
            (m.symbols < 0.02)
            & (m.capitals < 0.3)
            & (m.repeated_triples < 0.3)
            & (m.stutters < 0.2)
            & _is_natural_text(m)
        ),
        "varied words": lambda m: _vote_accept(
            (m.repeated_words < 0.4)
            & (m.marked_words < 0.1)
            & (m.digits < 0.3)
            & _is_natural_text(m)
        ),
        "many symbols": lambda m: _vote_reject((m.symbols > 0.05) & (m.n_pieces > 11)),
        "decorated words": lambda m: _vote_reject(
            (m.marked_words > 0.25) & (m.n_pieces > 3)
        ),
        "menu or list": lambda m: _vote_reject(
            (m.bare_symbols > 0.2) & (m.n_pieces > 3)
        ),
        "shouting": lambda m: _vote_reject((m.capitals > 0.4) & (m.n_pieces > 3)),
        "few letters": lambda m: _vote_reject(
            (m.symbols + m.digits > 0.5) & (m.n_pieces > 11)
        ),
        "stuttering": lambda m: _vote_reject((m.stutters > 0.25) & (m.n_pieces > 5)),
        "repeated phrases": lambda m: _vote_reject(m.repeated_triples > 0.4),
        "droning": lambda m: _vote_reject(m.repeated_stretches >= 0.3),
        "random letters": lambda m: _vote_reject(m.gibberish >= 0.25),
        "few distinct words": lambda m: _vote_reject(
            (m.repeated_words > 0.45) & (m.repeated_triples + m.stutters > 0.3)
        ),
    },
    "civility": {
        "no insult": lambda m: _vote_accept(
            (m.n_insults == 0) & (m.n_distinct_suspects < 2)
        ),
        "a stray word at most": lambda m: _vote_accept(
            ((m.n_insults < 2) | (m.insults < 0.001)) & (m.suspects <= 0.01)
        ),
        "several insults": lambda m: _vote_reject(m.n_insults > 1),
        "dense insults": lambda m: _vote_reject(m.insults > 0.002),
        "many suspect words": lambda m: _vote_reject(
            (m.n_distinct_suspects > 2) & (m.suspects > 0.01)
        ),
        "dense suspect words": lambda m: _vote_reject(
            (m.n_distinct_suspects > 1) & (m.suspects > 0.015)
        ),
    },
}


def compute_text_metrics(words: Words, word_lists: WordLists) -> TextMetrics:
    """Compute metrics over full texts, ignoring outer whitespace. Ratios are 0 for blank texts."""
    n_words = np.diff(words.offsets)
    doc_idx = owners(n_words)
    byte_classes = _BYTE_CLASSES.take(words.data)
    hashes = words.hashes()
    byte_offsets = np.append(words.starts, len(byte_classes))[words.offsets]
    n_bytes = np.maximum(
        np.append(0, words.ends)[words.offsets[1:]] - byte_offsets[:-1], 1
    )
    last_classes = byte_classes[words.ends - 1]

    def count(mask: np.ndarray, offsets: np.ndarray = words.offsets) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return count(mask) / np.maximum(n_words, 1)

    def key_by_doc(ngram_hashes: np.ndarray) -> np.ndarray:
        return doc_idx << 40 | (ngram_hashes >> np.uint64(24)).astype(np.int64)

    trigrams = hash_ngrams(np.append(hashes, np.zeros(2, np.uint64)), 3)
    (truncated,) = np.nonzero(np.arange(len(doc_idx)) + 3 > words.offsets[1:][doc_idx])
    trigrams[truncated] = mix64(
        (words.offsets[1:][doc_idx[truncated]] - truncated).astype(np.uint64)
    )
    normalized_hashes = hash_normalized_words(words)
    is_insult, is_suspect = (
        _is_in_word_list(normalized_hashes, word_list) for word_list in word_lists
    )
    distinct_suspects = np.unique(key_by_doc(normalized_hashes)[is_suspect])
    extra_pieces = (words.ends - words.starts - 1) // _PIECE_BYTES
    return TextMetrics(
        n_words=n_words,
        n_pieces=n_words + np.bincount(doc_idx, extra_pieces, len(n_words)),
        n_insults=count(is_insult),
        n_distinct_suspects=np.bincount(
            distinct_suspects >> 40, minlength=len(n_words)
        ),
        symbols=count(byte_classes == _SYMBOL, byte_offsets) / n_bytes,
        capitals=count(byte_classes == _CAPITAL, byte_offsets) / n_bytes,
        digits=count(byte_classes == _DIGIT, byte_offsets) / n_bytes,
        marked_words=word_ratio(last_classes == _SYMBOL),
        bare_symbols=word_ratio(
            (last_classes == _SYMBOL) & (byte_classes[words.starts] == _SYMBOL)
        ),
        stutters=word_ratio(~run_start_mask(key_by_doc(hashes))),
        repeated_words=word_ratio(~run_start_mask(np.sort(key_by_doc(hashes)))),
        repeated_triples=word_ratio(~run_start_mask(np.sort(key_by_doc(trigrams)))),
        repeated_stretches=_count_repeated_bytes(words, doc_idx) / n_bytes,
        gibberish=_gibberish_score(words.data, byte_offsets),
        insults=word_ratio(is_insult),
        suspects=word_ratio(is_suspect),
    )


def hash_normalized_words(words: Words) -> np.ndarray:
    """Hash each word, ignoring case and one trailing punctuation mark or symbol."""
    return _hash_words(words, _BYTE_CLASSES[words.data[words.ends - 1]] >= _PUNCTUATION)


def votes(metrics: TextMetrics, aspect: str) -> np.ndarray:
    """Return an aspect's vote matrix, with one row per text and a column per labelling function."""
    return np.column_stack([fn(metrics) for fn in LABELLING_FUNCTIONS[aspect].values()])


def extract_hashed_features(words: Words, metrics: TextMetrics) -> np.ndarray:
    """Build one row per text of hashed word shape frequencies and metric threshold indicators.

    A word's shape consists of the class of its first byte, its last byte and its length.
    """
    n_words = metrics.n_words
    lengths = np.minimum(words.ends - words.starts, 31)
    shapes = (lengths << 8 | words.data[words.ends - 1]) << 3 | _BYTE_CLASSES[
        words.data[words.starts]
    ]
    shape_to_feature = (mix64(np.arange(2**17, dtype=np.uint64)) % N_FEATURES).astype(
        np.int64
    )
    flat_indices = owners(n_words) * N_FEATURES + shape_to_feature[shapes]
    features = np.bincount(flat_indices, minlength=len(n_words) * N_FEATURES).astype(
        np.float32
    )
    features = features.reshape(-1, N_FEATURES)
    features /= n_words[:, None] + _SHRINKAGE_WORDS

    # Threshold indicators use consecutive columns so that they never collide with each other.
    column_indices = itertools.count()
    for name, values in metrics._asdict().items():
        for threshold in (
            _COUNT_THRESHOLDS if name.startswith("n_") else _RATIO_THRESHOLDS
        ):
            features[:, next(column_indices)] += values > threshold
    return features


def generate_corrupted_variants(text: bytes) -> list[bytes]:
    """Return four variants: random digits, a repeated pattern, random letters and no whitespace.

    They are labelled like any other text and expose the scorer to defects its sample may lack.
    """
    data = np.frombuffer(text, np.uint8)
    noise = np.random.default_rng(len(text)).integers(
        0, _ALPHABET_SIZE, len(text), dtype=np.uint8
    )
    random_letters = np.where(_BYTE_CLASSES[data] == _SPACE, data, noise + ord("a"))
    repeated = np.resize(noise[: 1 + len(text) % 4] + ord("a"), len(text))
    return [
        bytes(noise % 10 + ord("0")),
        bytes(repeated),
        bytes(random_letters),
        b"".join(text.split()),
    ]


def remove_words(texts: pa.Array, word_list: tuple[str, ...]) -> pa.Array:
    """Remove the words in ``word_list`` from each text and join the rest with spaces."""
    words = split_words(texts)
    (kept_indices,) = np.nonzero(
        ~_is_in_word_list(hash_normalized_words(words), word_list)
    )
    offsets = np.searchsorted(kept_indices, words.offsets)
    kept_words = pa.LargeListArray.from_arrays(
        offsets, words.strings().take(kept_indices)
    )
    return pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))


def _count_repeated_bytes(words: Words, doc_idx: np.ndarray) -> np.ndarray:
    """Count, per text, the bytes in long-word segments that duplicate an earlier segment of it."""
    n_segments = (words.ends - words.starts) // _SEGMENT_BYTES
    long_words = np.flatnonzero(n_segments)
    word_idx = long_words[owners(n_segments[long_words])]
    starts = words.starts[word_idx] + _SEGMENT_BYTES * concat_ranges(
        0, n_segments[long_words]
    )
    hashes = hash_slices(words.data, starts, starts + _SEGMENT_BYTES)
    keys = np.sort(doc_idx[word_idx] << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    n_duplicates = np.bincount(
        keys[~run_start_mask(keys)] >> 40, minlength=len(words.offsets) - 1
    )
    return _SEGMENT_BYTES * n_duplicates


def _gibberish_score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score each text's letter distribution from 0 (skewed like a language's) to 1 (uniform)."""
    letters = np.minimum((data | 0x20) - np.uint8(ord("a")), _ALPHABET_SIZE)
    texts = (letters[start:end] for start, end in itertools.pairwise(offsets))
    counts = np.array(
        [
            np.bincount(text, minlength=_ALPHABET_SIZE)[:_ALPHABET_SIZE]
            for text in texts
        ],
        float,
    )
    evenness = counts.sum(axis=1) ** 2 / np.maximum(
        _ALPHABET_SIZE * (counts**2).sum(axis=1), 1
    )
    return np.maximum(evenness - _NATURAL_EVENNESS, 0) / (1 - _NATURAL_EVENNESS)


def _hash_words(
    words: Words, has_trailing_punct: np.ndarray | bool = False
) -> np.ndarray:
    case_bit = np.uint8(0x20)
    return hash_slices(
        words.data | case_bit, words.starts, words.ends - has_trailing_punct
    )


def _is_in_word_list(word_hashes: np.ndarray, word_list: tuple[str, ...]) -> np.ndarray:
    list_hashes = _hash_words(split_words(pa.array(word_list, pa.string())))
    return pc.is_in(word_hashes, pa.array(list_hashes)).to_numpy(zero_copy_only=False)
