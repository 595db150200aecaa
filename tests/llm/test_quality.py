"""Tests for the label model, and for the quality classifier against held-out labels."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm.corpus import read_corpus_table
from reelkin.llm.label_model import fit_label_model
from reelkin.llm.quality import drop_rejected, fit_quality_model, score_quality
from reelkin.llm.quality_signals import WordLists, compute_text_metrics, votes
from reelkin.llm.texts import split_words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    docs = read_corpus_table(spark, larger_dir, "documents")
    labels = read_corpus_table(spark, larger_dir, "labels")
    return fit_quality_model(docs.join(labels, "doc_id", "left_anti"))


def test_accuracies_are_recovered_without_true_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_label_model_handles_class_imbalance():
    patterns = np.array([[1, 1, 0, 0], [0, 0, -1, -1]])
    majority_posterior, minority_posterior = fit_label_model(
        patterns, np.array([100_000, 500])
    ).posterior(patterns)
    assert majority_posterior > 0.99 and minority_posterior < 0.01


def test_predictions_match_held_out_labels(spark, larger_dir, model):
    labels = read_corpus_table(spark, larger_dir, "labels")
    docs = read_corpus_table(spark, larger_dir, "documents").join(labels, "doc_id")
    rows = score_quality(docs, model).collect()
    assert (
        np.mean([(row.quality_score >= 0.5) == row.doc.quality for row in rows]) > 0.97
    )
    assert (
        np.mean([row.keep for row in rows if row.doc.quality and not row.doc.toxic])
        > 0.99
    )
    flagged_doc_labels = [row.doc.toxic for row in rows if row.civility_score < 0.5]
    assert len(flagged_doc_labels) > 10 and all(flagged_doc_labels)


def test_learns_unlisted_abusive_words_from_few_labels(spark):
    # The slang is synthetic. Every tenth text uses it heavily, and the next contains just one slang word.
    slang = "grônk blarg zorp snerk wub".split()
    extra_words = {0: slang * 2, 1: slang[:1]}
    rows = [
        (n, " ".join([generate_text(n, 150 + n), *extra_words.get(n % 10, [])]))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 10 == 0)) for n in range(100) if n % 10 != 1]
    docs = documents(spark, rows)

    model = fit_quality_model(
        docs, spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    )

    retained_ids = {
        row.doc_id for row in drop_rejected(score_quality(docs, model)).collect()
    }
    assert retained_ids == {n for n in range(300) if n % 10}


def test_classifier_outperforms_majority_vote_when_slang_cooccurs_with_listed_insults(
    spark,
):
    # The abusive text is synthetic. Every fifth text has the slang, mostly with listed insults.
    def make_text(n: int) -> str:
        slang = "grônk blarg zorp snerk wub " * 2 if n % 5 == 0 else ""
        return f"{generate_text(n, 120 + n % 50)} {slang}{'stupid idiot' if slang and n % 40 else ''}"

    training_rows, held_out = (
        [(n, make_text(n)) for n in ids] for ids in (range(1_200), range(1_200, 1_600))
    )
    model = fit_quality_model(documents(spark, training_rows), beyond_lists=True)

    scored = score_quality(documents(spark, held_out), model).collect()
    metrics = compute_text_metrics(
        split_words(pa.array([text for _, text in held_out])), WordLists()
    )
    assert (votes(metrics, "civility").sum(axis=1) < 0).sum() == 70
    assert {row.doc.doc_id for row in scored if not row.keep} == set(
        range(1_200, 1_600, 5)
    )


def test_metrics_are_unaffected_by_whitespace_in_other_rows():
    texts = ["50% OFF $$$", " " * 900, "\n" * 900 + "next"]
    single_row_metrics, batch_metrics = (
        compute_text_metrics(split_words(pa.array(t)), WordLists())
        for t in (texts[:1], texts)
    )
    assert [values[0] for values in single_row_metrics] == [
        values[0] for values in batch_metrics
    ]


def test_handles_edge_case_rows(spark, model):
    good = [
        (1, generate_text(1, 200)),
        (1, generate_text(1, 200)),
        (None, generate_text(2, 50)),
        (6, "Ünï çödé 漢字 😀"),
    ]
    good += [
        (2, generate_text(3, 50_000, n_distinct=200_000)),
        EDGE_CASE_ROWS[3],
        *EDGE_CASE_ROWS[5:],
    ]
    # The spam and the abusive text are synthetic.
    bad = [
        (3, "buy buy buy now " * 50),
        (4, generate_text(4, 80).replace(" ", "$$$ ")),
        *EDGE_CASE_ROWS[:3],
    ]
    bad += [
        (5, f"{generate_text(5, 80)} Idiot! you stupid loser, pathetic"),
        (7, "\x00 \x1f " * 9),
    ]
    docs = documents(spark, good + bad)

    filtered_df = drop_rejected(score_quality(docs, model))

    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(spark, good).collect()
    )


def test_texts_without_whitespace_are_scored_on_character_features(spark, model):
    # All of these texts are synthetic.
    rng = random.Random(0)

    def generate_random_string(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    junk_texts = [
        generate_random_string(string.digits, 5_000),
        "7" * 5_000,
        "a" * 5_000,
        "spam" * 1_000,
    ]
    junk_texts += [
        " ".join(
            generate_random_string(string.ascii_lowercase, 2 + n % 7)
            for n in range(300)
        )
    ]
    ideographs = "".join(map(chr, range(0x4E00, 0x5200)))
    valid_texts = [
        "。".join(generate_random_string(ideographs, 20) for _ in range(80)),
        generate_text(1, 700).replace(" ", ""),
    ]

    filtered_df = drop_rejected(
        score_quality(
            documents(spark, list(enumerate(junk_texts + valid_texts))), model
        )
    )

    assert sorted(row.doc_id for row in filtered_df.collect()) == [5, 6]


def test_metrics_match_python_reference():
    texts = [
        generate_text(1, 300, 40),
        "Buy NOW now now | 50% off $$$",
        "xy" * 99,
        "Idiot, idiot. no",
        "",
    ]
    texts += [string.ascii_letters, "é漢 " * 9]
    metrics = compute_text_metrics(split_words(pa.array(texts)), WordLists())._asdict()
    for row_index, data in enumerate(text.encode() for text in texts):
        words = data.split()
        n_words = max(len(words), 1)
        n_bytes = max(len(data), 1)
        trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
        chunks = [
            w[offset : offset + 32]
            for w in words
            for offset in range(0, len(w) - 31, 32)
        ]
        letter_counts = Counter(re.findall(b"[a-z]", data.lower())).values()
        evenness = sum(letter_counts) ** 2 / max(
            26 * sum(n * n for n in letter_counts), 1
        )
        expected = {
            "n_words": len(words),
            "n_pieces": sum(-(-len(word) // 16) for word in words),
            "n_insults": data.lower().count(b"idiot"),
            "capitals": len(re.findall(b"[A-Z]", data)) / n_bytes,
            "digits": len(re.findall(b"[0-9]", data)) / n_bytes,
            "symbols": len(re.findall(b"[|%$]", data)) / n_bytes,
            "stutters": sum(a == b for a, b in zip(words, words[1:])) / n_words,
            "repeated_words": (len(words) - len(set(words))) / n_words,
            "repeated_triples": (len(trigrams) - len(set(trigrams))) / n_words,
            "repeated_stretches": 32 * (len(chunks) - len(set(chunks))) / n_bytes,
            "gibberish": max(evenness - 0.8, 0) / 0.2,
        }
        assert {name: metrics[name][row_index] for name in expected} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no documents", "no text"])
def test_handles_empty_training_data(spark, rows):
    docs = documents(spark, rows)
    scored_df = score_quality(docs, fit_quality_model(docs)).drop("doc")
    assert sort_rows(scored_df.collect()) == [(0.5, 0.5, False)] * len(rows)
