"""Tests for the GRU in isolation and for language model scoring of a corpus."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelkin.llm import gru
from reelkin.llm.language_model import score_documents
from reelkin.llm.queries import language_model_scores
from tests.helpers import as_dict, started_together
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows

END_SYMBOL = 5
MODEL_SHAPE = gru.NetworkShape()


@pytest.fixture(scope="module")
def parameters():
    initial_parameters = gru.init_parameters(np.ones(MODEL_SHAPE.n_symbols))
    return initial_parameters + np.random.default_rng(0).normal(
        0, 0.3, len(initial_parameters)
    )


def reference_sequence_score(parameters: np.ndarray, symbols: list[int]) -> float:
    weights = gru.Weights.of(parameters)
    state = np.zeros(MODEL_SHAPE.hidden)
    total = 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = weights.inputs[:, previous]
        hidden_proj = state @ weights.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, MODEL_SHAPE.class_size)
        exp_class_logits = np.exp(weights.classes @ state + weights.class_bias[:, 0])
        exp_member_logits = np.exp(
            weights.members[class_id] @ state + weights.member_bias[class_id, :, 0]
        )
        total += math.log(exp_class_logits[class_id] / exp_class_logits.sum())
        total += math.log(exp_member_logits[member_id] / exp_member_logits.sum())
    return total


def test_hidden_state_is_carried_across_windows(parameters, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_PER_WINDOW", 16)
    rng = random.Random(0)
    docs = [
        [*rng.choices(range(6, MODEL_SHAPE.n_symbols), k=n), END_SYMBOL]
        for n in (3, 0, 200, 40, 40)
    ]
    offsets = np.cumsum([0, *map(len, docs)])
    log_likelihoods = gru.log_likelihoods(parameters, np.concatenate(docs), offsets)
    assert log_likelihoods == pytest.approx(
        [reference_sequence_score(parameters, doc) for doc in docs]
    )


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    inputs, targets = rng.choice([END_SYMBOL, 7, 40, 41, 900], (2, 6, 4))
    window = (inputs, targets, rng.normal(size=(4, MODEL_SHAPE.hidden)), END_SYMBOL)
    gradient = gru.window_gradient(parameters, *window)[1]
    for field_index in range(len(gru.Weights._fields)):
        perturbation = np.zeros_like(parameters)
        view = gru.Weights.of(perturbation)[field_index]
        view[:] = rng.normal(0, 1e-6, view.shape)
        f_plus, f_minus = (
            gru.window_gradient(parameters + x, *window)[0]
            for x in (perturbation, -perturbation)
        )
        assert gradient @ perturbation == pytest.approx(
            (f_plus - f_minus) / 2, rel=1e-5
        )


def generate_cyclic_text(seed: int) -> str:
    """Generate words in a repeating cycle, a pattern that a unigram model cannot learn."""
    return " ".join(f"W{(seed + n) % 30}" for n in range(400))


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(n, generate_cyclic_text(n)) for n in range(300)] + [
        (300 + n, generate_text(n, 90)) for n in range(40)
    ]
    rows += [*EDGE_CASE_ROWS, (1, generate_cyclic_text(1)), (None, "w1 W2 unseen")]
    rows += [(401, f"{generate_text(9, 9_000)} {'x' * 99}")]
    return (
        rows,
        score_documents(
            documents(spark, rows), col("doc_id") % 5 != 0, 40_000
        ).collect(),
    )


def test_counts_and_unigram_scores_are_exact(scored):
    rows, actual = scored
    tokens = [
        (i, [*re.findall(rb"\S+", (text or "").encode().lower()), None])
        for i, text in rows
    ]
    counts = Counter(token for i, text in tokens if i and i % 5 for token in text)
    n = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            *(
                i,
                not (i and i % 5),
                len(text),
                sum(token in counts for token in text),
                n,
            ),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in text),
        )
        for i, text in tokens
    ]
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-12
        )
        assert -math.inf < actual_row[6] < 0


def test_gru_outperforms_unigram_baseline_on_held_out_text(scored):
    held_out = [row for row in scored[1] if row.held_out and row.doc_id in range(300)]
    assert len(held_out) == 60 and all(
        row.score > 0.6 * row.base_score for row in held_out
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a b")]], ids=["no documents", "held out"]
)
def test_handles_empty_training_data(spark, rows):
    actual = sorted(score_documents(documents(spark, rows), lit(False)).collect())
    assert [row[:6] for row in actual] == [
        (1, True, 1, 0, 0, 0),
        (2, True, 3, 0, 0, 0),
    ][: len(rows)]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_scores_are_independent_of_partitioning(spark):
    rows = (
        [(n, generate_text(n, 40 + n)) for n in range(200)]
        + [(7, "twice")] * 2
        + [(200, "x" * 99)]
    )

    def compute_scores(n_partitions: int) -> list[float]:
        scored_df = score_documents(
            documents(spark, rows, n_partitions), lit(True), 15_000
        )
        return [row.score for row in sorted(scored_df.collect())]

    with started_together(compute_scores, [1, 4, 64]) as futures:
        baseline, *others = (future.result() for future in futures.values())
    assert others == [pytest.approx(baseline, rel=1e-6)] * 2


def test_short_text_probabilities_sum_to_at_most_one(spark):
    words = ["a", "b", "c", "ab", "unseen"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    training_rows = [(-1 - n, ["a", "a b", "c ab", ""][n % 4]) for n in range(4_000)]
    docs = documents(spark, [*enumerate(texts), *training_rows])
    small_shape = gru.NetworkShape(2, 3, 4)
    held_out = (
        score_documents(docs, col("doc_id") < 0, shape=small_shape)
        .filter("held_out")
        .collect()
    )
    assert 0.5 < sum(10**row.score for row in held_out) <= 1


def test_query_holds_out_one_seventh_by_checksum(spark, data_dir):
    held_out = as_dict(language_model_scores(spark, data_dir)["doc_id", "held_out"], 1)
    assert held_out == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in held_out
    }
    assert any(held_out.values())
