"""Tests for PII rules against reference regexes, and for the PII model against held-out spans.

All addresses, numbers and dates here are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelkin.llm.boosting import fit_trees
from reelkin.llm.pii import RULE_KINDS, find_pii, fit_pii_model, redact_pii
from reelkin.llm.pii_samples import LABELLED_SCHEMA, generate_synthetic_samples
from reelkin.llm.queries import personal_data_report
from tests.helpers import as_dict, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    sort_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(seed, generate_text(seed, 300)) for seed in range(20)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii_model(generate_synthetic_samples(corpus))


def test_rules_match_reference_regexes(spark, model):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "_",
        "😀",
        "é",
        "\n",
        "0",
        "1",
    ]
    fragments += [
        "255",
        "256",
        "000",
        "1.2.3.4",
        "+1 (555) ",
        "555-0100",
        "4111 1111 1111 1111",
        "٣",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 40 + "1.2.3.04",
        "+4111111111111111",
    ]
    rows = [
        *enumerate(texts, start=2_000),
        *EDGE_CASE_ROWS,
        (None, "a@b.c"),
        *[(7, "x@y.z")] * 2,
    ]

    actual = find_pii(documents(spark, rows), model).collect()

    spans = [
        (row.doc_id, [tuple(span[:3]) for span in row.pii if span.by_rule])
        for row in actual
    ]
    assert sort_rows(spans) == sort_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, doc_spans in spans for kind, _, _ in doc_spans} == set(
        RULE_KINDS
    )


def test_model_detects_pii_from_context_and_format(spark, model):
    redactions = {
        "Please call 2125550142 today": "Please call [PHONE] today",
        "Ask for her on (212) 555-0142.": "Ask for her on [PHONE].",
        "Mine is jo [at] example [dot] com, yes": "Mine is [EMAIL], yes",
        "An rené.müller@example.org bitte": "An [EMAIL] bitte",
        "Paid with 4111 1111 1111 1111 12/27 once": "Paid with [CARD] 12/27 once",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "Send it to DE89 3704 0044 0532 0130 00 soon": "Send it to [IBAN] soon",
        "She was born on 14.03.1987 in a town": "She was born on [BIRTHDATE] in a town",
        "Seen as 2001:db8::8a2e:370 twice": "Seen as [IP] twice",
    }
    non_pii_texts = [
        "Your order 2125550142 has left",
        "It was published 14.03.1987 in a town",
        "Install version 10.0.1904.388 at 12:30:15",
        "The war of 1914-1918 cost 12.500.000 EUR",
        "Neither 4111 1111 1111 1112 nor 3.14159265 is one",
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    redacted = redact_pii(documents(spark, list(enumerate(expected))), model)
    assert as_dict(redacted.select("doc_id", "text"), 1) == dict(
        enumerate(expected.values())
    )


def test_recall_precision_and_calibration_on_held_out_samples(corpus, model):
    held_out_df = generate_synthetic_samples(
        corpus, n_samples=3_000, seed=1
    ).withColumnRenamed("pii", "truth")
    rows = find_pii(held_out_df, model).collect()
    detected = [
        tuple(span) in [s[:3] for s in row.pii] for row in rows for span in row.truth
    ]
    detected_by_rules = [
        tuple(span) in reference_pii_spans(row.text)
        for row in rows
        for span in row.truth
    ]
    model_predictions = [
        (span[:3] in map(tuple, row.truth), span.probability)
        for row in rows
        for span in row.pii
        if not span.by_rule
    ]
    precision, mean_probability = np.mean(model_predictions, axis=0)
    assert np.mean(detected) > 0.95 and np.mean(detected_by_rules) < 0.3
    assert precision > 0.95 and abs(precision - mean_probability) < 0.03


def test_long_texts_are_fully_redacted(spark, model):
    adversarial_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "x@" + "a." * 100_000 + "é",
    ]
    rows = [
        (0, "é😀 to a@b.org " * 20_000),
        *enumerate((f"{t} a@b.org" for t in adversarial_texts), start=1),
    ]
    redacted = as_dict(
        redact_pii(documents(spark, rows), model).select("doc_id", "text"), 1
    )
    assert redacted[0] == "é😀 to [EMAIL] " * 20_000
    assert all(redacted[doc_id].endswith(" [EMAIL]") for doc_id, _ in rows[1:])


def test_redaction_preserves_other_rows_and_columns_and_uses_no_python_udfs(
    spark, model
):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "to a@b.org")]).selectExpr(
        "*", "1 pii", "2 proposals"
    )
    redacted = redact_pii(docs, model)
    assert redacted.columns == docs.columns
    changed = set(redacted.collect()) - set(docs.collect())
    assert [(row.text, row.n_chars, row.pii) for row in changed] == [
        ("to [EMAIL]", 10, 1)
    ]
    assert_no_python_udfs(redacted)


def test_falls_back_to_rules_without_training_data(spark):
    model = fit_pii_model(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = find_pii(
        documents(spark, [(1, "SSN: 219-09-9999, a@b.org")]), model
    ).collect()
    assert [span.kind for span in row.pii] == ["email"]
    assert find_pii(documents(spark, []), model).isEmpty()
    assert generate_synthetic_samples(documents(spark, []), n_samples=5).count() == 5


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (900, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = fit_trees(features[:600], labels[:600], n_trees=12).calibrated(
        features, labels
    )
    probabilities = trees.probabilities(features[600:])
    assert np.array_equal(probabilities > 0.5, labels[600:])
    features_df = make_df(
        spark, enumerate(features[600:].tolist()), "id bigint, x array<double>"
    )
    sql_probabilities = as_dict(
        features_df.select("id", trees.probability(col("x"))), 1
    )
    assert [sql_probabilities[n] for n in range(300)] == pytest.approx(
        probabilities.tolist()
    )


def test_report_counts_and_hashes_rule_matches(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    report = as_dict(personal_data_report(spark, data_dir), 1)
    assert len(report) == len(docs)
    for doc in docs:
        *counts, digest, spans = report[doc["doc_id"]]
        expected = reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in RULE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
