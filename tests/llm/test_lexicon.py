"""Tests for mining abusive words from labelled documents. All abusive text is synthetic."""

import pytest

from reelkin.llm.lexicon import mine_abusive_words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int, text string"
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100)]


def make_labels_df(spark, label_rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, "theirs") for row in label_rows], LABELS_SCHEMA
    )


def test_mines_only_words_associated_with_many_distinct_toxic_texts(spark):
    toxic = [
        (200 + n, f"Grônk! {generate_text(200 + n, 60)} blarg, zorp") for n in range(8)
    ]
    toxic += [(208, f"{generate_text(208, 60)} zorp")]
    near_duplicates = [
        (300 + n, f"{generate_text(300, 100)} xylo {'x' * n}") for n in range(8)
    ]
    with_known_insult = [
        (400 + n, f"{generate_text(400 + n, 60)} idiot quux") for n in range(8)
    ]
    null_id_or_label = [
        (doc_id, f"{generate_text(500 + n, 60)} wib")
        for n, doc_id in enumerate([None, 500] * 8)
    ]
    rows = [
        *CLEAN_DOCS,
        (100, generate_text(100, 50_000)),
        *toxic,
        *near_duplicates,
        *with_known_insult,
        *null_id_or_label,
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(doc_id, 0) for doc_id in range(101)] + [
        (200, 0),
        (500, None),
        (None, 1),
    ]
    label_rows += [
        (doc_id, 1)
        for doc_id, _ in toxic + near_duplicates + with_known_insult + EDGE_CASE_ROWS
    ]
    docs = documents(spark, rows + near_duplicates)
    labels = make_labels_df(spark, label_rows * 2)

    assert mine_abusive_words(docs, labels, ("idiot",)) == ("zorp", "blarg", "grônk")
    assert mine_abusive_words(docs, labels) == (
        "zorp",
        "blarg",
        "grônk",
        "idiot",
        "quux",
    )
    assert mine_abusive_words(docs, labels, max_ids=2) == ()


@pytest.mark.parametrize(
    "toxic", [None, 0, 1], ids=["no labels", "none toxic", "all toxic"]
)
def test_mines_no_words_without_both_label_classes(spark, toxic):
    label_rows = [] if toxic is None else [(doc_id, toxic) for doc_id, _ in CLEAN_DOCS]
    assert (
        mine_abusive_words(
            documents(spark, CLEAN_DOCS), make_labels_df(spark, label_rows)
        )
        == ()
    )
