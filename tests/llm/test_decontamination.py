"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from reelkin.llm import decontamination
from reelkin.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_hit_words,
)
from tests.helpers import as_dict, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    sort_rows,
)

SCHEMA = "item_id bigint, text string"
BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT[20:]),
    (2, "Été à Paris!"),
    (None, "no id"),
    (3, None),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        n = min(len(item_words), 13)
        windows = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in windows:
                hit_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_item_ids - {None}),
        20 * len(hit_positions) >= max(len(words), 1),
    )


@pytest.mark.parametrize(
    "items, max_broadcast_bytes",
    [
        (BENCHMARK_ITEMS, 2**26),
        (BENCHMARK_ITEMS[:3], 2**26),
        ([*BENCHMARK_ITEMS, (4, "ONE"), (5, "...")], 800),
        ([], 2**26),
    ],
    ids=[
        "mixed lengths",
        "long items",
        "too large for one broadcast",
        "empty benchmark",
    ],
)
def test_hits_match_brute_force_search(spark, items, max_broadcast_bytes):
    window = " ".join(BENCHMARK_TEXT.split()[5:18])
    texts = [
        BENCHMARK_TEXT,
        BENCHMARK_TEXT.title().replace(" ", " _-\n"),
        window.rpartition(" ")[0],
        "x no, ID",
    ]
    texts += [
        "ÉTÉ À PARIS",
        "Été à PARIS",
        f"{generate_text(4, 20_000)} {BENCHMARK_TEXT}",
    ]
    texts += [f"{window} {generate_text(2, n)}" for n in (247, 248)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, BENCHMARK_TEXT),
        (0, "other text"),
        (None, BENCHMARK_TEXT),
    ]

    contamination_df = find_contamination(
        documents(spark, rows),
        make_df(spark, items, SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )

    assert_no_python_udfs(contamination_df)
    actual = sort_rows((doc.doc_id, *rest) for doc, *rest in contamination_df.collect())
    assert actual == sort_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_removes_contaminated_documents_or_spans(spark):
    long_text = generate_text(3, 100)
    docs = documents(
        spark,
        [(1, f"(So: {BENCHMARK_TEXT}. End)"), (2, f"{long_text} No id"), (3, None)],
    )
    items = make_df(spark, BENCHMARK_ITEMS, SCHEMA)

    filtered_df = drop_contaminated(docs, items)
    cleaned_df = remove_hit_words(find_contamination(docs, items))

    assert_no_python_udfs(filtered_df)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs.filter("doc_id > 1").collect()
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert as_dict(cleaned_df.select("doc_id", "text"), 1) == {
        1: "(So: End)",
        2: f"{long_text} ",
        3: None,
    }


def test_text_column_is_not_shuffled_when_not_requested(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, [(1, BENCHMARK_TEXT)])
    items = make_df(session, BENCHMARK_ITEMS, SCHEMA)
    plan = (
        find_contamination(docs, items, carried=["doc_id"])
        ._jdf.queryExecution()
        .sparkPlan()
    )
    shuffle_schema = plan.child().left().schema().simpleString()
    assert (
        shuffle_schema == "struct<doc:struct<doc_id:bigint>,key:string,n_words:bigint>"
    )


def test_single_word_item_does_not_weaken_prefix_filter_for_long_items(spark):
    item = generate_text(1, 200, n_distinct=20)
    text = f"{generate_text(2, 5_000, n_distinct=20)} rare"
    windows = decontamination._build_benchmark_windows(
        make_df(spark, [(1, item), (2, "rare")], SCHEMA), 13
    )
    prefix_lengths = decontamination._choose_prefix_lengths([13, 1])
    candidates_df = decontamination._probe_prefix_set(
        documents(spark, [(1, text)]), windows, prefix_lengths, 0, 1
    )
    assert [row.phrase for row in candidates_df.collect()] == ["rare"]


def test_no_documents(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_ITEMS, SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, []), make_df(spark, BENCHMARK_ITEMS, SCHEMA)
    ).isEmpty()
