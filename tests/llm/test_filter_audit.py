"""Tests for the filter audit against a reference that applies the filters in every order."""

import re
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    repeat,
    spark_partition_id,
    when,
)

from reelkin.llm.filter_audit import (
    EXACT_DUPLICATE_FILTER,
    audit_filters,
    compute_failure_masks,
)
from reelkin.llm.prefix_ranges import partition_by_prefix
from reelkin.llm.radix_trie import RadixTrie
from tests.helpers import as_dict, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows

SUBSET_EXPR = (
    "CASE pmod(doc_id, 4) WHEN 0 THEN 'en' WHEN 1 THEN 'de' WHEN 2 THEN '' END"
)


def make_corpus() -> list[tuple]:
    """Build synthetic texts on both sides of each threshold, with duplicates and long shared prefixes."""
    long_text = generate_text(1, 30_000, 10**6)
    distinct_words = " ".join(f"w{n}" for n in range(100))
    texts = [generate_text(seed, 190 + seed, 20 + 15 * seed) for seed in range(20)]
    texts += [
        f"{distinct_words} {distinct_words}",
        f"{distinct_words}\x0b{distinct_words} w0",
        f"{distinct_words} {distinct_words} W0",
    ]
    texts += ["ABC" + "é" * 97, "ABC" + "😀" * 96, f"{texts[19]} |", texts[19].upper()]
    texts += [
        long_text,
        long_text,
        long_text + " ",
        long_text[:-1],
        "abcd",
        "abcd",
        "abcde",
        "abc",
        "",
        None,
    ]
    texts += [texts[18]] * 30 + [f"{texts[18]} {n % 7}" for n in range(20)]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(texts[::-1]),
        *[(500, "twice")] * 2,
        (None, "abc"),
        (None, "x"),
    ]


def get_failed_filters(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        i
        for i, other_text in rows
        if (other_text or "") == text and None not in (i, doc_id)
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(duplicate_id < doc_id for duplicate_id in duplicate_ids),
    }
    return {name for name, failed in failure_flags.items() if failed}


def reference_filter_report(
    rows: list[tuple], high_quality_ids: set, toxic_ids: set
) -> dict:
    subsets, report = {}, {}
    for row in rows:
        subset = "" if row[0] is None else ["en", "de", "", ""][row[0] % 4]
        subsets.setdefault(subset, []).append((row[0], get_failed_filters(row, rows)))
    for subset, docs in subsets.items():
        step_metrics, total_removed = {}, dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                total_removed[name] += len(removed_ids)
                step_metrics[order, step] = (
                    len(remaining),
                    len(removed_ids),
                    sum(name in failed for _, failed in docs) - len(removed_ids),
                    sum(failed == {name} for _, failed in docs),
                    sum(doc_id in high_quality_ids for doc_id in removed_ids),
                    sum(doc_id in toxic_ids for doc_id in removed_ids),
                )
        report |= {
            (subset, o, s): (*metrics, total_removed[o[s - 1]])
            for (o, s), metrics in step_metrics.items()
        }
    return report


@pytest.mark.parametrize("group_bytes", [600, 2**20])
def test_report_matches_reference_for_every_filter_order(spark, group_bytes):
    rows = make_corpus()
    docs = documents(spark, rows).withColumn("lang", expr(SUBSET_EXPR))
    docs = docs.selectExpr(
        "*", "1 AS part", "1 AS mask", "1 AS lane", "1 AS prefix_group"
    )
    label_rows = [(n, n % 2, int(n % 5 == 0)) for n in range(60)] + [
        (1, 1, None),
        (None, 1, 1),
    ]
    labels = make_df(spark, label_rows, "doc_id bigint, quality bigint, toxic bigint")

    report = audit_filters(docs, labels, group_bytes=group_bytes)

    expected = reference_filter_report(rows, set(range(1, 60, 2)), set(range(0, 60, 5)))
    assert as_dict(report, 3) == expected


def test_empty_input_returns_empty_report(spark):
    assert audit_filters(documents(spark, []), part="label").isEmpty()


def test_supports_custom_filters(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (3, "bb"), (4, None)])
    length_filter = {"L": lambda text: when(text != "a", F.length(text) > 1)}
    masks = compute_failure_masks(
        docs, {"C": EXACT_DUPLICATE_FILTER, **length_filter}, part="label"
    )
    assert as_dict(masks.drop("part"), 1) == {1: 0, 2: 1, 3: 2, 4: 0}
    report = audit_filters(docs, filters=length_filter, part="label")
    assert sort_rows(report.collect()) == [("theirs", "L", 1, 3, 1, 0, 1, 0, 0, 1)]


def test_duplicates_and_shared_prefixes_do_not_cause_skew(spark):
    shared_prefix = repeat(lit("All rights reserved. "), 20)
    variant = col("id") % 3
    digest = md5(col("id").cast("string"))
    text = (
        when(variant == 0, shared_prefix)
        .when(variant == 1, concat(shared_prefix, digest))
        .otherwise(digest)
    )
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))

    partitioned_df = partition_by_prefix(docs, group_bytes=2**16, range_bytes=2**20)

    assert (
        partitioned_df.groupBy("prefix_group").count().agg(F.max("count")).first()[0]
        < 200
    )
    partition_sizes = as_dict(
        partitioned_df.groupBy(spark_partition_id()).count(), 1
    ).values()
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 2 * 30_000 / len(
        partition_sizes
    )


@given(st.lists(st.tuples(st.text("ab\x00", max_size=6), st.integers(-3, 3))))
def test_trie_flags_duplicates_except_lowest_id(rows):
    trie = RadixTrie()
    for row_index, (text, doc_id) in enumerate(rows):
        trie.insert(text.encode(), doc_id, row_index)
    expected = [
        n
        for n, (text, i) in enumerate(rows)
        if any(t == text and j < i for t, j in rows)
    ]
    assert sorted(trie.later_copies()) == expected


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in [*range(2_000, 0, -1), 2_000]:
        trie.insert(b"a" * length, length, length)
    trie.insert(b"a" * 2_000, 2_001, 0)
    assert list(trie.later_copies()) == [0]
