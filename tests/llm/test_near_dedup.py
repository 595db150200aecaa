"""Tests for MinHash signatures and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import near_dedup
from reelkin.llm.bag_minhash import Bags, compute_signatures, similarities
from reelkin.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from reelkin.operators.graph import min_component_labels
from tests.helpers import as_dict
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    nulls_last_key,
    generate_text,
    sort_rows,
)


def count_ngrams(text: str | None, n: int = 5) -> Counter:
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)))


def weighted_jaccard(first: Counter, second: Counter) -> float:
    return (first & second).total() / (first | second).total()


def make_corpus() -> list[tuple]:
    edit_chain = [generate_text(1, 200)]
    for seed in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    phrase = generate_text(3, 12)
    borderline = generate_text(4, 104).split()
    texts = [
        *edit_chain,
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 5)
            for seed in range(40)
        ),
    ]
    texts += [
        f"{generate_text(5, 80)} {generate_text(100 + n, 6 + n)}" for n in range(25)
    ]
    texts += [" ".join([phrase] * n) for n in (2, 10, 11)] + [
        generate_text(2, 150).replace("a", "A")
    ]
    texts += [
        " ".join(borderline),
        " ".join(borderline[:84]),
        " ".join(borderline[21:]),
    ]
    texts += [
        generate_text(6, 9_000),
        replace_random_words(generate_text(6, 9_000), 0, 20),
        "ONE",
        "one two",
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, texts[0]),
        (None, texts[1]),
        (None, "no id"),
    ]


def reference_near_dedup(rows: list[tuple]) -> list[tuple]:
    bags = [count_ngrams(text) for _, text in rows]
    cluster_ids = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        if (
            not bags[a].keys().isdisjoint(bags[b])
            and weighted_jaccard(bags[a], bags[b]) >= 0.8
        ):
            cluster_ids[cluster_ids == cluster_ids[b]] = cluster_ids[a]
    representatives = [
        min(np.flatnonzero(cluster_ids == c), key=lambda n: nulls_last_key(rows[n][0]))
        for c in cluster_ids
    ]
    return [
        (rows[n][0], rows[rep][0], bool(n == rep))
        for n, rep in enumerate(representatives)
    ]


def test_signatures_estimate_weighted_jaccard_without_bias():
    texts = [
        "a " * 100 + "b",
        "a " * 37 + "b b b",
        "a b",
        "a b c d e f",
        "a a a b b c",
        "z",
    ]
    bags = Bags.of(pa.array(texts), 1)
    signatures = compute_signatures(bags, 2_048)
    exact_similarities = similarities(bags)
    for a, b in combinations(range(len(texts)), 2):
        expected = weighted_jaccard(
            count_ngrams(texts[a], 1), count_ngrams(texts[b], 1)
        )
        assert exact_similarities[a, b] == expected
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )
    assert np.array_equal(
        compute_signatures(Bags.of(pa.array(texts[1:2]), 1), 2_048)[0], signatures[1]
    )


@pytest.mark.parametrize(
    "chunk_bytes", [2**21, 9_000], ids=["whole circles", "small chunks"]
)
def test_clusters_match_connected_components_of_similar_pairs(spark, chunk_bytes):
    clusters_df = cluster_near_duplicates(
        documents(spark, make_corpus()), NearDedupConfig(chunk_bytes=chunk_bytes)
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        reference_near_dedup(make_corpus())
    )


@pytest.mark.parametrize("n_copies", [0, 2])
def test_keeps_one_row_per_cluster(spark, n_copies):
    rows = [
        (1, "same text"),
        (1, "same id"),
        (None, "no id"),
        (4, None),
        (5, ""),
        (3, "same text"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows * n_copies))
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        documents(spark, (rows * n_copies)[:4]).collect()
    )


def generate_template_pages(n_pages: int) -> list[str]:
    """Generate pages from a template with 20 slots, each filled with one of 8 values."""
    rng = random.Random(0)
    template_parts = [generate_text(slot, 19) for slot in range(20)]
    pages = (
        [f"{part} value{rng.randrange(8)}" for part in template_parts]
        for _ in range(n_pages)
    )
    return list(map(" ".join, pages))


def test_template_pages_merge_into_one_candidate_group_without_losing_edges(
    spark, monkeypatch
):
    texts = generate_template_pages(1_000)
    original_merge = near_dedup._united
    group_counts = []

    def merge_spy(members):
        result = original_merge(members)
        group_counts.extend(
            df.select("pivot").distinct().count() for df in (members, result)
        )
        return result

    monkeypatch.setattr(near_dedup, "_united", merge_spy)
    docs = documents(spark, list(enumerate(texts)))
    clusters_df = cluster_near_duplicates(docs, NearDedupConfig(chunk_bytes=2**19))

    edges = np.stack(
        np.nonzero(np.triu(similarities(Bags.of(pa.array(texts), 5)) >= 0.8, 1))
    )
    assert as_dict(clusters_df.drop("keep"), 1) == dict(
        enumerate(min_component_labels(len(texts), edges))
    )
    assert edges.size and group_counts[0] > 5 and group_counts[1] == 1
