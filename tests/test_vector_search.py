"""Tests for top-k vector search, checked against brute-force scoring."""

import numpy as np
import pytest

from reelkin.operators.vector_search import VectorIndex
from tests.helpers import make_df, started_together

K = 5


def uneven_lengths(chance):
    return chance.normal(size=(1_500, 6)) * chance.lognormal(size=(1_500, 1))


def a_third_are_copies(chance):
    items = chance.normal(size=(900, 6))
    items[::3] = items[0]
    return items / np.linalg.norm(items, axis=1, keepdims=True)


def all_on_one_side(chance):
    return 3 + chance.uniform(size=(400, 6))


def fewer_than_k(chance):
    return np.vstack([chance.normal(size=(3, 6)), np.zeros((1, 6))])


def only_zeros(chance):
    return np.zeros((12, 6))


VECTOR_GENERATORS = [
    uneven_lengths,
    a_third_are_copies,
    all_on_one_side,
    fewer_than_k,
    only_zeros,
]


@pytest.fixture(scope="module")
def searches(spark):
    def run_search(make_items):
        rng = np.random.default_rng(5)
        items = make_items(rng)
        queries = np.vstack(
            [rng.normal(size=(60, 6)), items[:4], -items[:2], np.zeros((1, 6))]
        )
        scores = queries @ items.T
        excluded = [
            (q, int(i)) for q in range(30) for i in np.argsort(-scores[q])[: q % 9]
        ]
        excluded += [(30, item) for item in range(2, len(items))]
        scores[tuple(zip(*excluded))] = -np.inf

        def make_vectors_df(matrix, id_col):
            return make_df(
                spark,
                enumerate(matrix.tolist()),
                f"{id_col} bigint, vector array<double>",
            )

        index = VectorIndex.of(make_vectors_df(items, "item_id"), 6, shard_size=16)
        excluded_df = make_df(spark, excluded, "query_id bigint, item_id bigint")
        results_df = index.search(make_vectors_df(queries, "query_id"), K, excluded_df)
        return scores, sorted(results_df.collect())

    with started_together(run_search, VECTOR_GENERATORS) as futures:
        yield futures


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_search_returns_top_k_non_excluded_items(searches, shape):
    scores, results = searches[shape].result()
    for query_id, row in enumerate(scores):
        matches = [match for match in results if match.query_id == query_id]
        top_scores = np.sort(row[np.isfinite(row)])[::-1][:K]
        assert [match.rank for match in matches] == list(range(1, len(top_scores) + 1))
        assert len({match.item_id for match in matches}) == len(top_scores)
        np.testing.assert_allclose(
            [match.score for match in matches], top_scores, atol=1e-8
        )
        np.testing.assert_allclose(
            [row[match.item_id] for match in matches], top_scores, atol=1e-8
        )
