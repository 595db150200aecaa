"""Tests for similarities, checked against a worked example and a brute-force reference."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.overlap import OverlapThresholds
from reelkin.operators.similarity import (
    dense_rows,
    movie_similarities,
    nearest,
    user_similarities,
)
from tests import brute_force
from tests.helpers import as_dict, assert_close, make_df, make_rating_matrix
from tests.samples import make_skewed_ratings

EXAMPLE_SIMILARITIES = {
    (1, 2): (4, 0.866025),
    (1, 3): (4, -1),
    (1, 4): (3, 0.5),
    (1, 6): (4, -1),
    (2, 3): (5, -0.912871),
    (2, 4): (3, 0.316228),
    (2, 6): (4, -0.866025),
    (3, 4): (4, -0.707107),
    (3, 6): (4, 1),
    (4, 6): (3, -0.5),
}

LIMITS_BY_STRATEGY = {
    "stripes only": OverlapThresholds(),
    "one carried movie": OverlapThresholds(crowded_above=38),
    "tiles only": OverlapThresholds(crowded_above=0, max_carried=0, tile_size=3),
    "every route": OverlapThresholds(crowded_above=9, hub_above=20, tile_size=4),
    "one hub": OverlapThresholds(crowded_above=30, hub_above=24, max_carried=1),
}


@pytest.fixture(scope="module")
def skewed(spark):
    ratings = make_skewed_ratings(seed=1) | {(0, movie): 4.0 for movie in range(20, 30)}
    return ratings, make_rating_matrix(spark, ratings)


@pytest.mark.parametrize("min_shared", [3, 4])
def test_user_similarities_match_worked_example(worked_example, min_shared):
    actual = as_dict(user_similarities(worked_example, min_shared), 2)
    expected = {
        pair: row for pair, row in EXAMPLE_SIMILARITIES.items() if row[0] >= min_shared
    }
    assert_close(actual, expected, 1e-6)
    assert min_shared == 4 or actual[1, 4] == (3, 0.5)


@pytest.mark.parametrize("route", LIMITS_BY_STRATEGY)
def test_every_strategy_matches_brute_force(skewed, route):
    ratings, matrix = skewed
    actual = as_dict(user_similarities(matrix, 4, limits=LIMITS_BY_STRATEGY[route]), 2)
    assert_close(actual, brute_force.user_similarities(ratings, 4))


@pytest.mark.parametrize("route", ["every route", "one hub"])
def test_returns_only_pairs_involving_selected_users(spark, skewed, route):
    ratings, matrix = skewed
    user_ids = {1, 5, 6, 33}
    users_df = make_df(spark, [(user,) for user in user_ids], "user_id bigint")
    actual = as_dict(
        user_similarities(matrix, 3, users_df, LIMITS_BY_STRATEGY[route]), 2
    )
    expected = brute_force.user_similarities(ratings, 3)
    assert_close(
        actual, {pair: row for pair, row in expected.items() if user_ids & set(pair)}
    )


def test_movie_similarities_match_brute_force(skewed):
    ratings, matrix = skewed
    actual = as_dict(
        movie_similarities(matrix, 4, LIMITS_BY_STRATEGY["every route"]), 2
    )
    assert_close(actual, brute_force.movie_similarities(ratings, 4))


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    ratings=st.dictionaries(
        st.tuples(st.integers(-3, 3), st.integers(0, 6)),
        st.sampled_from([0.1, 0.2, 0.3, 3.3, 5.0]),
        min_size=20,
    ),
    min_shared=st.integers(1, 4),
)
def test_matches_brute_force_for_arbitrary_ratings_and_overlap(
    spark, ratings, min_shared
):
    limits = OverlapThresholds(crowded_above=4, tile_size=2)
    actual = as_dict(
        user_similarities(
            make_rating_matrix(spark, ratings), min_shared, limits=limits
        ),
        2,
    )
    assert_close(actual, brute_force.user_similarities(ratings, min_shared))


def test_zero_variance_user_has_no_similarity_despite_rounding_error(spark):
    ratings = {(1, movie): 0.1 for movie in range(7)} | {
        (2, movie): movie for movie in range(7)
    }
    assert user_similarities(make_rating_matrix(spark, ratings)).isEmpty()


def test_movie_rated_by_all_users_is_counted_without_join_explosion(spark):
    """A self-join on the raters of movie -1 would produce five billion pairs."""
    n_users = 100_000
    ratings_df = spark.range(n_users).selectExpr(
        "id AS user_id", "explode(array(0, 1, 2, 3)) AS slot"
    )
    ratings_df = ratings_df.selectExpr(
        "user_id",
        "if(slot = 0, -1, (user_id DIV 2) * 4 + slot) AS movie_id",
        "double(slot + 1) AS rating",
        "timestamp_seconds(0) AS rated_at",
    )
    pairs_df = user_similarities(RatingMatrix.of(ratings_df))
    summary = pairs_df.agg(count("*"), F.min("n_shared"), F.min("similarity")).first()
    assert tuple(summary) == (n_users // 2, 4, 1.0)


def test_dense_rows_for_all_users_returns_full_matrix(worked_example):
    actual = as_dict(
        dense_rows(worked_example, worked_example.users, 3).drop("n_shared"), 2
    )
    expected = {
        (user, other): EXAMPLE_SIMILARITIES.get(
            (min(user, other), max(user, other)), (0, 0)
        )[1]
        for user in range(1, 8)
        for other in range(1, 8)
        if user != other
    }
    assert_close(actual, expected, 1e-6)


def test_nearest_breaks_ties_by_id_and_ignores_rounding_error(spark):
    rows = [(1, 5, 0.8 + 1e-13), (1, 4, 0.8), (1, 3, 0.9), (2, 3, 1e-12), (2, 4, -0.5)]
    similarities_df = make_df(
        spark, rows, "user_id bigint, neighbor_id bigint, similarity double"
    )
    ranked_df = nearest(similarities_df, k=2).select("user_id", "rank", "neighbor_id")
    assert as_dict(ranked_df, 2) == {
        (1, 1): 3,
        (1, 2): 4,
        (3, 1): 1,
        (4, 1): 1,
        (5, 1): 1,
    }
