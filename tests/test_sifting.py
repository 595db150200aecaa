"""Tests that lookups with no possible match are filtered out before the shuffle."""

import pytest

from reelkin.operators.evaluation import compare_weightings
from reelkin.operators.joins import join_on_shared_values
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.replay import replay_history
from reelkin.sources.workspace import materialize
from tests.helpers import as_dict
from tests.shuffles import count_shuffles, session_without_broadcast_joins

N_USERS = 100
N_RATED = 20
N_LOOKUPS = N_USERS * N_RATED * (N_USERS - 1)


@pytest.fixture(scope="module")
def couples(spark):
    """Ratings and weights where all users are neighbours but each shares movies with only one."""
    users_df = session_without_broadcast_joins(spark).range(N_USERS).toDF("user_id")
    ratings_df = users_df.selectExpr(
        "*", f"explode(sequence(1, {N_RATED})) AS slot"
    ).selectExpr(
        "user_id",
        f"(user_id DIV 2) * {N_RATED} + slot AS movie_id",
        "3D AS rating",
        "timestamp_seconds(user_id) AS rated_at",
    )
    weights_df = users_df.selectExpr(
        "*", f"explode(sequence(0L, {N_USERS - 1})) AS neighbor_id", "0.5D AS weight"
    )
    return materialize(ratings_df), materialize(
        weights_df.filter("user_id != neighbor_id")
    )


def test_prefiltered_join_keeps_all_matches(spark, couples):
    ratings_df, weights_df = couples
    pairs_df = ratings_df.select("user_id", "movie_id")

    with count_shuffles(spark) as shuffle_metrics:
        raters_df = pairs_df.toDF("neighbor_id", "movie_id")
        joined_df = join_on_shared_values(
            pairs_df, weights_df, raters_df, "neighbor_id", sift=True
        )
        actual = as_dict(joined_df.select("user_id", "movie_id", "neighbor_id"), 2)

    assert actual == {(user, movie): user ^ 1 for user, movie in pairs_df.collect()}
    assert 0 < shuffle_metrics.n_rows < N_LOOKUPS / 5


def test_replay_history_prefilters_neighbors(spark, couples):
    with count_shuffles(spark) as shuffle_metrics:
        counts = as_dict(replay_history(*couples).groupBy("n_neighbors").count(), 1)

    assert counts == dict.fromkeys((0, 1), N_USERS * N_RATED // 2)
    assert 0 < shuffle_metrics.n_rows < N_LOOKUPS / 3


def test_compare_weightings_prefilters_neighbors(spark, couples):
    ratings_df, weights_df = couples
    matrix = RatingMatrix.of(
        ratings_df, ratings_df.filter("user_id % 2 = movie_id % 2")
    )
    weightings = {factor: weights_df.weight * factor for factor in range(1, 5)}

    with count_shuffles(spark) as shuffle_metrics:
        results = as_dict(
            compare_weightings(matrix, weights_df, "factor", weightings), 1
        )

    n_held_out = N_USERS * N_RATED // 2
    assert results == dict.fromkeys(weightings, (n_held_out, n_held_out, 0.0))
    assert 0 < shuffle_metrics.n_rows < N_LOOKUPS / 5
