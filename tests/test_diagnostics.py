"""Tests for leave-one-out neighbour influence diagnostics."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from reelkin.operators.influence import influence_per_neighbor, leave_one_out
from reelkin.plans.common_sql import HOLDOUT
from reelkin.plans.evaluation_sql import BIAS_BASELINE_FIT
from reelkin.plans.predictions_sql import MOVIE_CF_PREDICT, USER_CF_TWO_STAGE_JOB
from reelkin.sources.tables import WEIGHTS_SCHEMA
from tests import brute_force
from tests.helpers import as_dict, assert_close, make_df, make_rating_matrix
from tests.samples import make_skewed_ratings


def reference_leave_one_out_predictions(
    train: dict, weights: dict, holdout: list
) -> dict:
    """Return predictions with and without each neighbour, keyed by (user, movie, neighbour)."""
    deviations = brute_force.deviations(train)
    predictions = {}

    def predict(user: int, movie: int, neighbors: list) -> float:
        user_ratings = [
            Fraction(rating) for (rater, _), rating in train.items() if rater == user
        ]
        terms = [(Fraction(weights[user, v]), deviations[v, movie]) for v in neighbors]
        offset = (
            sum(w * d for w, d in terms) / sum(abs(w) for w, _ in terms) if terms else 0
        )
        return float(min(5, max(0, sum(user_ratings) / len(user_ratings) + offset)))

    for user, movie in holdout:
        neighbors = [v for u, v in weights if u == user and (v, movie) in train]
        for excluded in neighbors:
            remaining = [v for v in neighbors if v != excluded]
            predictions[user, movie, excluded] = predict(
                user, movie, neighbors
            ), predict(user, movie, remaining)
    return predictions


def test_leave_one_out_matches_full_recomputation(spark, any_group_size):
    rng = random.Random(2)
    ratings = make_skewed_ratings(4)
    holdout = [pair for pair in ratings if sum(pair) % 5 == 0]
    train = {pair: rating for pair, rating in ratings.items() if pair not in holdout}
    pairs = [
        (u, v) for u in range(40) for v in range(40) if u != v and rng.random() < 0.12
    ]
    weights = {pair: rng.choice([0.1, 0.1, 0.5, 0.9, -0.7, 1e17]) for pair in pairs}
    matrix = make_rating_matrix(spark, ratings, holdout)
    weights_df = make_df(
        spark, [(*pair, weight) for pair, weight in weights.items()], WEIGHTS_SCHEMA
    )

    leave_one_out_df = leave_one_out(matrix, weights_df, matrix.scorable)

    expected = reference_leave_one_out_predictions(train, weights, holdout)
    assert_close(as_dict(leave_one_out_df.drop("rating", "user_mean"), 3), expected)
    neighbor_counts = [sum(key[:2] == pair for key in expected) for pair in holdout]
    assert {0, 1, 2, 3} <= set(neighbor_counts) and any(
        5.0 in predictions for predictions in expected.values()
    )


def test_influence_scales_to_many_neighbors_with_one_row_each(spark):
    n = 120_000
    ratings = {(v, movie): 2 + 2 * movie for v in range(n) for movie in (0, 1)}
    matrix = make_rating_matrix(
        spark, ratings | {(-1, 0): 3, (-1, 1): 4, (0, 1): 2}, [(-1, 1)]
    )
    weights_df = spark.range(n).selectExpr(
        "-1L AS user_id", "id AS neighbor_id", "1D AS weight"
    )

    influence = influence_per_neighbor(
        leave_one_out(matrix, weights_df, matrix.scorable)
    ).toArrow()

    harmful_neighbors = [row for row in influence.to_pylist() if row["error_saved"] < 0]
    assert influence.num_rows == n and [
        row["neighbor_id"] for row in harmful_neighbors
    ] == [0]
    assert harmful_neighbors[0]["mean_shift"] == pytest.approx(1 / n)
