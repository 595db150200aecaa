"""Tests that community-partitioned weights look up ratings locally and yield the same terms."""

import pytest
from pyspark.sql.functions import count

from reelkin.operators import prediction
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.overlap import OverlapThresholds
from reelkin.operators.prediction import fit_weights, neighbor_terms, predict
from reelkin.operators.similarity import to_directed_weights, user_similarities
from reelkin.sources.tables import PAIRS_SCHEMA
from reelkin.sources.workspace import materialize
from tests.clubs import (
    COHORT_SIZE,
    N_HELD_OUT,
    N_TERMS,
    make_cohort_holdout,
    make_cohort_ratings,
)
from tests.helpers import as_dict, assert_same_rows, make_df, make_rating_matrix
from tests.samples import make_skewed_ratings
from tests.shuffles import count_shuffles, session_without_broadcast_joins


def test_prediction_with_fitted_weights_does_not_shuffle_rating_lookups(spark):
    ratings_df = make_cohort_ratings(session_without_broadcast_joins(spark))
    matrix = RatingMatrix.of(ratings_df, make_cohort_holdout(ratings_df))
    weights_df = fit_weights(matrix)

    with count_shuffles(spark) as shuffle_metrics:
        scored_df = predict(matrix, weights_df, matrix.scorable)
        counts = as_dict(scored_df.groupBy("n_neighbors").count(), 1)

    assert counts == {COHORT_SIZE // 2: N_HELD_OUT}
    assert 0 < shuffle_metrics.n_rows < N_TERMS / 2


@pytest.mark.parametrize(
    "long_list", [prediction.LONG_LIST, 1], ids=["few pairs", "many pairs"]
)
def test_neighbor_terms_are_independent_of_community_assignment(
    spark, monkeypatch, long_list
):
    monkeypatch.setattr(prediction, "LONG_LIST", long_list)
    matrix = make_rating_matrix(spark, make_skewed_ratings(3))
    communities_df = spark.range(35).selectExpr("id AS user_id", "id % 2 AS community")
    thresholds = OverlapThresholds(community_size=120)
    similarities_df = user_similarities(
        matrix, 2, limits=thresholds, placed=True, communities=communities_df
    )
    weights_df = to_directed_weights(materialize(similarities_df))
    target_pairs = [
        (user, movie) for user in range(1, 42) for movie in range(user % 3, 27, 3)
    ]
    pairs_df = make_df(
        spark, [*target_pairs, *target_pairs[:5], (None, 1), (1, None)], PAIRS_SCHEMA
    )

    terms_df = neighbor_terms(matrix, weights_df, pairs_df)

    n_intra_community, n_weights = weights_df.agg(
        count("community"), count("*")
    ).first()
    assert 0 < n_intra_community < n_weights
    expected_df = neighbor_terms(matrix, weights_df.drop("community"), pairs_df)
    assert_same_rows(terms_df.select(expected_df.columns), expected_df)
