"""Tests that neighbour jobs avoid shuffling every candidate pair they evaluate."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.similarity import user_similarities
from tests.shuffles import count_shuffles, session_without_broadcast_joins


def test_similarities_include_hot_movie_without_shuffling_pairs(spark):
    n_cohorts, cohort_size = 6, 200
    users_df = session_without_broadcast_joins(spark).range(n_cohorts * cohort_size)
    ratings_df = users_df.selectExpr(
        "id AS user_id", "explode(sequence(0, 3)) AS slot"
    ).selectExpr(
        "user_id",
        f"if(slot = 0, -1, user_id % {n_cohorts} * 4 + slot) AS movie_id",
        "double(slot + 1) AS rating",
        "timestamp_seconds(0) AS rated_at",
    )
    matrix = RatingMatrix.of(ratings_df)
    n_pairs = n_cohorts * cohort_size * (cohort_size - 1) // 2

    with count_shuffles(spark) as shuffle_metrics:
        pairs_df = user_similarities(matrix)
        summary = pairs_df.agg(
            count("*"), F.min("n_shared"), F.min("similarity")
        ).first()

    assert tuple(summary) == (n_pairs, 4, 1.0)
    assert 0 < shuffle_metrics.n_rows < n_pairs / 3
