"""Tests for neighbour-based prediction and evaluation against known expected values."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkin.columns import RATING_KEY
from reelkin.functions.stars import BUCKET_LABELS, star_bucket
from reelkin.operators.evaluation import prediction_report
from reelkin.operators.joins import join_on_shared_values
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.prediction import (
    with_contributions,
    fit_weights,
    neighbor_terms,
    predict,
)
from reelkin.operators.presets import PRESETS, SIGNED, NeighborRule
from reelkin.operators.recommendation import recommend
from reelkin.operators.similarity import dense_rows
from reelkin.plans.common import load_full_model
from reelkin.plans.predictions_sql import USER_CF_TOP_N
from reelkin.sources.tables import PAIRS_SCHEMA, WEIGHTS_SCHEMA
from reelkin.sources.workspace import materialize
from tests.helpers import (
    as_dict,
    assert_close,
    assert_same_rows,
    make_df,
    make_rating_matrix,
    run_sql,
)
from tests.samples import BASE_TIMESTAMP, EXAMPLE_HOLDOUT, EXAMPLE_RATINGS

# Expected predictions for the worked example under the positive, signed and strong presets.
EXAMPLE_PREDICTIONS = {
    (1, 5): (5, 5, 5),
    (1, 6): (4, 2, 4),
    (2, 6): (3, 1, 3),
    (2, 7): (3, 3, 3),
    (4, 3): (3, 2.843710, 3),
    (4, 5): (3, 5, 3),
    (5, 6): (3, 3, 3),
    (6, 5): (0, 0, 0),
    (6, 6): (3, 3, 3),
    (7, 3): (4, 4, 4),
}
BOUNDARY_WEIGHTS = [(7, 1, 0.1), (7, 2, 0.5), (7, 3, 0.6), (7, 5, 0.05), (7, 6, -0.75)]


def collect_predictions(spark, matrix, weights_df, pairs) -> dict:
    targets_df = matrix.attach_mean(make_df(spark, pairs, PAIRS_SCHEMA))
    return as_dict(
        predict(matrix, weights_df, targets_df).select(*RATING_KEY, "prediction"), 2
    )


@pytest.mark.parametrize("place, name", list(enumerate(PRESETS)))
def test_predictions_match_worked_example(spark, worked_example, place, name):
    weights_df = fit_weights(worked_example, PRESETS[name])
    actual = collect_predictions(spark, worked_example, weights_df, EXAMPLE_HOLDOUT)
    assert_close(
        actual, {pair: row[place] for pair, row in EXAMPLE_PREDICTIONS.items()}, 1e-6
    )


@pytest.mark.parametrize(
    "name, expected", [("positive", 3.583333), ("signed", 3.75), ("strong", 4)]
)
def test_neighbor_rules_at_weight_thresholds(spark, worked_example, name, expected):
    weights_df = NeighborRule(name).neighbors(
        make_df(spark, BOUNDARY_WEIGHTS, WEIGHTS_SCHEMA)
    )
    assert_close(
        collect_predictions(spark, worked_example, weights_df, [(7, 3)]),
        {(7, 3): expected},
        1e-6,
    )


def test_zero_weights_do_not_affect_predictions(spark, worked_example):
    dense_df = dense_rows(worked_example, worked_example.users, SIGNED.min_shared)
    weights_df = materialize(dense_df.withColumnRenamed("similarity", "weight"))
    actual = collect_predictions(spark, worked_example, weights_df, EXAMPLE_HOLDOUT)
    assert_close(
        actual, {pair: row[1] for pair, row in EXAMPLE_PREDICTIONS.items()}, 1e-6
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark):
    modified_ratings = EXAMPLE_RATINGS | dict.fromkeys(EXAMPLE_HOLDOUT, 0.5)
    matrix = make_rating_matrix(spark, modified_ratings, EXAMPLE_HOLDOUT * 2)
    actual = collect_predictions(
        spark, matrix, fit_weights(matrix, SIGNED), EXAMPLE_HOLDOUT
    )
    assert_close(
        actual, {pair: row[1] for pair, row in EXAMPLE_PREDICTIONS.items()}, 1e-6
    )


def test_clamps_only_neighbor_based_predictions(spark):
    matrix = make_rating_matrix(spark, {(1, 1): 10.0, (2, 2): 3.0})
    weights_df = make_df(spark, [(1, 2, 1.0)], WEIGHTS_SCHEMA)
    assert collect_predictions(spark, matrix, weights_df, [(1, 2), (1, 3)]) == {
        (1, 2): 5.0,
        (1, 3): 10.0,
    }


def test_contributions_sum_to_deviation_from_user_mean(spark, worked_example):
    weights_df = make_df(spark, BOUNDARY_WEIGHTS, WEIGHTS_SCHEMA)
    terms_df = neighbor_terms(
        worked_example, weights_df, make_df(spark, [(7, 3)], PAIRS_SCHEMA)
    )
    assert with_contributions(terms_df).agg(F.sum("contribution")).first()[
        0
    ] == pytest.approx(3.75 - 4)


def test_prediction_plan_has_no_python_udfs_or_nested_loop_joins(
    worked_example, capsys
):
    predict(
        worked_example, fit_weights(worked_example), worked_example.scorable
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("long_list", [0, 4, 1_000])
def test_join_finds_shared_values_from_either_side(spark, long_list):
    rng = random.Random(3)
    left, right = (
        {
            (key, value)
            for key in range(8)
            for value in range(20)
            if rng.random() < 1 / (key + 1)
        }
        for _ in range(2)
    )
    pairs = [(a, b) for a in range(9) for b in range(9) if rng.random() < 0.6]
    joined_df = join_on_shared_values(
        make_df(spark, pairs, "a bigint, b bigint"),
        make_df(
            spark, [(a, x, a + x) for a, x in left], "a bigint, x bigint, total bigint"
        ),
        make_df(
            spark,
            [(b, x, b * x) for b, x in right],
            "b bigint, x bigint, product bigint",
        ),
        "x",
        long_list,
    )
    assert as_dict(joined_df.select("a", "b", "x", "total", "product"), 3) == {
        (a, b, x): (a + x, b * x)
        for a, b in pairs
        for x in range(20)
        if (a, x) in left and (b, x) in right
    }


@pytest.mark.parametrize("n", [1, 10])
def test_recommendations_are_independent_of_history_block_size(spark, data_dir, n):
    recommendations_df = recommend(
        *load_full_model(spark, data_dir), n, block_size=3, long_history=20
    )
    assert_same_rows(
        recommendations_df, run_sql(data_dir, f"{USER_CF_TOP_N} WHERE rank <= {n}")
    )


def test_recommend_avoids_join_explosion_with_hot_neighbor(spark):
    """Joining user 0's full history to every user would produce two billion rows."""
    hot_user_ratings_df = spark.range(100_000).selectExpr(
        "0L", "id", "double(id % 5 + 1)"
    )
    user_ratings_df = spark.range(1, 20_001).selectExpr("id", "9L", "1D")
    ratings_df = (
        hot_user_ratings_df.union(user_ratings_df)
        .toDF(*RATING_KEY, "rating")
        .withColumn("rated_at", lit(BASE_TIMESTAMP))
    )
    weights_df = user_ratings_df.selectExpr(
        "id AS user_id", "0L AS neighbor_id", "0.5D AS weight"
    )

    recommendations_df = recommend(
        RatingMatrix.of(ratings_df), materialize(weights_df), n=2
    )

    counts = as_dict(recommendations_df.groupBy("rank", "movie_id").count(), 2)
    assert counts == {(1, 4): 20_000, (2, 14): 20_000}


@pytest.mark.parametrize("overflow_bucket", [0, 4])
def test_star_bucket_boundaries_and_overflow(spark, overflow_bucket):
    expected = {
        -0.2: 0,
        0.0: 0,
        0.99: 0,
        1.0: 1,
        3 - 1e-15: 3,
        3.99: 3,
        4.0: 4,
        5.0: 4,
        5.99: 4,
    }
    expected[6.0] = expected[1e30] = overflow_bucket
    df = make_df(spark, [(value,) for value in expected], "stars double")
    assert (
        as_dict(df.select("*", star_bucket(col("stars"), overflow_bucket)), 1)
        == expected
    )


def test_empty_report_has_zero_counts_and_null_rmse(spark):
    empty_df = make_df(spark, [], f"{PAIRS_SCHEMA}, rating double, prediction double")
    report_df = prediction_report(empty_df).select("label", "n", "n_scored", "rmse")
    assert as_dict(report_df, 1) == dict.fromkeys(BUCKET_LABELS, (0, 0, None))
