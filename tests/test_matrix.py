"""Tests for cleaning, splitting and mean-centring ratings, with and without hot keys."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reelkin.columns import RATING_KEY
from reelkin.operators import grouping
from reelkin.operators.cleaning import get_latest_ratings
from reelkin.operators.grouping import GroupingSpec
from reelkin.plans import evaluation_sql, predictions_sql, preparation_sql
from reelkin.plans.catalog import QUERIES
from reelkin.sources.tables import RATINGS_SCHEMA
from tests.helpers import as_dict, assert_same_rows, make_df, run_sql
from tests.samples import BASE_TIMESTAMP, EXAMPLE_HOLDOUT, EXAMPLE_RATINGS

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(microseconds=1)


@pytest.mark.parametrize("keep_undated", [False, True])
def test_deduplicates_by_latest_timestamp_then_highest_rating(spark, keep_undated):
    rows = [
        (1, 1, 5.0, BASE_TIMESTAMP),
        (1, 1, 1.0, LATER_TIMESTAMP),
        (1, 1, 2.0, LATER_TIMESTAMP),
        (1, 1, 4.0, None),
        (1, 2, 3.0, BASE_TIMESTAMP),
        (1, 2, None, LATER_TIMESTAMP),
        (1, 3, 4.5, None),
        (None, 1, 1.0, LATER_TIMESTAMP),
    ]
    latest_df = get_latest_ratings(
        make_df(spark, rows, RATINGS_SCHEMA), keep_undated
    ).drop("rated_at")
    expected_undated = {(1, 3): 4.5} if keep_undated else {}
    assert as_dict(latest_df, 2) == {(1, 1): 2.0, (1, 2): 3.0} | expected_undated


def test_train_and_holdout_are_disjoint_and_cover_all_ratings(worked_example):
    train = as_dict(worked_example.train.select(*RATING_KEY, "rating"), 2)
    holdout = as_dict(worked_example.held_out.select(*RATING_KEY, "rating"), 2)

    assert train.keys() == EXAMPLE_RATINGS.keys() - set(EXAMPLE_HOLDOUT)
    assert holdout.keys() == EXAMPLE_RATINGS.keys() & set(EXAMPLE_HOLDOUT)
    assert train | holdout == EXAMPLE_RATINGS


def test_user_means_use_only_training_ratings(worked_example):
    means = as_dict(worked_example.users.select("user_id", "user_mean"), 1)
    assert means == {1: 4, 2: 3, 3: 3, 4: 3, 5: 3, 6: 1, 7: 4}
    assert worked_example.scorable.filter("user_id = 8").isEmpty()


def test_detects_hot_group_above_size_threshold(spark):
    df = spark.range(3 * grouping.HOT_GROUP_SIZE).selectExpr(
        "id % 2 AS half", "id % 5 AS fifth"
    )
    assert GroupingSpec.of(df, "half").has_hot_group
    assert not GroupingSpec.of(df, "fifth").has_hot_group


def test_skew_handling_preserves_group_totals_and_positions(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "-id AS value"
    )

    def add_position_and_total(spec: GroupingSpec):
        return spec.with_totals(spec.with_position(df, "value"), total=F.sum("value"))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_same_rows(
            *(
                add_position_and_total(GroupingSpec(("key",), is_hot))
                for is_hot in (True, False)
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "name, sql",
    {
        "centered_ratings": preparation_sql.CENTERED_RATINGS,
        "user_cf_top_n": predictions_sql.USER_CF_TOP_N,
        "user_cf_cross_validation": evaluation_sql.USER_CF_CROSS_VALIDATION,
    }.items(),
    ids=["centering", "lists", "folds"],
)
def test_skew_handling_preserves_query_results(
    spark, awkward_dir, monkeypatch, name, sql
):
    monkeypatch.setattr(grouping, "HOT_GROUP_SIZE", 1)
    assert_same_rows(QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, sql))
