"""Approximate statistics from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from reelkin.functions.dates import utc_month
from reelkin.operators.tallies import aggregate_per_label

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def monthly_growth(ratings: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct user and movie counts per UTC month.

    The cumulative user count merges monthly sketches, so its window reads only one row per month.
    """
    monthly_sketches = ratings.groupBy(utc_month("rated_at").alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        hll_sketch_agg("movie_id", _HLL_BITS).alias("movies"),
    )
    users_to_date = hll_union_agg("users").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_rows",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("movies").alias("approx_movies"),
        hll_sketch_estimate(users_to_date).alias("approx_users_to_date"),
    )


def weight_percentiles(
    weights: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per percentile: pct, the exact n_weights, and the approximate weight."""
    estimates = percentile_approx(
        "weight", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return aggregate_per_label(
        weights,
        "pct",
        percentiles,
        lambda pct: [
            count("*").alias("n_weights"),
            estimates[percentiles.index(pct)].alias("weight"),
        ],
    )
