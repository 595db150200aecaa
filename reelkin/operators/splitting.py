"""Temporal train/holdout split that holds out each user's most recent ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from reelkin.operators.cleaning import (
    RATING_COLUMNS,
    get_latest_ratings,
    filter_valid_ratings,
)
from reelkin.operators.grouping import GroupingSpec
from reelkin.sources.workspace import materialize

HOLDOUT_ONE_IN = 5


def hold_out_latest(
    raw_ratings: DataFrame, holdout_divisor: int = HOLDOUT_ONE_IN
) -> DataFrame:
    """Return ``get_latest_ratings`` rows with a ``held_out`` flag and per-user ``n_user_train``.

    A user's n ratings are ordered by time, then movie, and the last n // holdout_divisor are held
    out. Every user stays in the training set, and their future ratings never leak into it.
    """
    if holdout_divisor < 2:
        raise ValueError("At most one rating in two can be held out.")
    valid_ratings = filter_valid_ratings(raw_ratings)
    by_user = GroupingSpec.of(valid_ratings, "user_id")
    with_counts = by_user.with_totals(
        get_latest_ratings(by_user.colocate(valid_ratings)), n=count("*")
    )
    return (
        by_user.with_position(with_counts, "rated_at", "movie_id")
        .withColumn("n_user_train", expr(f"n - n DIV {holdout_divisor}"))
        .selectExpr(
            *RATING_COLUMNS, "n_user_train", "position >= n_user_train AS held_out"
        )
    )


def held_out_support(split: DataFrame) -> DataFrame:
    """Return a materialized split's holdout rows with ``n_movie_train`` (0 for unseen movies)."""
    train = split.filter("NOT held_out")
    movie_counts = materialize(
        train.groupBy("movie_id").agg(count("*").alias("n_movie_train"))
    )
    return (
        split.filter("held_out")
        .join(movie_counts, "movie_id", "left")
        .select(*RATING_COLUMNS, "n_user_train", "n_movie_train")
        .fillna(0, ["n_movie_train"])
    )
