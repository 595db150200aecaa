"""The sparse user-movie rating matrix used for training, and its train/holdout split."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
)

from reelkin.columns import RATING_KEY
from reelkin.operators.cleaning import drop_null_rows, recency_key, filter_valid_ratings
from reelkin.operators.grouping import GroupingSpec
from reelkin.sources.workspace import materialize

# Conservative estimate of the total number of ratings across the movies one user has rated.
_RATINGS_AROUND_A_USER = 100


def split_ratings(
    raw_ratings: DataFrame,
    holdout_pairs: DataFrame | None,
    keep_undated: bool = False,
    partition_by_user: bool = False,
) -> DataFrame:
    """Return the latest ratings, with ``held_out`` flagging those in ``holdout_pairs``.

    ``partition_by_user`` colocates each user's rows unless there is a hot user, making them cheaper
    to store, count and shuffle. It requires an extra scan.
    """
    marked_df = _with_holdout_markers(raw_ratings, holdout_pairs, keep_undated)
    return _resolve_latest_ratings(
        GroupingSpec.of(marked_df, "user_id").colocate(marked_df)
        if partition_by_user
        else marked_df
    )


def training_ratings(
    raw_ratings: DataFrame,
    holdout_pairs: DataFrame | None,
    keep_undated: bool = False,
    partition_by_user: bool = False,
) -> DataFrame:
    """Return user_id, movie_id and rating for the latest ratings that are not held out."""
    ratings = split_ratings(raw_ratings, holdout_pairs, keep_undated, partition_by_user)
    return ratings.filter("NOT held_out").select(*RATING_KEY, "rating")


def user_means(ratings: DataFrame) -> DataFrame:
    """Return one row per user with user_id, n_ratings, rating_sum and user_mean."""
    return (
        ratings.groupBy("user_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
        .withColumn("user_mean", col("rating_sum") / col("n_ratings"))
    )


@dataclass(frozen=True)
class RatingMatrix:
    """The latest ratings in one materialized table, split into training and holdout sets.

    Each row includes the count and sum of its user's training ratings, so no join is needed to
    mean-centre a rating or look up the user mean for a held-out rating.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        raw_ratings: DataFrame,
        holdout_pairs: DataFrame | None = None,
        keep_undated: bool = False,
        keep_holdout_timestamps: bool = False,
    ) -> Self:
        """Clean, split and mean-centre raw ratings, using one shuffle unless there is a hot user.

        If ``keep_holdout_timestamps`` is set, held-out ratings retain ``rated_at``.
        """
        marked_df = _with_holdout_markers(raw_ratings, holdout_pairs, keep_undated)
        user_grouping = GroupingSpec.of(marked_df, "user_id")
        holdout_timestamp = expr("if(held_out, rated_at, NULL)")
        split_df = _resolve_latest_ratings(
            user_grouping.colocate(marked_df)
        ).withColumn("rated_at", holdout_timestamp)
        return cls.from_split(
            split_df if keep_holdout_timestamps else split_df.drop("rated_at"),
            user_grouping,
        )

    @classmethod
    def from_split(cls, ratings: DataFrame, user_grouping: GroupingSpec) -> Self:
        """Mean-centre deduplicated ratings with a ``held_out`` flag, preserving extra columns."""
        rows = user_grouping.with_totals(
            ratings,
            n_ratings=expr("count(if(held_out, NULL, rating))"),
            rating_sum=expr("sum(if(held_out, NULL, rating))"),
            first_movie=expr("min(if(held_out, NULL, movie_id))"),
        )
        flagged_df = rows.withColumn("is_first", expr("movie_id = first_movie")).drop(
            "first_movie"
        )
        user_mean = expr("try_divide(rating_sum, n_ratings)")
        return cls(materialize(flagged_df).withColumn("user_mean", user_mean))

    @classmethod
    def around(
        cls, ratings: DataFrame, users: DataFrame, revised: DataFrame | None = None
    ) -> Self:
        """Build the submatrix needed to compute similarities for ``users``.

        It contains every rating of the movies those users have rated. Deviations still use each
        rater's overall mean, which requires scanning the other ratings but not shuffling them.
        If the users are numerous enough to need most of the table, the full matrix is cheaper and
        is returned instead.

        ``revised`` ratings are upserted by user and movie. Both ``ratings`` and ``revised`` must be
        materialized and deduplicated.
        """
        ratings = ratings.select(*RATING_KEY, "rating")
        revised = (
            ratings.limit(0) if revised is None else revised.select(ratings.columns)
        )
        if users.count() * _RATINGS_AROUND_A_USER > ratings.count():
            combined_df = ratings.withColumn("age", lit(1)).union(
                revised.withColumn("age", lit(0))
            )
            user_grouping = GroupingSpec.of(combined_df, "user_id")
            latest_rating = min_by("rating", "age").alias("rating")
            latest_df = (
                user_grouping.colocate(combined_df)
                .groupBy(RATING_KEY)
                .agg(latest_rating)
            )
            return cls.from_split(
                latest_df.withColumn("held_out", lit(False)), user_grouping
            )
        ratings = ratings.join(revised, RATING_KEY, "left_anti").union(revised)
        user_ratings = ratings.join(users, "user_id", "left_semi")
        rated_movies = materialize(user_ratings.select("movie_id").distinct())
        movie_ratings = materialize(ratings.join(rated_movies, "movie_id", "left_semi"))
        first_movies = movie_ratings.groupBy("user_id").agg(
            F.min("movie_id").alias("first_movie")
        )
        user_stats = materialize(user_means(ratings).join(first_movies, "user_id"))
        flags = {"held_out": lit(False), "is_first": expr("movie_id = first_movie")}
        rows = movie_ratings.join(user_stats, "user_id").withColumns(flags)
        return cls(materialize(rows.drop("first_movie")))

    @cached_property
    def train(self) -> DataFrame:
        """Training ratings with per-user totals and their ``deviation`` from the user mean."""
        train_df = self.rows.filter("NOT held_out").drop("held_out", "is_first")
        return train_df.withColumn("deviation", expr("rating - user_mean"))

    @cached_property
    def users(self) -> DataFrame:
        """Per-user statistics of the training ratings, as returned by ``user_means``."""
        return self.rows.filter("is_first").select(
            "user_id", "n_ratings", "rating_sum", "user_mean"
        )

    @cached_property
    def held_out(self) -> DataFrame:
        """Held-out ratings with user_mean, which is null for users with no training ratings."""
        return self.rows.filter("held_out").drop(
            "held_out", "is_first", "n_ratings", "rating_sum"
        )

    @cached_property
    def scorable(self) -> DataFrame:
        """Held-out ratings that can be predicted because their user has a training mean."""
        return self.held_out.filter("user_mean IS NOT NULL")

    def attach_mean(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``user_mean``. Users not in train are dropped, or get null if ``keep_unknown``."""
        means = self.users.select("user_id", "user_mean")
        return pairs.join(means, "user_id", "left" if keep_unknown else "inner")

    def profiles(self) -> DataFrame:
        """Return one row per user with ascending movie IDs and the corresponding deviations.

        This is an export format whose row size grows with the user's history. Nothing else in the
        library depends on it.
        """
        sorted_ratings = sort_array(collect_list(struct("movie_id", "deviation")))
        return (
            self.train.groupBy("user_id", "user_mean")
            .agg(count("*").alias("n_movies"), sorted_ratings.alias("rated"))
            .select(
                "user_id",
                "n_movies",
                "user_mean",
                col("rated.movie_id").alias("movie_ids"),
                col("rated.deviation").alias("deviations"),
            )
        )


def _with_holdout_markers(
    raw_ratings: DataFrame, holdout_pairs: DataFrame | None, keep_undated: bool
) -> DataFrame:
    """Return the valid ratings plus a marker row with a null rating for each holdout pair.

    Markers are matched to their ratings in the deduplication aggregation, which avoids a join.
    """
    ratings = filter_valid_ratings(raw_ratings, keep_undated)
    if holdout_pairs is None:
        return ratings
    markers = drop_null_rows(holdout_pairs.select(RATING_KEY))
    return ratings.unionByName(markers, allowMissingColumns=True)


def _resolve_latest_ratings(marked_df: DataFrame) -> DataFrame:
    return (
        marked_df.groupBy(RATING_KEY)
        .agg(
            F.max(recency_key()).alias("latest"),
            expr("bool_or(rating IS NULL) AS held_out"),
        )
        .filter("latest.rating IS NOT NULL")
        .select(*RATING_KEY, "latest.rating", "latest.rated_at", "held_out")
    )
