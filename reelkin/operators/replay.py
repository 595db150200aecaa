"""Point-in-time backtesting: predict each first rating using only earlier ratings.

A random hold-out leaks future data into the model, whereas a replay measures the error users would
have seen. Running totals and as-of joins give the means at each timestamp without rebuilding state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from reelkin.columns import RATING_KEY
from reelkin.operators.cleaning import RATING_COLUMNS, recency_key, filter_valid_ratings
from reelkin.operators.grouping import GroupingSpec
from reelkin.operators.joins import join_on_shared_values
from reelkin.operators.prediction import estimate
from reelkin.operators.timelines import as_of_join, with_preceding_aggregates
from reelkin.sources.workspace import materialize


def replay_history(raw_ratings: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each (user, movie) pair's earliest rating with its point-in-time prediction.

    n_prior, user_mean, n_neighbors and prediction use the latest rating of each pair strictly
    before the row's timestamp. If a pair has several ratings at one timestamp, the highest is used.
    A user's earliest ratings have a null mean and prediction. ``weights`` must be materialized and
    filtered by a neighbour rule, and are treated as constant over time.
    """
    events = _build_rating_events(filter_valid_ratings(raw_ratings))
    first_ratings = events.filter("replaced IS NULL").select(RATING_COLUMNS)
    user_stats = materialize(_running_user_stats(events))

    terms = _neighbor_ratings_as_of(
        first_ratings, events.filter("replaced IS NOT NULL"), weights
    )
    neighbor_means = user_stats.selectExpr(
        "user_id AS neighbor_id", "rated_at", "user_mean"
    )
    terms = as_of_join(terms, neighbor_means, ["neighbor_id"], "rated_at")

    predictions = estimate(
        as_of_join(first_ratings, user_stats, ["user_id"], "rated_at").fillna(
            0, ["n_prior"]
        ),
        terms.selectExpr(*RATING_KEY, "weight", "rating - user_mean AS deviation"),
    )
    return predictions.select(
        *RATING_KEY,
        "rated_at",
        "rating",
        "n_prior",
        "user_mean",
        "n_neighbors",
        "prediction"
    )


def _neighbor_ratings_as_of(
    first_ratings: DataFrame, revisions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return materialized rows of each neighbour's ``rating`` as of each first rating's timestamp.

    The as-of join is only applied where the neighbour has re-rated the movie at some point.
    """
    join_keys = ["movie_id", "neighbor_id"]
    updates = revisions.selectExpr(
        "movie_id", "user_id neighbor_id", "rated_at", "rating revised"
    )
    revised_keys = (
        updates.select(join_keys).distinct().withColumn("is_revised", lit(True))
    )
    raters = first_ratings.selectExpr(
        "user_id AS neighbor_id", "movie_id", "rated_at AS since", "rating"
    )
    raters = raters.join(revised_keys, join_keys, "left")
    matched = join_on_shared_values(
        first_ratings.drop("rating"), weights, raters, "neighbor_id", sift=True
    )
    matched = materialize(matched.filter("since < rated_at").drop("since"))
    revised = as_of_join(matched.filter("is_revised"), updates, join_keys, "rated_at")
    revised = revised.withColumn("rating", coalesce("revised", "rating")).drop(
        "revised"
    )
    return (
        matched.filter("is_revised IS NULL")
        .unionByName(materialize(revised))
        .drop("is_revised")
    )


def _build_rating_events(ratings: DataFrame) -> DataFrame:
    """Materialize one row per pair and timestamp, with any previous rating in ``replaced``."""
    by_pair = GroupingSpec.of(ratings, *RATING_KEY)
    by_timestamp = by_pair.colocate(ratings).groupBy(*RATING_KEY, "rated_at")
    events = by_timestamp.agg(F.max("rating").alias("rating"))
    lagged = with_preceding_aggregates(
        events, by_pair, ["rated_at"], maxima={"replaced": recency_key()}
    )
    return materialize(lagged.withColumn("replaced", col("replaced.rating")))


def _running_user_stats(events: DataFrame) -> DataFrame:
    """Return each user's running movie count and mean rating after each of their timestamps."""
    by_user = GroupingSpec.of(events, "user_id")
    by_timestamp = by_user.colocate(events).groupBy("user_id", "rated_at")
    deltas = by_timestamp.agg(
        expr("count_if(replaced IS NULL) AS n_added"),
        expr("sum(rating - coalesce(replaced, 0)) AS stars_added"),
    )
    sums = {"n": col("n_added"), "stars": col("stars_added")}
    return (
        with_preceding_aggregates(deltas, by_user, ["rated_at"], sums)
        .withColumn("n_prior", zeroifnull("n") + col("n_added"))
        .withColumn(
            "user_mean", (zeroifnull("stars") + col("stars_added")) / col("n_prior")
        )
        .select("user_id", "rated_at", "n_prior", "user_mean")
    )
