"""Jobs that use a saved factor model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.functions.bitmaps import bloom_prefilter
from reelkin.jobs.model_files import load_model, save_model
from reelkin.operators.cleaning import (
    distinct_pairs,
    distinct_users,
    get_latest_ratings,
)
from reelkin.operators.explanations import explain
from reelkin.operators.factor_search import nearest_users, recommend_top_movies
from reelkin.operators.recommendation import LIST_LENGTH
from reelkin.sources.tables import read_feed, read_pairs, read_ratings, write_table
from reelkin.sources.workspace import materialize, scoped


@scoped
def score_pairs(
    spark: SparkSession,
    model_path: str,
    probe_path: str,
    ratings_path: str,
    output_path: str,
) -> DataFrame:
    """Score the probe pairs, flagging unknown users and movies and attaching any actual rating."""
    pairs = materialize(distinct_pairs(read_pairs(spark, probe_path)))
    candidate_ratings = bloom_prefilter(read_ratings(spark, ratings_path), pairs)
    probe_ratings = get_latest_ratings(candidate_ratings).join(
        pairs, RATING_KEY, "left_semi"
    )
    pairs_with_ratings = pairs.join(probe_ratings, RATING_KEY, "left")
    scored = load_model(spark, model_path).predict(
        pairs_with_ratings, keep_unknown=True
    )
    return write_table(
        scored.select(*RATING_KEY, "status", "rating", "prediction"), output_path
    )


@scoped
def recommend_movies(
    spark: SparkSession,
    model_path: str,
    probe_path: str,
    ratings_path: str,
    output_path: str,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top-scoring unrated movies to each probe user."""
    users = materialize(distinct_users(read_pairs(spark, probe_path)))
    user_ratings = get_latest_ratings(read_ratings(spark, ratings_path)).join(
        users, "user_id", "left_semi"
    )
    recommendations = recommend_top_movies(
        load_model(spark, model_path), users, user_ratings, n
    )
    return write_table(recommendations, output_path)


@scoped
def find_neighbors(
    spark: SparkSession,
    model_path: str,
    probe_path: str,
    output_path: str,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Find each probe user's nearest neighbors by latent factors, even without co-rated movies."""
    users = distinct_users(read_pairs(spark, probe_path))
    return write_table(
        nearest_users(load_model(spark, model_path), users, k), output_path
    )


def fold_in_users(
    spark: SparkSession, model_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Fold the feed's new users into the saved model without retraining.

    Writes and returns the new user vectors. Saves a new model version with unchanged movie factors.
    """
    model = load_model(spark, model_path)
    feed_ratings = get_latest_ratings(read_feed(spark, feed_path))
    new_users = write_table(model.fold_in(feed_ratings), output_path)
    save_model(replace(model, users=model.users.unionByName(new_users)), model_path)
    return new_users


@scoped
def explain_pairs(
    spark: SparkSession,
    model_path: str,
    probe_path: str,
    ratings_path: str,
    output_path: str,
) -> DataFrame:
    """Decompose each probe prediction into the contributions of the user's latest ratings."""
    pairs = distinct_pairs(read_pairs(spark, probe_path))
    ratings = get_latest_ratings(
        bloom_prefilter(read_ratings(spark, ratings_path), pairs.select("user_id"))
    )
    return write_table(
        explain(load_model(spark, model_path), ratings, pairs), output_path
    )
