"""Audience analysis jobs: association rules, user segments, movie charts and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.functions.vectors import unit_vector
from reelkin.jobs.model_files import load_model
from reelkin.operators.associations import (
    RULES_SCHEMA,
    RuleSettings,
    mine_association_rules,
    recommend_from_rules,
    validate_rules,
)
from reelkin.operators.charts import DAMPING, top_unrated_movies, build_movie_chart
from reelkin.operators.cleaning import distinct_users, get_latest_ratings
from reelkin.operators.matrix import split_ratings
from reelkin.operators.partitioning import prepare_for_skew_join
from reelkin.operators.recommendation import (
    LIKED_FROM,
    LIST_LENGTH,
    compute_ranking_metrics,
)
from reelkin.operators.segments import N_SEGMENTS, fit_segments
from reelkin.operators.sessions import (
    SESSION_GAP_SECONDS,
    next_movies,
    sessionize,
    aggregate_sessions,
)
from reelkin.sources.tables import read_input, read_pairs, read_ratings, write_table
from reelkin.sources.workspace import run_in_background, materialize, scoped


@scoped
def mine_rules(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Mine all association rules between liked movies that meet the minimum support."""
    ratings = get_latest_ratings(read_ratings(spark, ratings_path))
    return write_table(mine_association_rules(ratings, settings), output_path)


@scoped
def suggest_by_rules(
    spark: SparkSession,
    rules_path: str,
    ratings_path: str,
    probe_path: str,
    output_path: str,
    n: int = LIST_LENGTH,
    liked_from: float = LIKED_FROM,
) -> DataFrame:
    """Recommend unrated movies to the probe users, each with the antecedent of its rule."""
    probe_users = materialize(distinct_users(read_pairs(spark, probe_path)))
    user_ratings = read_ratings(spark, ratings_path).join(
        probe_users, "user_id", "left_semi"
    )
    rules = read_input(spark, rules_path, RULES_SCHEMA)
    recommendations = recommend_from_rules(
        rules, materialize(get_latest_ratings(user_ratings)), n, liked_from
    )
    return write_table(recommendations, output_path)


@scoped
def mine_validated_rules(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Mine rules from the training set and count how often the holdout set confirms each one."""
    rules, training, held_out = _mine_training_rules(
        spark, ratings_path, holdout_path, settings
    )
    return write_table(
        validate_rules(rules, training, held_out, settings.liked_from), output_path
    )


@scoped
def evaluate_suggestions(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    settings: RuleSettings = RuleSettings(),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute per-user precision, recall and NDCG of rule-based recommendations on held-out likes.

    Includes every user with a training rating and a held-out like, even if no rule applies to them.
    """
    rules, training, held_out = _mine_training_rules(
        spark, ratings_path, holdout_path, settings
    )
    liked = held_out.filter(col("rating") >= settings.liked_from)
    user_ratings = materialize(
        training.join(
            prepare_for_skew_join(distinct_users(liked)), "user_id", "left_semi"
        )
    )
    relevant = liked.join(
        prepare_for_skew_join(distinct_users(user_ratings)), "user_id", "left_semi"
    )
    recommendations = recommend_from_rules(rules, user_ratings, n, settings.liked_from)
    return write_table(
        compute_ranking_metrics(recommendations, relevant, n), output_path
    )


@scoped
def segment_users(
    spark: SparkSession, model_path: str, output_path: str, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Cluster all users of a saved factor model into segments with similar preferences.

    User vectors are L2-normalized so that they reflect what users like rather than how highly they
    rate. Writes each segment's size and centroid to ``centres``. Writes and returns ``users``,
    which has each user's segment and distance from its centroid.
    """
    model = load_model(spark, model_path)
    normalized_factors = unit_vector("factors", model.settings.n_factors).alias("taste")
    user_vectors = model.users.select("user_id", "n_ratings", normalized_factors)
    segments = fit_segments(user_vectors, n_segments, seed=model.settings.seed)
    segments.table(spark).write.parquet(f"{output_path}/centres")
    return write_table(segments.assign(user_vectors), f"{output_path}/users")


@scoped
def publish_chart(
    spark: SparkSession,
    ratings_path: str,
    probe_path: str,
    output_path: str,
    n: int = LIST_LENGTH,
    damping: float = DAMPING,
) -> DataFrame:
    """Rank all movies by damped mean rating and recommend the top unrated ones to each probe user.

    Writes the full ranking to ``chart``, and writes and returns ``recommendations``.
    """
    ratings = materialize(
        get_latest_ratings(read_ratings(spark, ratings_path)).drop("rated_at")
    )
    probe_users = materialize(distinct_users(read_pairs(spark, probe_path)))
    chart = write_table(build_movie_chart(ratings, damping), f"{output_path}/chart")
    return write_table(
        top_unrated_movies(chart, ratings, probe_users, n),
        f"{output_path}/recommendations",
    )


@scoped
def publish_next_movies(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    n: int = LIST_LENGTH,
    max_pause_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Find the movies most often rated right after each movie, for in-session recommendations.

    Writes one row per session to ``sessions``, and writes and returns ``next_movies``.
    """
    events = materialize(
        sessionize(read_ratings(spark, ratings_path), max_pause_seconds)
    )
    run_in_background(
        spark,
        lambda: aggregate_sessions(events).write.parquet(f"{output_path}/sessions"),
    )
    return write_table(next_movies(events, n), f"{output_path}/next_movies")


def _mine_training_rules(
    spark: SparkSession, ratings_path: str, holdout_path: str, settings: RuleSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mine rules from the training set; return materialized (rules, training, held_out)."""
    split = split_ratings(
        read_ratings(spark, ratings_path), read_pairs(spark, holdout_path)
    )
    split = materialize(split.drop("rated_at"))
    training = split.filter("NOT held_out")
    held_out = split.filter("held_out")
    return materialize(mine_association_rules(training, settings)), training, held_out
