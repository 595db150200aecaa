"""Audience-level queries that serve cold-start users who have no neighbors yet."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs import audience
from reelkin.jobs.factor_training import train_model
from reelkin.plans.common import table_paths
from reelkin.sources.workspace import new_output_path


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over likes, with minimum support of 10 users and confidence of 0.5."""
    output_path = new_output_path(spark, "also_liked_rules")
    return audience.mine_rules(spark, *table_paths(data_dir, "ratings"), output_path)


def also_liked_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each requested user's top 10 unrated movies by rule, with the rule antecedents."""
    ratings_path, probes_path = table_paths(data_dir, "ratings", "probe_pairs")
    output_path = new_output_path(spark, "also_liked_suggestions")
    audience.mine_rules(spark, ratings_path, f"{output_path}/rules")
    return audience.suggest_by_rules(
        spark, f"{output_path}/rules", ratings_path, probes_path, f"{output_path}/lists"
    )


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on the training set and count the holdout ratings that test and confirm each."""
    input_paths = table_paths(data_dir, "ratings", "holdout_pairs")
    return audience.mine_validated_rules(
        spark, *input_paths, new_output_path(spark, "rule_validation")
    )


def rule_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG of each user's top 10 suggestions on held-out likes."""
    input_paths = table_paths(data_dir, "ratings", "holdout_pairs")
    return audience.evaluate_suggestions(
        spark, *input_paths, new_output_path(spark, "rule_holdout_quality")
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 20 segments by their latent factors."""
    output_path = new_output_path(spark, "taste_segments")
    train_model(spark, *table_paths(data_dir, "ratings"), f"{output_path}/model")
    return audience.segment_users(
        spark, f"{output_path}/model", f"{output_path}/segments"
    )


def movie_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each requested user's top 10 unrated movies by damped mean rating."""
    input_paths = table_paths(data_dir, "ratings", "probe_pairs")
    return audience.publish_chart(
        spark, *input_paths, new_output_path(spark, "movie_chart_job")
    )


def next_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the 10 movies most often rated next within 30 minutes."""
    output_path = new_output_path(spark, "next_movie_job")
    return audience.publish_next_movies(
        spark, *table_paths(data_dir, "ratings"), output_path
    )
