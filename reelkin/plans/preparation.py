"""Queries that clean, split, profile and maintain the ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.jobs.datasets import build_holdout, extract_core
from reelkin.jobs.preparation import clean_ratings, export_user_means, split_holdout
from reelkin.jobs.rating_store import upsert_ratings
from reelkin.operators.audits import summarize_matrix
from reelkin.operators.cleaning import drop_null_rows
from reelkin.operators.matrix import training_ratings
from reelkin.operators.sketches import monthly_growth
from reelkin.plans.common import load_holdout_matrix, table_paths, table
from reelkin.sources.workspace import new_output_path


def rating_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ratings that are kept and those dropped for each reason."""
    output_path = new_output_path(spark, "rating_cleaning_report")
    return clean_ratings(spark, *table_paths(data_dir, "ratings"), output_path)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the latest rating per user and movie as 'train' or 'validation'."""
    output_path = new_output_path(spark, "holdout_split")
    return split_holdout(
        spark, *table_paths(data_dir, "ratings", "holdout_pairs"), output_path
    )


def holdout_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20% of each user's ratings and write the holdout and training files."""
    output_path = new_output_path(spark, "holdout_build_job")
    return build_holdout(spark, *table_paths(data_dir, "rating_lines"), output_path)


def rating_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 4-core (at least four ratings per user and per movie), indexing both from 1."""
    output_path = new_output_path(spark, "rating_core_job")
    return extract_core(spark, *table_paths(data_dir, "ratings"), output_path)


def training_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, density and skew of the training matrix for capacity planning."""
    ratings = table(spark, data_dir, "ratings")
    return summarize_matrix(
        training_ratings(ratings, table(spark, data_dir, "holdout_pairs"))
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center the training ratings per user to make them comparable across users."""
    matrix = load_holdout_matrix(spark, data_dir)
    return matrix.train.select(*RATING_KEY, "rating", "user_mean", "deviation")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's training movies and deviations into one row for lookup and export."""
    matrix = load_holdout_matrix(spark, data_dir)
    return matrix.profiles()


def user_mean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean training rating and export it as text."""
    output_path = new_output_path(spark, "user_mean_export")
    return export_user_means(
        spark, *table_paths(data_dir, "ratings", "holdout_pairs"), output_path
    )


def rating_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed and return the current ratings with each row's change status."""
    output_path = new_output_path(spark, "rating_store_upsert")
    return upsert_ratings(
        spark, *table_paths(data_dir, "ratings", "rating_feed"), output_path
    )


def approx_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per month, plus cumulative users, to track growth."""
    return monthly_growth(drop_null_rows(table(spark, data_dir, "ratings")))
