"""Queries that compute similarities from the ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.neighborhood import precompute_similarities
from reelkin.jobs.similarity_store import refresh_similarities
from reelkin.operators.audits import count_similarity_bands
from reelkin.operators.cleaning import distinct_users
from reelkin.operators.presets import POSITIVE, SIGNED, Preset
from reelkin.operators.similarity import (
    MOVIE_PAIR,
    dense_rows,
    candidate_neighbors,
    movie_similarities,
    nearest,
    user_similarities,
)
from reelkin.plans.common import load_holdout_matrix, table_paths, table
from reelkin.sources.workspace import new_output_path


def similarity_precompute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weight files from text input for user pairs with at least four co-rated movies."""
    return _precompute_from_files(spark, data_dir, POSITIVE)


def similarity_precompute_signed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build signed-preset weight files: at least three co-rated movies, undated ratings kept."""
    return _precompute_from_files(spark, data_dir, SIGNED)


def similarity_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored similarities from the feed and return the inserts, updates and deletes."""
    output_path = new_output_path(spark, "similarity_incremental_refresh")
    return refresh_similarities(
        spark, *table_paths(data_dir, "ratings", "rating_feed"), output_path
    )


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each user."""
    matrix = load_holdout_matrix(spark, data_dir)
    neighbors = nearest(user_similarities(matrix))
    return neighbors.select("user_id", "rank", "neighbor_id", "n_shared", "similarity")


def approx_top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's ten nearest neighbors at lower cost, with exact similarities."""
    matrix = load_holdout_matrix(spark, data_dir)
    neighbors = nearest(candidate_neighbors(matrix))
    return neighbors.select("user_id", "rank", "neighbor_id", "similarity")


def movie_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie."""
    matrix = load_holdout_matrix(spark, data_dir)
    neighbors = nearest(movie_similarities(matrix), key=MOVIE_PAIR)
    return neighbors.select(
        "movie_id", "rank", "similar_movie_id", "n_shared", "similarity"
    )


def dense_similarity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited user's similarity to every other user, including zeros."""
    matrix = load_holdout_matrix(spark, data_dir)
    return dense_rows(matrix, distinct_users(table(spark, data_dir, "audit_pairs")))


def similarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ordered user pairs by similarity band, split at the neighbor thresholds."""
    matrix = load_holdout_matrix(spark, data_dir)
    return count_similarity_bands(matrix, user_similarities(matrix))


def _precompute_from_files(
    spark: SparkSession, data_dir: str, preset: Preset
) -> DataFrame:
    input_paths = table_paths(data_dir, "rating_lines", "holdout_lines")
    output_path = new_output_path(spark, f"similarities_{preset.rule}")
    return precompute_similarities(spark, *input_paths, output_path, preset)
