"""Queries that predict ratings and recommend movies with neighbour-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.jobs.neighborhood import (
    precompute_similarities,
    predict_holdout,
    trace_probes,
)
from reelkin.jobs.recommending import recommend_movies
from reelkin.jobs.two_stage import run_two_stage
from reelkin.operators.cleaning import distinct_pairs
from reelkin.operators.prediction import (
    with_contributions,
    fit_knn_weights,
    neighbor_terms,
    predict,
    predict_item_based,
    predict_with_fallback,
)
from reelkin.operators.presets import POSITIVE, SIGNED, STRONG, Preset, NeighborRule
from reelkin.operators.recommendation import compute_exposure, recommend
from reelkin.operators.similarity import movie_similarities
from reelkin.plans.common import (
    load_full_model,
    load_holdout_matrix,
    load_holdout_model,
    table_paths,
    table,
)
from reelkin.sources.workspace import new_output_path


def user_cf_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from text files, using neighbours with weight >= 0.1."""
    predictions, _ = _predict_from_files(spark, data_dir, POSITIVE)
    return predictions


def user_cf_signed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from text files, using positive and negative neighbour weights."""
    predictions, _ = _predict_from_files(spark, data_dir, SIGNED)
    return predictions


def user_cf_strong_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from text files, using neighbours with weight > 0.5."""
    predictions, _ = _predict_from_files(spark, data_dir, STRONG)
    return predictions


def user_cf_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-bucket histogram and error metrics for ``user_cf_positive_job``."""
    _, report = _predict_from_files(spark, data_dir, POSITIVE)
    return report.drop("n_predictions")


def user_cf_signed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-bucket histogram and error metrics for ``user_cf_signed_job``."""
    _, report = _predict_from_files(spark, data_dir, SIGNED)
    return report.drop("n_predictions")


def user_cf_fresh_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight files from the text inputs, then use them to predict holdout ratings."""
    input_paths = table_paths(data_dir, "rating_lines", "holdout_lines")
    output_path = new_output_path(spark, "user_cf_fresh_weights_job")
    precompute_similarities(spark, *input_paths, f"{output_path}/weights")
    weights_path = f"{output_path}/weights/weights_text"
    predictions, _ = predict_holdout(
        spark, *input_paths, weights_path, f"{output_path}/predictions"
    )
    return predictions


def probe_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe pair's prediction with its user mean and intermediate sums."""
    predictions, _ = _trace_probes_from_files(spark, data_dir)
    return predictions


def probe_trace_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and deviation of each neighbour in a ``probe_trace_job`` prediction."""
    _, neighbors = _trace_probes_from_files(spark, data_dir)
    return neighbors


def user_cf_two_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store similarities, then use them to predict holdout ratings."""
    output_path = new_output_path(spark, "user_cf_two_stage_job")
    return run_two_stage(
        spark, *table_paths(data_dir, "ratings", "holdout_pairs"), output_path
    )


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from each user's 10 nearest neighbours."""
    matrix = load_holdout_matrix(spark, data_dir)
    predictions = predict(matrix, fit_knn_weights(matrix), matrix.scorable)
    return predictions.select(*RATING_KEY, "rating", "prediction", "n_neighbors")


def movie_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from each user's ratings of similar movies (item-based CF)."""
    matrix = load_holdout_matrix(spark, data_dir)
    predictions = predict_item_based(
        matrix, movie_similarities(matrix), matrix.scorable
    )
    return predictions.select(*RATING_KEY, "rating", "prediction", "n_neighbors")


def cold_start_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each probe pair from neighbours, falling back to a mean, and report the source used."""
    probe_pairs = distinct_pairs(table(spark, data_dir, "probe_pairs"))
    return predict_with_fallback(*load_full_model(spark, data_dir), probe_pairs)


def neighbor_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbour's signed contribution to each probe pair's prediction."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.SIGNED)
    targets = matrix.attach_mean(distinct_pairs(table(spark, data_dir, "probe_pairs")))
    return with_contributions(neighbor_terms(matrix, weights, targets))


def user_cf_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each user's top 10 unrated movies by predicted rating."""
    output_path = new_output_path(spark, "user_cf_top_n")
    return recommend_movies(
        spark, *table_paths(data_dir, "ratings", "neighbor_weights"), output_path
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation and rating counts per movie to show popularity bias."""
    matrix, weights = load_full_model(spark, data_dir)
    return compute_exposure(matrix.train, recommend(matrix, weights))


def _predict_from_files(
    spark: SparkSession, data_dir: str, preset: Preset
) -> tuple[DataFrame, DataFrame]:
    input_paths = table_paths(
        data_dir, "rating_lines", "holdout_lines", "similarity_lines"
    )
    return predict_holdout(
        spark, *input_paths, new_output_path(spark, f"user_cf_{preset.rule}"), preset
    )


def _trace_probes_from_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    input_paths = table_paths(
        data_dir, "rating_lines", "holdout_lines", "probe_lines", "similarity_lines"
    )
    return trace_probes(spark, *input_paths, new_output_path(spark, "probe_trace"))
