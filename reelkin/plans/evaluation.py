"""Queries that evaluate and tune neighbour-based prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from reelkin.jobs import diagnostics
from reelkin.operators.audits import measure_coverage
from reelkin.operators.baseline import fit_biases
from reelkin.operators.cleaning import distinct_pairs, distinct_users
from reelkin.operators.evaluation import (
    compare_rules,
    compare_weightings,
    confusion_matrix,
    error_histogram,
    error_per_support,
    predict_per_weighting,
    worst_movies,
)
from reelkin.operators.matrix import RatingMatrix, training_ratings
from reelkin.operators.partitioning import prepare_for_skew_join
from reelkin.operators.prediction import fit_knn_weights, predict
from reelkin.operators.presets import PRESETS, NeighborRule
from reelkin.operators.recommendation import (
    LIKED_FROM,
    compute_ranking_metrics,
    recommend,
)
from reelkin.operators.similarity import to_directed_weights, user_similarities
from reelkin.operators.uncertainty import bootstrap_rmse_gains
from reelkin.operators.validation import backtest, cross_validate, sampled_error
from reelkin.plans.common import (
    load_holdout_matrix,
    load_holdout_model,
    table_paths,
    table,
)
from reelkin.sources.workspace import materialize, new_output_path

FLOOR_PCTS = range(0, 100, 10)
MIN_SHARED_CHOICES = (3, 4, 5, 8, 12, 20)
NEIGHBOR_COUNTS = (5, 10, 20, 50, 100)
SHRINKAGES = (0, 2, 5, 10, 25, 100)


def preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error and coverage across the three presets and the user-mean baseline."""
    matrix = load_holdout_matrix(spark, data_dir)
    weights, rules = _preset_rules(matrix)
    return compare_rules(matrix, weights, "method", rules | {"user_mean": lit(False)})


def weight_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error and coverage across ten minimum thresholds on the stored weights."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.SIGNED)
    rules = {pct: col("weight") >= pct / 100 for pct in FLOOR_PCTS}
    return compare_rules(matrix, weights.filter("weight > 0"), "floor_pct", rules)


def min_overlap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error and coverage across six minimum counts of co-rated movies."""
    matrix = load_holdout_matrix(spark, data_dir)
    similarities = user_similarities(matrix, min(MIN_SHARED_CHOICES), placed=True)
    weights = to_directed_weights(
        materialize(similarities.filter(NeighborRule.POSITIVE.accepts("similarity")))
    )
    rules = {
        min_shared: col("n_shared") >= min_shared for min_shared in MIN_SHARED_CHOICES
    }
    return compare_rules(matrix, weights, "min_shared", rules)


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error and coverage of user-based k-NN across five values of k."""
    matrix = load_holdout_matrix(spark, data_dir)
    weights = fit_knn_weights(matrix, max(NEIGHBOR_COUNTS))
    rules = {k: col("rank") <= k for k in NEIGHBOR_COUNTS}
    return compare_rules(matrix, weights, "k", rules)


def shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error across shrinkage values that down-weight low-overlap similarities.

    Each similarity of at least 0.1 is multiplied by n_shared / (n_shared + shrinkage).
    """
    matrix = load_holdout_matrix(spark, data_dir)
    similarities = user_similarities(matrix, placed=True).filter(
        NeighborRule.POSITIVE.accepts("similarity")
    )
    weightings = {s: expr(f"weight * n_shared / (n_shared + {s})") for s in SHRINKAGES}
    return compare_weightings(
        matrix, to_directed_weights(materialize(similarities)), "shrinkage", weightings
    )


def user_cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation errors, refitting means and similarities per fold."""
    return cross_validate(table(spark, data_dir, "ratings"))


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before 2023 and report monthly error on later ratings to measure drift."""
    return backtest(table(spark, data_dir, "ratings"))


def sampled_rmse_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate holdout error from a 10% random sample of the scorable pairs."""
    return sampled_error(load_holdout_matrix(spark, data_dir), fraction=0.1)


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout pairs with a neighbour-based prediction, a mean fallback or no prediction."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.POSITIVE)
    return measure_coverage(matrix, weights, table(spark, data_dir, "holdout_pairs"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 10 against each user's relevant holdout movies."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.POSITIVE)
    relevant_ratings = matrix.scorable.filter(col("rating") >= LIKED_FROM)
    eval_user_weights = weights.join(
        prepare_for_skew_join(distinct_users(relevant_ratings)), "user_id", "left_semi"
    )
    return compute_ranking_metrics(
        recommend(matrix, materialize(eval_user_weights)), relevant_ratings
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error grouped by the number of neighbours used in each prediction."""
    return error_per_support(_scored(spark, data_dir))


def absolute_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-bucket histogram of absolute error for the holdout predictions."""
    return error_histogram(_scored(spark, data_dir))


def rating_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate actual and predicted rating buckets to show over- and underprediction."""
    return confusion_matrix(_scored(spark, data_dir))


def worst_predicted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 movies with the highest total squared error on the holdout set."""
    return worst_movies(_scored(spark, data_dir), 100)


def bias_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings with a baseline model that uses only user and movie biases."""
    pairs = table(spark, data_dir, "holdout_pairs")
    train = materialize(training_ratings(table(spark, data_dir, "ratings"), pairs))
    return fit_biases(train).predict(distinct_pairs(pairs))


def neighbor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leaving out each neighbour would increase or decrease holdout error."""
    input_paths = table_paths(data_dir, "ratings", "holdout_pairs", "neighbor_weights")
    return diagnostics.measure_influence(
        spark, *input_paths, new_output_path(spark, "neighbor_influence")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE of user-based, item-based, bias and latent factor models on the same pairs."""
    input_paths = table_paths(data_dir, "ratings", "holdout_pairs")
    return diagnostics.compare_models(
        spark, *input_paths, new_output_path(spark, "model_comparison")
    )


def rmse_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the positive preset's RMSE differs significantly from each alternative's."""
    matrix = load_holdout_matrix(spark, data_dir)
    weights, rules = _preset_rules(matrix)
    weightings = [when(rule, col("weight")) for rule in rules.values()]
    column_renames = {f"prediction_{index}": name for index, name in enumerate(rules)}
    predictions = predict_per_weighting(matrix, weights, weightings).withColumnsRenamed(
        column_renames
    )
    return bootstrap_rmse_gains(
        predictions, "positive", ["signed", "strong", "user_mean"]
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the probe pairs with nominal 90% prediction intervals."""
    input_paths = table_paths(
        data_dir, "ratings", "holdout_pairs", "probe_pairs", "neighbor_weights"
    )
    return diagnostics.predict_intervals(
        spark, *input_paths, new_output_path(spark, "prediction_intervals")
    )


def history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's first rating of each movie from the point-in-time rating history."""
    input_paths = table_paths(data_dir, "ratings", "neighbor_weights")
    return diagnostics.replay_ratings(
        spark, *input_paths, new_output_path(spark, "history_replay_job")
    )


def _preset_rules(matrix: RatingMatrix) -> tuple[DataFrame, dict[str, Column]]:
    """Return the weights shared by all presets and a filter condition for each preset."""
    min_shared = min(preset.min_shared for preset in PRESETS.values())
    rules = {
        name: preset.rule.accepts() & (col("n_shared") >= preset.min_shared)
        for name, preset in PRESETS.items()
    }
    return (
        to_directed_weights(
            materialize(user_similarities(matrix, min_shared, placed=True))
        ),
        rules,
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.POSITIVE)
    return predict(matrix, weights, matrix.scorable)
