"""Evaluation of predictions against true ratings. Scored rows have a rating and a prediction."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from reelkin.columns import RATING_KEY
from reelkin.functions.sampling import uniform_hash
from reelkin.functions.stars import (
    BUCKET_LABELS,
    TOP_BUCKET,
    round_to_nine_decimals,
    rmse,
    squared_error,
    star_bucket,
    weighted_estimate,
)
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.prediction import (
    neighbor_terms,
    aggregate_per_target,
    weighted_sums,
)
from reelkin.operators.tallies import aggregate_per_label, total

SUPPORT_THRESHOLDS = (0, 1, 2, 3, 5, 10, 20)

# With more weightings than this, a pair's partial aggregates take more space than its raw terms.
_SMALL_WEIGHTING_COUNT = 3


def accuracy_aggregates(condition: Column | None = None) -> list[Column]:
    """Return the n_scored, n_supported and rmse aggregates for neighbour-based predictions."""
    error = squared_error() if condition is None else when(condition, squared_error())
    return [
        count(error).alias("n_scored"),
        count_if(error.isNotNull() & (col("n_neighbors") > 0)).alias("n_supported"),
        sqrt(avg(error)).alias("rmse"),
    ]


def prediction_report(
    predictions: DataFrame,
    ground_truth: DataFrame | None = None,
    overflow_bucket: int = 0,
    rounded: bool = True,
) -> DataFrame:
    """Return a five-row histogram of predictions, with the overall error repeated on each row.

    Columns: bucket, label, n, n_predictions, n_scored, mse, rmse. Errors are computed against every
    ``ground_truth`` row that has a prediction or, if omitted, the ratings in ``predictions``.
    """
    bucket = star_bucket(col("prediction"), overflow_bucket, rounded).alias("bucket")
    error = squared_error().alias("error")
    if ground_truth is None:
        metric_inputs = predictions.select(bucket, error)
    else:
        errors = ground_truth.join(predictions, RATING_KEY).select(error)
        metric_inputs = predictions.select(bucket).unionByName(
            errors, allowMissingColumns=True
        )

    def build_metrics(bucket_index: int) -> list[Column]:
        return [
            lit(BUCKET_LABELS[bucket_index]).alias("label"),
            count_if(col("bucket") == bucket_index).alias("n"),
            count("bucket").alias("n_predictions"),
            count("error").alias("n_scored"),
            avg("error").alias("mse"),
            sqrt(avg("error")).alias("rmse"),
        ]

    return aggregate_per_label(
        metric_inputs, "bucket", range(len(BUCKET_LABELS)), build_metrics
    )


def compare_rules(
    matrix: RatingMatrix,
    weights: DataFrame,
    label_column: str,
    rules: Mapping[Any, Column],
) -> DataFrame:
    """Evaluate each neighbour rule on the holdout set: ``label_column``, n_scored, n_supported, rmse.

    A rule is a condition on the columns of ``weights``.
    """
    weightings = {label: when(rule, col("weight")) for label, rule in rules.items()}
    return compare_weightings(matrix, weights, label_column, weightings)


def compare_weightings(
    matrix: RatingMatrix,
    weights: DataFrame,
    label_column: str,
    weightings: Mapping[Any, Column],
) -> DataFrame:
    """Like ``compare_rules``, but for weight expressions, where null excludes the neighbour."""
    index_by_label = {label: index for index, label in enumerate(weightings)}

    def build_metrics(label: Any) -> list[Column]:
        return [
            count("*").alias("n_scored"),
            count(f"weight_sum_{index_by_label[label]}").alias("n_supported"),
            rmse(f"prediction_{index_by_label[label]}").alias("rmse"),
        ]

    scored = predict_per_weighting(matrix, weights, list(weightings.values()))
    return aggregate_per_label(scored, label_column, weightings, build_metrics)


def predict_per_weighting(
    matrix: RatingMatrix, weights: DataFrame, weightings: Sequence[Column]
) -> DataFrame:
    """Predict the scorable pairs per weighting, adding ``prediction_0``, ``weight_sum_0`` and so on.

    All weightings share one join, so evaluating ten costs little more than evaluating one.
    """
    aggregates = []
    for index, weight in enumerate(weightings):
        numerator, weight_sum = weighted_sums(weight)
        aggregates.append(numerator.alias(f"numerator_{index}"))
        aggregates.append(weight_sum.alias(f"weight_sum_{index}"))
    has_many_weightings = len(weightings) > _SMALL_WEIGHTING_COUNT
    terms = neighbor_terms(
        matrix, weights, matrix.scorable, sift=True, gather=has_many_weightings
    )
    return aggregate_per_target(matrix.scorable, terms, *aggregates).withColumns(
        {
            f"prediction_{index}": weighted_estimate(
                f"numerator_{index}", f"weight_sum_{index}"
            )
            for index in range(len(weightings))
        }
    )


def support_band(thresholds: Sequence[int] = SUPPORT_THRESHOLDS) -> Column:
    """Return ``support_from``, the largest threshold that does not exceed ``n_neighbors``."""
    cases = [
        when(col("n_neighbors") >= bound, bound)
        for bound in sorted(thresholds, reverse=True)
    ]
    return coalesce(*cases).alias("support_from")


def error_per_support(
    scored: DataFrame, thresholds: Sequence[int] = SUPPORT_THRESHOLDS
) -> DataFrame:
    """Compute the RMSE per neighbour-count band, alongside that of the user-mean baseline."""
    return scored.groupBy(support_band(thresholds)).agg(
        count("*").alias("n_scored"),
        rmse().alias("rmse"),
        rmse("user_mean").alias("mean_only_rmse"),
    )


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return the count and share of predictions in each one-star bucket of absolute error."""
    error_bucket = star_bucket(
        expr("abs(rating - prediction)"), overflow_bucket=TOP_BUCKET
    )
    buckets = scored.select(error_bucket.alias("miss"))

    def build_metrics(bucket_index: int) -> list[Column]:
        n = count_if(col("miss") == bucket_index)
        label = lit(BUCKET_LABELS[bucket_index]).alias("label")
        return [label, n.alias("n"), try_divide(n, count("*")).alias("share")]

    return aggregate_per_label(
        buckets, "bucket", range(len(BUCKET_LABELS)), build_metrics
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the scored rows in each of the 25 combinations of rating and prediction bucket."""
    n_buckets = len(BUCKET_LABELS)
    cell = star_bucket(col("rating")) * n_buckets + star_bucket(col("prediction"))
    counts = scored.groupBy(cell.alias("cell")).count()

    def build_metrics(cell_index: int) -> list[Column]:
        return [
            lit(cell_index // n_buckets).alias("rating_bucket"),
            lit(cell_index % n_buckets).alias("prediction_bucket"),
            total("count", col("cell") == cell_index).alias("n"),
        ]

    return aggregate_per_label(
        counts, "cell", range(n_buckets * n_buckets), build_metrics
    ).drop("cell")


def worst_movies(scored: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` movies with the highest total squared error, ranked."""
    sort_keys = [round_to_nine_decimals(col("squared_error")).desc(), col("movie_id")]
    return (
        scored.groupBy("movie_id")
        .agg(
            count("*").alias("n_scored"), F.sum(squared_error()).alias("squared_error")
        )
        .orderBy(sort_keys)
        .limit(n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("rank"),
            "movie_id",
            "n_scored",
            "squared_error",
            sqrt(col("squared_error") / col("n_scored")).alias("rmse"),
        )
    )


def in_sample(fraction: float, seed: int = 0) -> Column:
    """Return a hash-based sampling condition. Unlike ``sample``, it is independent of partitioning."""
    return uniform_hash(*RATING_KEY, seed=seed) < fraction
