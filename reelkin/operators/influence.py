"""Leave-one-out analysis of each neighbour's influence on other users' predictions.

Predictions are not recomputed from scratch. Each term is subtracted from its pair's numerator and
weight sum, so the cost is linear in the number of terms regardless of neighbours per pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from reelkin.columns import RATING_KEY
from reelkin.functions.stars import squared_error, weighted_estimate
from reelkin.operators.grouping import GroupingSpec
from reelkin.operators.joins import join_on_shared_values
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.prediction import raters, weighted_sums
from reelkin.sources.workspace import materialize


def leave_one_out(
    matrix: RatingMatrix, weights: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``prediction`` and ``prediction_without`` for each target and excluded neighbor_id.

    Takes the same arguments as ``predict``. Means and the remaining weights are held fixed. A
    target whose only neighbour is excluded falls back to the user's mean.
    """
    terms = materialize(
        join_on_shared_values(targets, weights, raters(matrix), "neighbor_id")
    )
    pair_grouping = GroupingSpec.of(terms, *RATING_KEY)
    with_max = pair_grouping.with_totals(
        terms, heaviest=F.max(struct(F.abs("weight"), "neighbor_id"))
    )
    is_not_max = col("neighbor_id") != col("heaviest.neighbor_id")
    sum_names = ("numerator", "weight_sum", "lighter_numerator", "lighter_weight_sum")
    sum_exprs = (*weighted_sums(), *weighted_sums(when(is_not_max, col("weight"))))
    with_sums = pair_grouping.with_totals(with_max, **dict(zip(sum_names, sum_exprs)))

    # Subtracting a dominant term risks catastrophic cancellation, so sum the other terms directly.
    contributions = {
        "numerator": expr("weight * deviation"),
        "weight_sum": F.abs("weight"),
    }
    remaining_sums = {
        f"rest_{name}": when(is_not_max, col(name) - term).otherwise(
            col(f"lighter_{name}")
        )
        for name, term in contributions.items()
    }
    return with_sums.withColumns(remaining_sums).select(
        *targets.columns,
        "neighbor_id",
        weighted_estimate().alias("prediction"),
        weighted_estimate(*remaining_sums).alias("prediction_without"),
    )


def influence_per_neighbor(leave_one_out_df: DataFrame) -> DataFrame:
    """Aggregate ``leave_one_out`` results by neighbour, for targets with a true rating.

    Each neighbour contributes to ``n_pairs`` predictions for ``n_users`` users. ``mean_shift`` is
    the mean absolute change in those predictions. ``error_saved`` is the total reduction in squared
    error, and is negative if the neighbour makes predictions worse.
    """
    error_reduction = squared_error("prediction_without") - squared_error()
    return leave_one_out_df.groupBy("neighbor_id").agg(
        count("*").alias("n_pairs"),
        count_distinct("user_id").alias("n_users"),
        expr("avg(abs(prediction - prediction_without)) AS mean_shift"),
        F.sum(error_reduction).alias("error_saved"),
    )
