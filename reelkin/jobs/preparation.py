"""Jobs that clean, split and export the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelkin.columns import RATING_KEY
from reelkin.operators.cleaning import (
    CLEANING_OUTCOMES,
    KEPT,
    RATING_COLUMNS,
    classify_raw_ratings,
    distinct_users,
    clean_weights,
)
from reelkin.operators.matrix import split_ratings, training_ratings, user_means
from reelkin.operators.presets import NeighborRule
from reelkin.operators.tallies import count_outcomes
from reelkin.session import run_concurrently
from reelkin.sources.exports import USER_MEAN_TEXT, WEIGHT_TEXT, export_text
from reelkin.sources.tables import read_pairs, read_ratings, read_weights, write_table
from reelkin.sources.workspace import materialize, scoped


@scoped
def clean_ratings(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Deduplicate to one complete rating per user and movie, and record every dropped row.

    Writes the ``ratings`` table, the dropped rows with their outcome and duplicate count to
    ``quarantine``, and the row and user counts per outcome to ``report``, which is returned.
    """
    outcomes = materialize(classify_raw_ratings(read_ratings(spark, ratings_path)))
    is_kept = col("outcome") == KEPT
    outcome_counts = count_outcomes(outcomes, CLEANING_OUTCOMES, "n_rows")
    report, *_ = run_concurrently(
        spark,
        lambda: write_table(outcome_counts, f"{output_path}/report"),
        lambda: outcomes.filter(is_kept)
        .select(RATING_COLUMNS)
        .write.parquet(f"{output_path}/ratings"),
        lambda: outcomes.filter(~is_kept).write.parquet(f"{output_path}/quarantine"),
    )
    return report


def split_holdout(
    spark: SparkSession, ratings_path: str, holdout_path: str, output_path: str
) -> DataFrame:
    """Split the latest ratings into training and validation sets using a list of held-out pairs.

    Writes the ``split=train`` and ``split=validation`` partitions in a single pass.
    """
    flagged = split_ratings(
        read_ratings(spark, ratings_path), read_pairs(spark, holdout_path)
    )
    split_label = when(col("held_out"), "validation").otherwise("train")
    output_df = flagged.select(*RATING_KEY, "rating", split_label.alias("split"))
    output_df.write.partitionBy("split").parquet(output_path)
    return spark.read.schema(output_df.schema).parquet(output_path)


def export_user_means(
    spark: SparkSession, ratings_path: str, holdout_path: str, output_path: str
) -> DataFrame:
    """Export each user's mean training rating, including ratings without a timestamp.

    Writes the ``means`` table, and ``(user,mean)`` lines sorted by user to ``means_text``.
    """
    ratings = read_ratings(spark, ratings_path)
    train = training_ratings(
        ratings, read_pairs(spark, holdout_path), keep_undated=True
    )
    means = write_table(user_means(train), f"{output_path}/means")
    export_text(means, USER_MEAN_TEXT, f"{output_path}/means_text")
    return means


@scoped
def export_probe_neighbors(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    probe_path: str,
    weights_path: str,
    output_path: str,
    rule: NeighborRule = NeighborRule.STRONG,
) -> DataFrame:
    """Export the neighbors of the probe users who have training ratings.

    Writes the ``neighbors`` table, and sorted ``((user,neighbor),weight)`` lines to
    ``neighbors_text``. Ratings without a timestamp are included, and neighbors are not required to
    have any ratings.
    """
    ratings = read_ratings(spark, ratings_path)
    holdout = read_pairs(spark, holdout_path)
    probe_users = materialize(distinct_users(read_pairs(spark, probe_path)))
    train = training_ratings(ratings, holdout, keep_undated=True)
    target_users = materialize(
        distinct_users(train).join(probe_users, "user_id", "left_semi")
    )
    weights = rule.neighbors(clean_weights(read_weights(spark, weights_path)))
    target_weights = weights.join(target_users, "user_id", "left_semi")
    neighbors = write_table(target_weights, f"{output_path}/neighbors")
    export_text(neighbors, WEIGHT_TEXT, f"{output_path}/neighbors_text")
    return neighbors
