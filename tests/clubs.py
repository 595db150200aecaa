"""Synthetic cohorts whose users rate the same movies identically, making them all neighbours."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

N_COHORTS = 2
COHORT_SIZE = 120
N_TRAINING_ONLY = 10
N_HALF_HELD_OUT = 16
N_HELD_OUT = N_COHORTS * COHORT_SIZE * N_HALF_HELD_OUT // 2
N_TERMS = N_HELD_OUT * COHORT_SIZE // 2


def make_cohort_ratings(spark: SparkSession) -> DataFrame:
    """Generate a rating for every (user, movie) pair within each cohort."""
    slot_expr = f"explode(sequence(1, {N_TRAINING_ONLY + N_HALF_HELD_OUT})) AS slot"
    user_slots = spark.range(N_COHORTS * COHORT_SIZE).selectExpr(
        "id AS user_id", slot_expr
    )
    return user_slots.selectExpr(
        "user_id",
        f"(user_id DIV {COHORT_SIZE}) * 100 + slot AS movie_id",
        "double(slot % 5 + 1) AS rating",
        "timestamp_seconds(0) AS rated_at",
    )


def make_cohort_holdout(ratings: DataFrame) -> DataFrame:
    """Return holdout pairs for every other rating, excluding the training-only movies."""
    holdout = ratings.filter(
        f"movie_id % 100 > {N_TRAINING_ONLY} AND user_id % 2 = movie_id % 2"
    )
    return holdout.select("user_id", "movie_id")


def write_cohort_tables(spark: SparkSession, data_dir: Path) -> str:
    """Write the ratings and holdout tables to ``data_dir`` and return its path."""
    ratings = make_cohort_ratings(spark)
    ratings.write.parquet(f"{data_dir}/ratings.parquet")
    make_cohort_holdout(ratings).write.parquet(f"{data_dir}/holdout_pairs.parquet")
    return str(data_dir)
