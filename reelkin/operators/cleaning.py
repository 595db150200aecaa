"""Validation and deduplication of raw ratings, pairs and weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.operators.grouping import GroupingSpec

RATING_COLUMNS = [*RATING_KEY, "rating", "rated_at"]

KEPT = "kept"
CLEANING_OUTCOMES = (
    "null_id",
    "null_rating",
    "null_time",
    "repeat",
    "superseded",
    KEPT,
)


def is_complete(columns: list[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that have a null in any column."""
    return df.filter(is_complete(df.columns))


def recency_key(rated_at: str = "rated_at", rating: str = "rating") -> Column:
    """Return the sort key for deduplicating ratings: latest timestamp, then highest rating.

    A null timestamp sorts before all others.
    """
    return struct(col(rated_at).alias("rated_at"), col(rating).alias("rating"))


def filter_valid_ratings(ratings: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Keep rows that have both ids, a rating and, unless ``keep_undated`` is set, a timestamp."""
    required = [*RATING_KEY, "rating"] if keep_undated else RATING_COLUMNS
    return ratings.select(RATING_COLUMNS).filter(is_complete(required))


def get_latest_ratings(ratings: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Return the latest valid rating per user and movie: user_id, movie_id, rating, rated_at."""
    return (
        filter_valid_ratings(ratings, keep_undated)
        .groupBy(RATING_KEY)
        .agg(F.max(recency_key()).alias("latest"))
        .select(*RATING_KEY, "latest.rating", "latest.rated_at")
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate user-movie pairs, dropping those with a null id."""
    return drop_null_rows(pairs.select(RATING_KEY)).distinct()


def distinct_users(pairs: DataFrame) -> DataFrame:
    """Return the distinct users, ignoring pairs with a null id."""
    return drop_null_rows(pairs.select(RATING_KEY)).select("user_id").distinct()


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def is_valid_weight() -> Column:
    """Check that a stored weight is finite and its two ids are non-null and different."""
    return is_finite(col("weight")) & (col("user_id") != col("neighbor_id"))


def clean_weights(weights: DataFrame) -> DataFrame:
    """Return the maximum valid weight for each directed pair of users."""
    valid_weights = weights.filter(is_valid_weight())
    return valid_weights.groupBy(WEIGHT_KEY).agg(F.max("weight").alias("weight"))


def classify_raw_ratings(ratings: DataFrame) -> DataFrame:
    """Classify raw rows by how ``get_latest_ratings`` treats them, adding ``outcome`` and ``n_rows``.

    Identical rows with the same outcome are collapsed into one row and counted in ``n_rows``, so
    heavily duplicated input is aggregated before the shuffle.
    """
    rejection_reason = (
        when(~is_complete(RATING_KEY), "null_id")
        .when(col("rating").isNull(), "null_rating")
        .otherwise("null_time")
    )
    invalid_ratings = (
        ratings.filter(~is_complete(RATING_COLUMNS))
        .groupBy(*RATING_COLUMNS, rejection_reason.alias("outcome"))
        .agg(count("*").alias("n_rows"))
    )

    valid_ratings = filter_valid_ratings(ratings)
    by_pair = GroupingSpec.of(valid_ratings, *RATING_KEY)
    versions = by_pair.colocate(valid_ratings).groupBy(RATING_COLUMNS).count()
    first_occurrence = struct(
        when(recency_key() == col("winner"), KEPT)
        .otherwise("superseded")
        .alias("outcome"),
        lit(1).cast("bigint").alias("n_rows"),
    )
    duplicates = struct(
        lit("repeat").alias("outcome"), (col("count") - 1).alias("n_rows")
    )
    return (
        by_pair.with_totals(versions, winner=F.max(recency_key()))
        .select(*RATING_COLUMNS, inline(array(first_occurrence, duplicates)))
        .filter(col("n_rows") > 0)
        .unionByName(invalid_ratings)
    )
