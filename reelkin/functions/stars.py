"""Expressions for star ratings: clamping, bucketing and prediction error."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, expr, floor, sqrt, when

MIN_STARS = 0.0
MAX_STARS = 5.0

# Labels of the report's five buckets, in bucket order.
BUCKET_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")
TOP_BUCKET = len(BUCKET_LABELS) - 1


def clamp_rating(stars: Column) -> Column:
    """Clamp a value to the rating scale. Unlike ``least`` and ``greatest``, this keeps nulls."""
    return (
        when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )


def round_to_nine_decimals(value: Column) -> Column:
    """Round to nine decimals so floating-point summation order cannot change a rank or bucket."""
    return floor(value * 1e9 + 0.5) / 1e9


def star_bucket(
    stars: Column, overflow_bucket: int = 0, rounded: bool = True
) -> Column:
    """Return a value's report bucket: its floor, with five stars included in the top bucket.

    Only unclamped predictions can be out of range. Negative values go to bucket 0, and values of
    six or more to ``overflow_bucket``. If ``rounded``, the value is first rounded to nine decimals.
    """
    floored = floor(round_to_nine_decimals(stars) if rounded else stars)
    return (
        when(floored < MIN_STARS, 0)
        .when(floored > MAX_STARS, overflow_bucket)
        .when(floored > TOP_BUCKET, TOP_BUCKET)
        .otherwise(floored)
        .cast("int")
    )


def weighted_estimate(
    numerator: str = "numerator", weight_sum: str = "weight_sum"
) -> Column:
    """Return ``user_mean`` plus the weighted deviation, clamped; ``user_mean`` if no weights."""
    adjusted = clamp_rating(expr(f"user_mean + {numerator} / {weight_sum}"))
    return when(col(weight_sum) > 0, adjusted).otherwise(col("user_mean"))


def squared_error(prediction_col: str = "prediction") -> Column:
    """Return the squared difference between ``rating`` and a prediction column."""
    error = col("rating") - col(prediction_col)
    return error * error


def rmse(prediction_col: str = "prediction", condition: Column | None = None) -> Column:
    """Aggregate the RMSE of rows that have a prediction and match ``condition``; null if none."""
    error = squared_error(prediction_col)
    return sqrt(avg(error if condition is None else when(condition, error)))
