"""Bootstrap confidence intervals for model comparisons, and conformal prediction intervals."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from reelkin.columns import RATING_KEY
from reelkin.functions.sampling import uniform_hash
from reelkin.functions.stars import MAX_STARS, MIN_STARS, clamp_rating, squared_error
from reelkin.operators.evaluation import support_band
from reelkin.operators.grouping import GroupingSpec
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.operators.tallies import aggregate_per_label
from reelkin.sources.workspace import materialize

N_RESAMPLES = 1_000
COVERAGE_PCT = 90

_OBSERVED_SAMPLE_ID = 0
_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(12)))


def bootstrap_rmse_gains(
    scored: DataFrame,
    model_col: str,
    baseline_cols: Sequence[str],
    n_resamples: int = N_RESAMPLES,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each baseline prediction column's RMSE minus the model's, with a confidence interval.

    The interval (``low`` to ``high``) resamples whole users, since a user's errors are correlated.
    A hash-based Poisson bootstrap (Chamandy et al., 2012) computes all resamples as weighted sums
    in a single pass, independent of row order.
    """
    prediction_cols = [model_col, *baseline_cols]
    error_sums = (F.sum(squared_error(name)).alias(name) for name in prediction_cols)
    user_errors = materialize(
        scored.groupBy("user_id").agg(count("*").alias("n_scored"), *error_sums)
    )
    is_observed = col("resample") == _OBSERVED_SAMPLE_ID
    poisson_weight = sum(
        (col("luck") > threshold).cast("int") for threshold in _POISSON_CDF
    )
    weighted_sums = (
        F.sum(col("draws") * col(name)).alias(name)
        for name in ["n_scored", *prediction_cols]
    )
    resamples = (
        user_errors.repartition(fan_out_partitions(user_errors), "user_id")
        .withColumn(
            "resample", explode(sequence(lit(_OBSERVED_SAMPLE_ID), lit(n_resamples)))
        )
        .withColumn("luck", uniform_hash("user_id", "resample", seed=seed))
        .withColumn("draws", when(is_observed, 1).otherwise(poisson_weight))
        .groupBy("resample")
        .agg(F.sum("draws").alias("n_users"), *weighted_sums)
        .filter("n_users > 0")
    )

    def build_aggs(baseline_col: str) -> list[Column]:
        model_rmse, baseline_rmse = (
            sqrt(col(name) / col("n_scored")) for name in (model_col, baseline_col)
        )
        counts = (
            F.max(when(is_observed, col(name))) for name in ("n_scored", "n_users")
        )
        return [
            *(
                zeroifnull(n).alias(name)
                for n, name in zip(counts, ("n_scored", "n_users"))
            ),
            F.max(when(is_observed, baseline_rmse - model_rmse)).alias("gain"),
            percentile(
                when(~is_observed, baseline_rmse - model_rmse), (1 - confidence) / 2
            ).alias("low"),
            percentile(
                when(~is_observed, baseline_rmse - model_rmse), (1 + confidence) / 2
            ).alias("high"),
        ]

    return aggregate_per_label(resamples, "rival", baseline_cols, build_aggs)


def conformal_margins(scored: DataFrame, coverage_pct: int = COVERAGE_PCT) -> DataFrame:
    """Compute n_calibration and ``margin`` per ``support_from`` from materialized, scored rows.

    Uses split conformal prediction (Vovk et al., 2005): the margin covers new errors in its band
    at least ``coverage_pct`` percent of the time. It is null for bands too small to guarantee this.
    """
    errors = scored.select(
        *RATING_KEY, support_band(), expr("abs(rating - prediction) AS error")
    )
    band_counts = materialize(
        errors.groupBy("support_from").agg(count("*").alias("n_calibration"))
    )
    is_quantile_row = (
        f"position + 1 = ({coverage_pct} * (n_calibration + 1) + 99) DIV 100"
    )
    return (
        GroupingSpec.of(errors, "support_from")
        .with_position(errors, "error", *RATING_KEY)
        .join(band_counts, "support_from")
        .groupBy(band_counts.columns)
        .agg(expr(f"max(if({is_quantile_row}, error, NULL)) AS margin"))
    )


def with_intervals(predictions: DataFrame, margins: DataFrame) -> DataFrame:
    """Add each prediction's band margin and interval, defaulting to the full rating scale."""
    low, high = (clamp_rating(expr(f"prediction {sign} margin")) for sign in "-+")
    return (
        predictions.select(*RATING_KEY, "prediction", support_band())
        .join(margins, "support_from", "left")
        .select(
            *RATING_KEY,
            "prediction",
            *margins.columns,
            low.alias("low"),
            high.alias("high"),
        )
        .fillna({"n_calibration": 0, "low": MIN_STARS, "high": MAX_STARS})
    )
