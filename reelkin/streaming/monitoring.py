"""Streaming daily metrics for the rating feed. Each event is counted exactly once, however late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide, unix_micros

from reelkin.columns import RATING_KEY
from reelkin.functions.dates import utc_day
from reelkin.functions.stars import squared_error
from reelkin.operators.cleaning import distinct_pairs
from reelkin.operators.presets import NeighborRule
from reelkin.sources.tables import FEED_SCHEMA
from reelkin.sources.versions import VersionedTable
from reelkin.sources.workspace import materialize, scoped
from reelkin.streaming.frozen import FrozenModel
from reelkin.streaming.runner import Pace, run_batches, stream_table
from reelkin.streaming.state import accumulate, once_per_event

_ERRORS_SCHEMA = (
    "day date, n_events bigint, n_scored bigint, squared_error double, rmse double"
)
_ACTIVITY_SCHEMA = (
    "movie_id bigint, day date, n_events bigint, "
    "rating_sum double, mean_rating double, n_late bigint"
)


@scoped
def track_daily_error(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    feed_path: str,
    output_path: str,
    rule: NeighborRule = NeighborRule.POSITIVE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming ratings against a frozen neighbour model and track the daily RMSE.

    The ``daily_error`` table has one row per UTC arrival date.
    """
    model = FrozenModel(spark, ratings_path, weights_path, rule)
    daily_error = VersionedTable(
        spark, f"{output_path}/daily_error", _ERRORS_SCHEMA, ["day"]
    )

    def score_batch(events: DataFrame, version: int) -> None:
        predictions = model.predict(materialize(distinct_pairs(events)))
        increments = (
            events.join(predictions, RATING_KEY, "left")
            .groupBy(utc_day("received_at").alias("day"))
            .agg(
                count("*").alias("n_events"),
                count("prediction").alias("n_scored"),
                F.sum(squared_error()).alias("squared_error"),
            )
        )
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        daily_error.commit(
            accumulate(daily_error, increments).withColumn("rmse", rmse), version
        )

    feed = stream_table(spark, feed_path, FEED_SCHEMA, pace)
    run_batches(
        feed, once_per_event(spark, output_path, score_batch), output_path, pace
    )
    return daily_error.read().drop("squared_error")


def track_movie_activity(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    late_after_seconds: int = 3_600,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the rating count, mean rating and late event count per movie and day.

    The ``activity`` table groups events by the UTC date of their event time, ``rated_at``.
    """
    keys = ["day", "movie_id"]
    activity = VersionedTable(spark, f"{output_path}/activity", _ACTIVITY_SCHEMA, keys)
    delay_micros = unix_micros("received_at") - unix_micros("rated_at")

    def aggregate_batch(events: DataFrame, version: int) -> None:
        increments = events.groupBy("movie_id", utc_day("rated_at").alias("day")).agg(
            count("*").alias("n_events"),
            F.sum("rating").alias("rating_sum"),
            count_if(delay_micros > late_after_seconds * 1_000_000).alias("n_late"),
        )
        mean = col("rating_sum") / col("n_events")
        activity.commit(
            accumulate(activity, increments).withColumn("mean_rating", mean), version
        )

    feed = stream_table(spark, feed_path, FEED_SCHEMA, pace)
    run_batches(
        feed, once_per_event(spark, output_path, aggregate_batch), output_path, pace
    )
    return activity.read().drop("rating_sum")
