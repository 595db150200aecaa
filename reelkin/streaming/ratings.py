"""Streaming jobs that incrementally update the current ratings and per-user means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from reelkin.jobs.rating_store import RatingStore
from reelkin.operators.cleaning import RATING_COLUMNS
from reelkin.session import run_concurrently
from reelkin.sources.formats import parse_rating_csv
from reelkin.sources.lines import is_line_table, add_line_numbers, with_file_position
from reelkin.sources.loaders import QUARANTINE_SCHEMA, split_accepted_rejected
from reelkin.sources.tables import FEED_SCHEMA, LINES_SCHEMA, read_ratings
from reelkin.sources.versions import VersionedTable
from reelkin.sources.workspace import materialize
from reelkin.streaming.runner import Pace, run_batches, stream_table, stream_text
from reelkin.streaming.state import accumulate

_MEANS_SCHEMA = "user_id bigint, n_ratings bigint, rating_sum double, user_mean double, last_rated_at timestamp"


def ingest_rating_files(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert ratings from incoming CSV files into ``store``, the table of current ratings.

    An older rating never overwrites a newer one. Headers and blank lines are skipped, and other
    lines missing any of the four fields are written to ``quarantine``.
    """
    store = RatingStore(spark, f"{output_path}/store")
    quarantine = VersionedTable(spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA)
    is_table_input = is_line_table(input_path)

    def ingest_batch(batch: DataFrame, version: int) -> None:
        ratings, rejected = split_accepted_rejected(
            parse_rating_csv(batch if is_table_input else add_line_numbers(batch))
        )
        run_concurrently(
            spark,
            lambda: store.commit(store.changes(ratings), version),
            lambda: quarantine.commit(rejected, version),
        )

    if is_table_input:
        lines = stream_table(spark, input_path, LINES_SCHEMA, pace)
    else:
        lines = with_file_position(stream_text(spark, input_path, pace))
    run_batches(lines, ingest_batch, output_path, pace)
    return store.table.read().select(RATING_COLUMNS)


def track_user_means(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    output_path: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Bootstrap the ``means`` table from stored ratings and update it as ratings arrive or change.

    Each batch incrementally updates per-user counts and sums from its changes to ``store``, so a
    user's history is never re-aggregated.
    """
    store = RatingStore(spark, f"{output_path}/store")
    means = VersionedTable(spark, f"{output_path}/means", _MEANS_SCHEMA, ["user_id"])

    def update_means(changes: DataFrame, version: int) -> None:
        increments = changes.groupBy("user_id").agg(
            count_if(col("replaced_rating").isNull()).alias("n_ratings"),
            F.sum(col("rating") - zeroifnull("replaced_rating")).alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
        )
        totals = accumulate(means, increments, maxima=["last_rated_at"])
        means.commit(
            totals.withColumn("user_mean", expr("rating_sum / n_ratings")), version
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        changes = materialize(store.changes(batch))
        update_means(changes, version)
        # Commit the store last so a replayed batch computes the same changes as the prior attempt.
        store.commit(changes, version)

    if not means.has_version():
        store.load_once(read_ratings(spark, ratings_path))
        update_means(
            store.table.read().selectExpr("*", "double(NULL) AS replaced_rating"), 0
        )
    run_batches(
        stream_table(spark, feed_path, FEED_SCHEMA, pace),
        process_batch,
        output_path,
        pace,
    )
    return means.read().drop("rating_sum")
