"""A persisted user similarity table, updated incrementally as new ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelkin.columns import WEIGHT_KEY
from reelkin.functions.bitmaps import bloom_prefilter
from reelkin.jobs.rating_store import RatingStore
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.similarity import (
    MIN_SHARED,
    pairs_involving,
    user_communities,
    user_similarities,
)
from reelkin.session import run_concurrently
from reelkin.sources.tables import read_feed, read_ratings, write_table
from reelkin.sources.versions import DELETED, VersionedTable, new_version
from reelkin.sources.workspace import materialize, scoped

CHANGE_TOLERANCE = 1e-9


def get_similarity_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the similarity table, which stores each pair once with user_id < neighbor_id."""
    schema = "user_id bigint, neighbor_id bigint, similarity double"
    return VersionedTable(spark, path, schema, WEIGHT_KEY)


def diff_similarities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'insert', 'update' and 'delete' rows that turn ``old`` into ``new``."""
    old_value = col("old_similarity")
    new_value = col("new_similarity")
    change_type = (
        when(old_value.isNull(), "insert")
        .when(new_value.isNull(), "delete")
        .when(F.abs(new_value - old_value) > CHANGE_TOLERANCE, "update")
    )
    return (
        old.withColumnRenamed("similarity", "old_similarity")
        .join(new.withColumnRenamed("similarity", "new_similarity"), WEIGHT_KEY, "full")
        .select(*WEIGHT_KEY, change_type.alias("change"), old_value, new_value)
        .filter(col("change").isNotNull())
    )


def diff_similarities_for_users(
    old: DataFrame, new: DataFrame, users: DataFrame
) -> DataFrame:
    """Diff the full table ``old`` against ``new``, the recomputed pairs of the stored ``users``."""
    diff = diff_similarities(
        bloom_prefilter(old, users, ["user_id"], ["neighbor_id"]), new
    )
    # Bloom filter false positives have no recomputed row and look like deletes, so recheck deletes.
    is_delete = col("change") == "delete"
    return diff.filter(~is_delete).unionByName(
        pairs_involving(diff.filter(is_delete), users)
    )


def apply_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge ``diff_similarities`` rows into the table. Idempotent, as they hold final values."""
    table.commit(
        changes.select(
            *WEIGHT_KEY,
            col("new_similarity").alias("similarity"),
            (col("change") == "delete").alias(DELETED),
        )
    )


@scoped
def refresh_similarities(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    output_path: str,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Ingest a ratings feed, update the similarity table in ``store``, and return its changes.

    The first run bootstraps from the ratings table, and the current ratings are kept in
    ``ratings``. Feeds may overlap and arrive out of order. A similarity depends only on its two
    users' ratings, so only pairs involving a user whose ratings changed are recomputed. These users
    are marked as outdated first and cleared last, so the next run recovers from an interrupted one.
    Each run writes its changes to a new version under ``changes``.
    """
    table = get_similarity_table(spark, f"{output_path}/store")
    ratings = RatingStore(spark, f"{output_path}/ratings")
    outdated = VersionedTable(spark, f"{output_path}/outdated_users", "user_id bigint")

    def bootstrap_table() -> DataFrame | None:
        if table.has_version():
            return None
        matrix = RatingMatrix.of(read_ratings(spark, ratings_path))
        communities = user_communities(matrix, min_shared)
        table.commit(
            user_similarities(matrix, min_shared, communities=communities).drop(
                "n_shared"
            )
        )
        return communities

    def ingest_feed() -> RatingMatrix:
        ratings.load_once(read_ratings(spark, ratings_path))
        updates = materialize(ratings.changes(read_feed(spark, feed_path)))
        changed_users = updates.filter("NOT rating <=> replaced_rating").select(
            "user_id"
        )
        outdated.replace(outdated.read().union(changed_users).distinct())
        previous_ratings = ratings.table.read()
        ratings.commit(updates)
        return RatingMatrix.around(previous_ratings, outdated.read(), revised=updates)

    communities, matrix = run_concurrently(spark, bootstrap_table, ingest_feed)
    users = outdated.read()
    recomputed = user_similarities(
        matrix, min_shared, involving=users, communities=communities
    )
    with new_version(spark, f"{output_path}/changes") as path:
        changes = write_table(
            diff_similarities_for_users(table.read(), recomputed, users), path
        )
    apply_changes(table, changes)
    outdated.replace(outdated.read().limit(0))
    return changes
