"""Pre-partitioned, cached ratings for iterative joins with per-user or per-movie values."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from reelkin.columns import OTHER_KEY, RATING_KEY
from reelkin.functions.salting import salt_bucket_count, assign_salt, explode_salts
from reelkin.operators.grouping import HOT_GROUP_SIZE
from reelkin.sources.workspace import materialize


@contextmanager
def laid_out(
    ratings: DataFrame, key: str, lane_size: int = HOT_GROUP_SIZE
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized ratings to a table with one row per ``key``.

    The ratings are partitioned and sorted once, with hot keys salted across several buckets, so
    each join shuffles only the small table. The cache retains its lineage, so lost partitions can
    be recomputed.
    """
    n_partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = ratings.groupBy(key).agg(
        salt_bucket_count(count("*"), lane_size).alias("n_lanes")
    )
    hot_keys = materialize(bucket_counts.filter("n_lanes > 1"))
    n_buckets = coalesce("n_lanes", lit(1))
    salted_ratings = (
        ratings.join(hot_keys, key, "left")
        .select(
            *RATING_KEY, "rating", assign_salt(OTHER_KEY[key], n_buckets).alias("lane")
        )
        .repartition(n_partitions, key, "lane")
        .sortWithinPartitions(key, "lane")
        .persist()
    )

    def join_ratings(values: DataFrame) -> DataFrame:
        replicated = values.join(hot_keys, key, "left").withColumn(
            "lane", explode_salts(n_buckets)
        )
        return salted_ratings.join(replicated, [key, "lane"]).drop("lane", "n_lanes")

    try:
        # Populate the cache first; the planner ignores its partitioning until then.
        salted_ratings.count()
        yield join_ratings
    finally:
        salted_ratings.unpersist()
