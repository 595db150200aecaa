"""Typed Parquet tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.sources.filesystem import list_input_files, read_parquet_columns
from reelkin.sources.versions import VersionedTable, is_versioned

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"
WEIGHTS_SCHEMA = "user_id bigint, neighbor_id bigint, weight double"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp"
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "holdout_pairs": PAIRS_SCHEMA,
    "probe_pairs": PAIRS_SCHEMA,
    "audit_pairs": PAIRS_SCHEMA,
    "neighbor_weights": WEIGHTS_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "holdout_lines": LINES_SCHEMA,
    "probe_lines": LINES_SCHEMA,
    "similarity_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with a known schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an externally produced table, raising on missing columns instead of returning nulls."""
    df = read_table(spark, path, schema)
    if files := list_input_files(df):
        file_columns = {name.lower() for name in read_parquet_columns(spark, files[0])}
        if missing_columns := [name for name in df.columns if name not in file_columns]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    return df


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw ratings, or the current snapshot of a versioned rating store."""
    if is_versioned(spark, path):
        return VersionedTable(spark, path, RATINGS_SCHEMA, RATING_KEY).read()
    return read_input(spark, path, RATINGS_SCHEMA)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw user-movie pairs."""
    return read_input(spark, path, PAIRS_SCHEMA)


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw user-to-user weights."""
    return read_input(spark, path, WEIGHTS_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw rating events."""
    return read_input(spark, path, FEED_SCHEMA)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
