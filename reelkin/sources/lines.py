"""Read text input as numbered lines: line_id, file_name, line_no, line.

A path ending in ``.parquet`` refers to a line table, which archives text files as one row per line.
Any other path refers to text files (a file, a directory or a glob).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from reelkin.sources.tables import LINES_SCHEMA, read_table
from reelkin.sources.workspace import materialize


def is_line_table(path: str) -> bool:
    """Return whether the path refers to a Parquet line table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from text files or a line table."""
    if is_line_table(path):
        return read_table(spark, path, LINES_SCHEMA)
    return add_line_numbers(with_file_position(spark.read.text(path)))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text scan."""
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add 1-based, per-file line numbers to the output of ``with_file_position``.

    Lines are numbered within each split and then offset by the line counts of the preceding splits,
    so a large file is never sorted or read by a single task.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(df.withColumn("line_id", monotonically_increasing_id()))
    split_stats = lines.groupBy(split_key).agg(
        F.min("line_id").alias("first_id"), count("*").alias("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offset = running_count - col("n") - col("first_id") + 1
    offsets = materialize(split_stats.select(*split_key, offset.alias("offset")))
    return lines.join(offsets, split_key).select(
        "line_id",
        "file_name",
        (col("line_id") + col("offset")).alias("line_no"),
        "line",
    )
