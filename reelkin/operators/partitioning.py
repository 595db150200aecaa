"""Partitioning helpers for cases where adaptive query execution (AQE) would overload a task."""

from pyspark.sql import DataFrame

from reelkin.sources.filesystem import list_input_files, get_size_bytes

# On-disk bytes per task. The data grows about 100x when loaded into a hash table.
_BYTES_PER_TASK = 2**19
_MAX_WAVES = 16
_MAX_BYTES_PER_TASK = 2**22
_MEASURED_FILES = 256


def fan_out_partitions(stored: DataFrame) -> int:
    """Return an explicit partition count for a stage that expands a materialized table's rows.

    AQE sizes partitions by their input, so it would coalesce them just before the expensive step.
    The count scales with the table size, starting at one task per core. Beyond a few waves of
    tasks, partitions grow in size instead, up to ``_MAX_BYTES_PER_TASK``.
    """
    spark = stored.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = list_input_files(stored)
    step = len(files) // _MEASURED_FILES + 1
    n_bytes = step * sum(get_size_bytes(spark, path) for path in files[::step])
    soft_limit = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_WAVES * n_cores
    )
    target_partitions = n_cores * max(1, round(n_bytes / _BYTES_PER_TASK / n_cores))
    return max(min(target_partitions, soft_limit), n_bytes // _MAX_BYTES_PER_TASK)


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a table that may be skewed on the join key.

    Spark splits skewed partitions only if both join inputs come directly from a shuffle. That
    holds for a materialized table, but not for an aggregate on the join key.
    """
    return aggregate.hint("rebalance")
