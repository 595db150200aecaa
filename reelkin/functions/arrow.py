"""Helpers for running NumPy code on the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import reelkin

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, pickling the kernel by value so executors don't need this package."""
    cloudpickle.register_pickle_by_value(reelkin)
    return rows.mapInArrow(kernel, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call the kernel per group. The caller must bound the group size."""
    cloudpickle.register_pickle_by_value(reelkin)
    return rows.groupBy(*keys).applyInArrow(lambda group: kernel(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by key. Either side may be empty."""
    cloudpickle.register_pickle_by_value(reelkin)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: kernel(left_group, right_group), schema
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix. Every list must have length ``width``."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
