"""Deterministic hash-based sampling that is stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64


def uniform_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns and seed to a deterministic, uniformly distributed value from 0 to 1."""
    return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5
