"""Per-group operations that use one shuffle for small groups and distribute skewed groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelkin.sources.workspace import materialize

HOT_GROUP_SIZE = 100_000

# Expected sample count for a group at the size limit. Estimates its size to within about 10%.
_SIGHTINGS = 100


def has_large_group(rows: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether any group has more than approximately ``limit`` rows.

    The result only selects between two equivalent plans, so a sampled estimate is sufficient and
    very little data is shuffled.
    """
    fraction = min(1.0, _SIGHTINGS / max(1, limit))
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not sample_counts.filter(f"count > {limit * fraction}").isEmpty()


@dataclass(frozen=True)
class GroupingSpec:
    """Grouping keys and a flag for whether any group is too large for a single task."""

    keys: tuple[str, ...]
    has_hot_group: bool

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Self:
        """Check for hot groups. Keys must be non-null here and in rows passed to other methods."""
        return cls(keys, has_large_group(rows, keys, HOT_GROUP_SIZE))

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by the grouping keys, unless there is a hot group.

        Downstream aggregations and windows whose keys include these need no further shuffle.
        """
        return rows if self.has_hot_group else rows.repartition(*self.keys)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.has_hot_group:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        rows = materialize(rows)
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        return rows.join(
            materialize(rows.groupBy(*self.keys).agg(*agg_exprs)), list(self.keys)
        )

    def with_position(self, rows: DataFrame, *order_by: str) -> DataFrame:
        """Add each row's zero-based ``position`` in its group. The ordering must have no ties.

        Hot groups are range-partitioned. Each partition numbers its rows locally, then adds the
        number of rows the group has in preceding partitions.
        """
        window = Window.partitionBy(*self.keys)
        if not self.has_hot_group:
            row_number = F.row_number().over(window.orderBy(*order_by))
            return rows.withColumn("position", row_number.cast("bigint") - 1)
        run_keys = [*self.keys, "part"]
        sorted_df = materialize(
            rows.repartitionByRange(*self.keys, *order_by)
            .sortWithinPartitions(*self.keys, *order_by)
            .withColumn("part", spark_partition_id())
            .withColumn("serial", monotonically_increasing_id())
        )
        runs = sorted_df.groupBy(run_keys).agg(
            F.min("serial").alias("first"), count("*").alias("n")
        )
        running_count = F.sum("n").over(window.orderBy("part"))
        offsets = runs.select(
            *run_keys, (running_count - col("n") - col("first")).alias("offset")
        )
        return sorted_df.join(materialize(offsets), run_keys).select(
            *rows.columns, (col("serial") + col("offset")).alias("position")
        )


def top_k_per_group(
    rows: DataFrame, group: str, order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    For k below 1,000, Spark applies the limit map-side before the shuffle, so the reducer for a
    very large group receives only ``k`` rows from each map task.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)
