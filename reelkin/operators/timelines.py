"""Running aggregates and as-of joins that tolerate skew, such as a key with a third of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    spark_partition_id,
    struct,
    when,
)

from reelkin.operators.grouping import GroupingSpec
from reelkin.sources.workspace import materialize


def with_preceding_aggregates(
    df: DataFrame,
    grouping: GroupingSpec,
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group (null for the first row).

    Skewed groups are range-partitioned. Each partition computes its own running aggregates, then
    merges in a single row of totals for all preceding partitions.
    """
    agg_specs = {
        name: (F.sum, _null_safe_add, value) for name, value in (sums or {}).items()
    }
    agg_specs |= {
        name: (F.max, greatest, value) for name, value in (maxima or {}).items()
    }
    if not grouping.has_hot_group:
        window = _before(grouping.keys, order_cols)
        running_aggs = {
            name: agg_fn(value).over(window)
            for name, (agg_fn, _, value) in agg_specs.items()
        }
        return df.withColumns(running_aggs)

    partition_keys = [*grouping.keys, "part"]
    prefix_window = _before(grouping.keys, ["part"])
    partitioned = df.repartitionByRange(*grouping.keys, *order_cols)
    partitioned = materialize(partitioned.withColumn("part", spark_partition_id()))
    prefix_aggs, local_aggs, merged_aggs = [], {}, []
    for name, (agg_fn, merge_fn, value) in agg_specs.items():
        prefix_aggs.append(
            agg_fn(agg_fn(value)).over(prefix_window).alias(f"{name}_before")
        )
        local_aggs[name] = agg_fn(value).over(_before(partition_keys, order_cols))
        merged_aggs.append(merge_fn(col(name), col(f"{name}_before")).alias(name))
    prefix_totals = materialize(partitioned.groupBy(partition_keys).agg(*prefix_aggs))
    return (
        partitioned.withColumns(local_aggs)
        .join(prefix_totals, partition_keys)
        .select(*df.columns, *merged_aggs)
    )


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the value columns of the latest state for each row's key, strictly before its time.

    Both inputs must be materialized, and ``states`` unique by key and time. They are sorted
    together, so work is linear in the rows and states per key. Unmatched rows get nulls.
    """
    value_cols = [name for name in states.columns if name not in (*keys, time_col)]
    state_structs = states.select(
        *keys, time_col, struct(time_col, *value_cols).alias("state")
    )
    combined = df.unionByName(state_structs, allowMissingColumns=True)
    # On equal times, rows sort before states. Hashing lets range partitioning split large ties.
    tiebreaker = when(col("state").isNull(), F.hash(*df.columns)).otherwise(2**31)
    grouping = GroupingSpec.of(combined, *keys)
    latest = {"known": col("state")}
    with_state = with_preceding_aggregates(
        combined.withColumn("turn", tiebreaker),
        grouping,
        [time_col, "turn"],
        maxima=latest,
    )
    state_cols = (col("known")[name].alias(name) for name in value_cols)
    return with_state.filter("state IS NULL").select(*df.columns, *state_cols)


def _before(keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)
