"""Aggregations over a fixed set of labels, including labels with no matching rows."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)


def aggregate_per_label(
    df: DataFrame,
    label_col: str,
    labels: Iterable[Any],
    build_aggs: Callable[[Any], Sequence[Column]],
) -> DataFrame:
    """Return exactly one row per label, with ``label_col`` and the ``build_aggs(label)`` columns.

    Everything is computed in a single global aggregation, so only one row per task is shuffled.
    """
    label_structs = [
        struct(lit(label).alias(label_col), *build_aggs(label)) for label in labels
    ]
    return df.agg(array(*label_structs).alias("lines")).select(inline("lines"))


def total(count_col: str, condition: Column | None = None) -> Column:
    """Sum ``count_col`` over the rows matching the optional condition, defaulting to 0."""
    counts = col(count_col) if condition is None else when(condition, col(count_col))
    return coalesce(F.sum(counts), lit(0))


def count_outcomes(df: DataFrame, outcomes: Sequence[str], count_col: str) -> DataFrame:
    """Return the sum of ``count_col`` and the distinct user count for each ``outcome``."""
    per_user = df.groupBy("outcome", "user_id").agg(F.sum(count_col).alias(count_col))

    def build_aggs(outcome: str) -> list[Column]:
        matches_outcome = col("outcome") == outcome
        n_users = count_if(matches_outcome & col("user_id").isNotNull())
        return [
            total(count_col, matches_outcome).alias(count_col),
            n_users.alias("n_users"),
        ]

    return aggregate_per_label(per_user, "outcome", outcomes, build_aggs)
