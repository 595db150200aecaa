"""Measure how corpus filters overlap and what each one removes under every filter ordering.

Each filter is evaluated once per document to build a failure bitmask. The metrics for all orderings
are derived from the document count per mask, so the texts are shuffled only once, to build the
tries used for exact duplicate detection.
"""

import json
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
)

from reelkin.llm.corpus import let, stage, text_or_empty
from reelkin.llm.prefix_ranges import (
    GROUP_BYTES,
    partition_by_prefix,
    flag_exact_duplicates,
)

TextFilter = Callable[[Column], Column]

# Sentinel filter: a document fails it if another document with a lower id has the same text.
EXACT_DUPLICATE_FILTER = None

MAX_FILTERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def too_short(text: Column, min_words: int = 200) -> Column:
    """Flag texts with fewer than ``min_words`` words, split on ASCII whitespace."""
    return regexp_count(text, lit(_WORD_PATTERN)) < min_words


def repetitive(text: Column, min_distinct_pct: int = 50) -> Column:
    """Flag texts whose percentage of distinct words (case-sensitive) is below the minimum."""

    def has_low_distinct_ratio(words: Column) -> Column:
        n_distinct, n_words = (
            size(w).cast("long") for w in (array_distinct(words), words)
        )
        return 100 * n_distinct < min_distinct_pct * n_words

    return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), has_low_distinct_ratio)


def shouting(text: Column, max_capitals_pct: int = 3) -> Column:
    """Flag texts in which more than ``max_capitals_pct`` percent of code points are A-Z."""
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    return 100 * n_capitals > max_capitals_pct * length(text).cast("long")


def has_markup(text: Column) -> Column:
    """Flag texts containing a symbol typical of markup, tables or spam."""
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = {
    "A": too_short,
    "B": repetitive,
    "C": shouting,
    "D": has_markup,
    "E": EXACT_DUPLICATE_FILTER,
}


def compute_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, TextFilter | None] = STANDARD_FILTERS,
    part: str = "lang",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return doc_id, ``part`` and ``mask`` per row, with bit i set if the row fails filter i.

    Null texts and null parts are treated as empty strings, and a null filter result counts as a
    pass. Texts are evaluated and compared without truncation, across all parts. Rows sharing an id
    are not duplicates of each other, and rows with a null id are excluded from duplicate detection.
    Other columns are ignored.
    """
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        text_or_empty().alias("text"),
    )
    mask, duplicate_bits = lit(0), 0
    for bit_index, filter_fn in enumerate(filters.values()):
        if filter_fn is EXACT_DUPLICATE_FILTER:
            duplicate_bits += 1 << bit_index
        else:
            mask += when(filter_fn(col("text")), 1 << bit_index).otherwise(0)
    if not duplicate_bits:
        return rows.select("doc_id", "part", mask.alias("mask"))
    # Computing the prefix ranges takes an extra pass, so evaluate the filters after the shuffle.
    flagged = flag_exact_duplicates(
        partition_by_prefix(rows, group_bytes).withColumn("mask", mask)
    )
    combined_mask = col("mask") + when(col("is_copy"), duplicate_bits).otherwise(0)
    return flagged.select("doc_id", "part", combined_mask.alias("mask"))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, TextFilter | None] = STANDARD_FILTERS,
    part: str = "lang",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return these document counts per ``part``, ``filter_order`` and 1-based ``step``:

    ``kept``          remaining after the step
    ``removed``       removed by the step
    ``redundant``     failing the step's filter, but removed by an earlier step
    ``unique_fails``  failing only the step's filter
    ``good_lost``     removed by the step and labelled with a ``quality`` of 1
    ``toxic_lost``    removed by the step and labelled ``toxic``
    ``shapley``       removed by the filter, summed over all orderings (unnormalised Shapley value)

    Filter names must be single letters. Documents are evaluated with ``compute_failure_masks``, and
    duplicate rows are counted individually. A document has a label if any row of ``labels`` assigns
    it. Empty input has no parts and therefore returns no rows.
    """
    if len(filters) > MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"Name at most {MAX_FILTERS} filters, each by one letter.")
    masks = stage(compute_failure_masks(docs, filters, part, group_bytes))
    steps = _count_masks(masks, labels).select(
        "*", inline(_build_permutation_steps(list(filters)))
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    fails_step = expr("mask & own != 0")
    already_removed = expr("mask & earlier != 0")
    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        sum_if("n", ~fails_step & ~already_removed).alias("kept"),
        sum_if("n", fails_step & ~already_removed).alias("removed"),
        sum_if("n", fails_step & already_removed).alias("redundant"),
        sum_if("n", col("mask") == col("own")).alias("unique_fails"),
        sum_if("n_good", fails_step & ~already_removed).alias("good_lost"),
        sum_if("n_toxic", fails_step & ~already_removed).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return report.withColumn("shapley", shapley).drop("own")


def _count_masks(masks: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labelled = masks.withColumns({"is_good": lit(False), "is_toxic": lit(False)})
    else:
        label_flags = labels.groupBy("doc_id").agg(
            bool_or(col("quality") == 1).alias("is_good"),
            bool_or(col("toxic") == 1).alias("is_toxic"),
        )
        labelled = masks.join(stage(label_flags), "doc_id", "left")
    return labelled.groupBy("part", "mask").agg(
        count("*").alias("n"),
        count_if("is_good").alias("n_good"),
        count_if("is_toxic").alias("n_toxic"),
    )


def _build_permutation_steps(names: list[str]) -> Column:
    """List the steps of every ordering, with bitmasks for their ``own`` and ``earlier`` filters."""
    bits = {name: 1 << bit_index for bit_index, name in enumerate(names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": step + 1,
            "own": bits[name],
            "earlier": sum(bits[other] for other in order[:step]),
        }
        for order in permutations(names)
        for step, name in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return from_json(lit(json.dumps(steps)), schema)
