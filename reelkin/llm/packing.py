"""Pack tokenised documents into training sequences with minimal splitting."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reelkin.functions.arrow import Batches, map_batches
from reelkin.llm.arrays import to_binary_array, owners, concat_ranges
from reelkin.llm.corpus import select_id_and_text, stage
from reelkin.llm.packing_plan import PackingPattern, plan_sequences
from reelkin.llm.texts import split_batches_by_bytes
from reelkin.llm.tokenizing import DocumentEncoder

CAPACITY = 2048

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids; other input columns are ignored. Only documents
    longer than the capacity are split, and only their first piece may be short. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    the end-of-document token. Rows with a null or duplicate id are processed like any other.
    """
    return map_batches(
        select_id_and_text(docs),
        partial(_tokenize_batches, encoder, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Only the length histogram is collected to the driver. The resulting plan maps the n-th piece of
    each length to a position. Pieces are ranked within salted groups to avoid skew when most of
    them have the same length. Pieces of equal length are interchangeable. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    with_row_id = pieces.select(
        "length", struct("*").alias("piece"), monotonically_increasing_id().alias("row")
    )
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = stage(with_row_id).withColumn("salt", pmod(xxhash64("row"), lit(n_salts)))
    group_keys = ["length", "salt"]

    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(_collect_length_histogram(salted, capacity)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_starts = (
        salted.groupBy(group_keys)
        .count()
        .select(*group_keys, preceding_count.alias("group_start"))
    )
    rank_in_group = (
        row_number().over(Window.partitionBy(*group_keys).orderBy("row")) - 1
    )
    ranked = salted.join(group_starts, group_keys).withColumn(
        "rank", col("group_start") + rank_in_group
    )
    # Safe to broadcast: the bound on the number of slots depends only on the capacity.
    assigned = ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    position_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV each"),
        "offset": expr("first_offset + (rank - first_rank) % each * length"),
    }
    return assigned.select(
        *(
            col("piece")[name].alias(name)
            for name in pieces.columns
            if name not in position_columns
        ),
        *(column.alias(name) for name, column in position_columns.items()),
    )


def _tokenize_batches(
    encoder: DocumentEncoder, capacity: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches):
        ids, offsets = encoder.encode(batch["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_index = owners(n_pieces)
        piece_index = concat_ranges(0, n_pieces)
        start = np.maximum(
            n_tokens[doc_index] - (n_pieces[doc_index] - piece_index) * capacity, 0
        )
        bounds = np.append(offsets[doc_index] + start, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": np.diff(bounds),
                "ids": to_binary_array(ids.astype("<u4"), bounds).cast(pa.binary()),
            }
        )


def _collect_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for valid_length, count in pieces.groupBy(length).count().collect():
        counts[valid_length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}.")
    return counts


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length with its range of piece ranks, ``each`` per sequence."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            end_rank = next_rank[length] + per_sequence * n_sequences
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, dtype=np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
