"""Range-partition texts by variable-length prefixes and flag exact duplicates.

A prefix is heavy if the texts that start with it are too large in total for one trie. Each text is
keyed by its shortest non-heavy prefix of 4, 16, 64, ... bytes. This co-locates identical texts and
avoids skew when, say, a third of the corpus shares a heading. A text that is still heavy at full
length is a hot key with many duplicates. Its rows are salted across buckets, and the row with the
lowest id is replicated to every bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from reelkin.functions.arrow import Batches, map_batches
from reelkin.functions.salting import salt_bucket_count, explode_salts
from reelkin.llm.corpus import stage
from reelkin.llm.radix_trie import RadixTrie
from reelkin.llm.texts import split_batches_by_bytes

GROUP_BYTES = 2**18
RANGE_BYTES = 2**24

_PREFIX_LENGTHS = [4**level for level in range(1, 16)] + [2**31 - 1]
_ROW_OVERHEAD = 256

# Caps the number of heavy prefixes per length, which bounds the broadcast size. On larger corpora
# the group size limit grows instead.
_MAX_HEAVY_PREFIXES = 2**20

# Range boundaries are computed from a sample of the keys, so longer prefixes are hashed to keep
# the keys small.
_KEY_BYTES = 32

_ROUTING_COLUMNS = ("text", "prefix_group", "is_stand_in")


def partition_by_prefix(
    df: DataFrame, group_bytes: int = GROUP_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Range-partition rows with a ``doc_id`` and a non-null ``text`` for ``flag_exact_duplicates``.

    Adds the ``prefix_group`` and ``is_stand_in`` columns. For each hot key, a replica row with its
    lowest id is added to every salt bucket and marked by ``is_stand_in``. ``group_bytes`` and
    ``range_bytes`` affect only how the work is partitioned.
    """
    heavy_prefixes, has_hot_key_by_length, n_bytes = _find_heavy_prefixes(
        df, group_bytes
    )
    keyed = _with_prefix_length(df, heavy_prefixes, has_hot_key_by_length).withColumn(
        "is_stand_in", lit(False)
    )
    # Include the partition id in the salt, because duplicates may also share a doc_id.
    salt = pmod(xxhash64("doc_id", spark_partition_id()), col("n_lanes")).cast("int")
    salted = keyed.withColumn("lane", salt)
    if any(has_hot_key_by_length.values()):
        hot_key_groups = keyed.filter("n_lanes > 1").groupBy(
            "text", "prefix_length", "n_lanes"
        )
        replicas = hot_key_groups.agg(
            F.min("doc_id").alias("doc_id"), lit(True).alias("is_stand_in")
        )
        replicas = replicas.withColumn("lane", explode_salts(col("n_lanes")))
        salted = salted.unionByName(replicas, allowMissingColumns=True)

    length = col("prefix_length")
    partition_keys = {
        "prefix_start": _prefix(least(length, lit(_KEY_BYTES))),
        "prefix_group": xxhash64(_prefix(length), "lane"),
    }
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        salted.withColumns(partition_keys)
        .repartitionByRange(
            max(n_cores, math.ceil(n_bytes / range_bytes)), *partition_keys
        )
        .select(*df.columns, "prefix_group", "is_stand_in")
        .sortWithinPartitions("prefix_group")
    )


def flag_exact_duplicates(partitioned: DataFrame) -> DataFrame:
    """Replace ``text`` with ``is_copy``, which is true if a row with a lower id has identical text.

    The input must keep the partitioning and row order from ``partition_by_prefix``, although
    columns may have been added.
    """
    passthrough = partitioned.drop(*_ROUTING_COLUMNS)
    schema = passthrough.withColumn("is_copy", lit(None).cast("boolean")).schema
    return map_batches(partitioned, _flag_duplicate_batches, schema)


def _prefix(length: Column) -> Column:
    return substr(col("text").cast("binary"), lit(1), length)


def _find_heavy_prefixes(
    df: DataFrame, group_bytes: int
) -> tuple[DataFrame, dict[int, bool], int]:
    """Return the heavy prefixes, whether each of their lengths has a hot key, and total bytes."""
    size = octet_length("text")
    lengths_within_text = F.filter(lit(_PREFIX_LENGTHS), lambda length: length <= size)
    lengths = F.slice(lit(_PREFIX_LENGTHS), 1, F.size(lengths_within_text) + 1)

    def build_prefix_struct(length: Column) -> Column:
        digest = xxhash64(_prefix(length)).alias("digest")
        return struct(length.alias("length"), digest, (length > size).alias("is_whole"))

    prefixes = df.select(
        inline(transform(lengths, build_prefix_struct)), size.alias("size")
    )
    prefix_stats = stage(
        prefixes.groupBy("length", "digest", "is_whole").agg(
            F.sum(col("size").cast("long") + _ROW_OVERHEAD).alias("n_bytes"),
            count("*").alias("n_rows"),
        )
    )
    shortest_prefixes = prefix_stats.filter(col("length") == _PREFIX_LENGTHS[0])
    n_bytes = shortest_prefixes.agg(F.sum("n_bytes")).first()[0] or 0
    byte_limit = max(group_bytes, math.ceil(n_bytes / _MAX_HEAVY_PREFIXES))
    n_salts = least(
        salt_bucket_count(col("n_bytes"), byte_limit),
        salt_bucket_count(col("n_rows"), 8),
    )
    heavy_prefixes = stage(
        prefix_stats.filter((col("n_bytes") > byte_limit) & (col("n_rows") > 1)).select(
            "length",
            "digest",
            when(col("is_whole"), n_salts).otherwise(1).alias("its_lanes"),
        )
    )
    return (
        heavy_prefixes,
        dict(heavy_prefixes.groupBy("length").agg(F.max("its_lanes") > 1).collect()),
        n_bytes,
    )


def _with_prefix_length(
    df: DataFrame, heavy_prefixes: DataFrame, has_hot_key_by_length: dict[int, bool]
) -> DataFrame:
    """Add each text's key length (``prefix_length``) and salt bucket count (``n_lanes``)."""
    keyed = df.withColumns(
        {"prefix_length": lit(_PREFIX_LENGTHS[0]), "n_lanes": lit(1)}
    )
    for length, next_length in zip(sorted(has_hot_key_by_length), _PREFIX_LENGTHS[1:]):
        heavy_at_length = broadcast(
            heavy_prefixes.filter(col("length") == length).drop("length")
        )
        is_heavy = col("its_lanes").isNotNull()
        keyed = (
            keyed.withColumn("digest", xxhash64(_prefix(lit(length))))
            .join(heavy_at_length, "digest", "left")
            .select(
                *df.columns,
                when(is_heavy, next_length)
                .otherwise(col("prefix_length"))
                .alias("prefix_length"),
                greatest("its_lanes", "n_lanes").alias("n_lanes"),
            )
        )
    return keyed


def _flag_duplicate_batches(batches: Batches) -> Batches:
    for table in _rebatch_by_group(batches):
        trie = RadixTrie()
        texts = table["text"].cast(pa.large_binary())
        for row_index, (text, doc_id) in enumerate(
            zip(texts, table["doc_id"].to_pylist())
        ):
            if doc_id is not None:
                trie.insert(text.as_py(), doc_id, row_index)
        is_duplicate = np.zeros(table.num_rows, dtype=bool)
        is_duplicate[list(trie.later_copies())] = True
        flagged = table.drop_columns(list(_ROUTING_COLUMNS)).append_column(
            "is_copy", pa.array(is_duplicate)
        )
        yield from flagged.filter(~table["is_stand_in"].to_numpy()).to_batches()


def _rebatch_by_group(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``prefix_group`` into small tables without splitting any group."""
    pending = []
    for batch in split_batches_by_bytes(batches):
        groups = batch["prefix_group"].to_numpy()
        if last_group_start := int(np.searchsorted(groups, groups[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)
