"""Bloom filter bitmaps that prune most non-matching rows of a join before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
)

_SIEVE_WORDS = 2**20


def bitmap_position(value: Column, n_words: int) -> tuple[Column, Column]:
    """Hash a value to its word index and bit offset in a bitmap of 64-bit words."""
    bit_index = pmod(F.hash(value), lit(64 * n_words))
    return shiftright(bit_index, 6), bit_index % 64


def bloom_prefilter(
    df: DataFrame, wanted: DataFrame, *keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that match ``wanted`` on any of ``keys``, plus some false positives.

    The key defaults to the columns of ``wanted``. ``df`` is joined to a broadcast bitmap of bounded
    size, so it is not shuffled. The false positive rate keeps rising once ``wanted`` exceeds about
    ten million rows.
    """
    word, bit = bitmap_position(struct(*wanted.columns), _SIEVE_WORDS)
    positions = wanted.select(word.alias("sieve_word"), bit.alias("bit"))
    bitmap = positions.groupBy("sieve_word").agg(
        expr("bit_or(shiftleft(1L, bit)) AS sieve_bits")
    )

    def might_contain(key: Sequence[str]) -> Column:
        key_cols = (
            col(name).try_cast(field.dataType)
            for name, field in zip(key, wanted.schema)
        )
        word, bit = bitmap_position(struct(*key_cols), _SIEVE_WORDS)
        return (word == col("sieve_word")) & (getbit("sieve_bits", bit) == 1)

    keys = keys or (wanted.columns,)
    if len(keys) == 1:
        # Use a semi join: Spark would push a downstream semi join below any other join type.
        return df.join(broadcast(bitmap), might_contain(*keys), "left_semi")
    flagged = df.withColumn("sieve_hit", lit(False))
    for key in keys:
        joined = flagged.join(broadcast(bitmap), might_contain(key), "left")
        flagged = joined.select(
            *df.columns, expr("sieve_hit OR sieve_word >= 0 AS sieve_hit")
        )
    return flagged.filter("sieve_hit").drop("sieve_hit")
