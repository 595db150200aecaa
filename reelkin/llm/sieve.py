"""A Bloom filter of built-in functions, so that a join on a few keys need not shuffle all texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# The filter is broadcast as at most so many 64-bit words, about 64 MB.
MAX_WORDS = 2**21

_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows that may match one of the stored ``keys`` on all its columns, and those that cannot.

    Each of the two is a scan without a shuffle. Fewer than 1 in 100 other rows is mistaken for a
    match up to 4 keys per word, and 1 in 6 at 16. With still more keys, the filter stays right and
    as small, but lets ever more rows through.
    """
    n_words = min(max(keys.count(), 1), MAX_WORDS)
    word, mask = _bloom_word_and_mask(keys.columns, n_words)
    words = keys.groupBy(word.alias("sieve_word")).agg(bit_or(mask).alias("sieve_bits"))
    probed = rows.withColumn("sieve_word", word).join(
        broadcast(words), "sieve_word", "left"
    )
    may_match = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(side).select(rows.columns) for side in (may_match, ~may_match)
    )


def _bloom_word_and_mask(columns: list[str], n_words: int) -> tuple[Column, Column]:
    """The word of a key, and its bits there."""
    mask = lit(0).cast("long")
    for n in range(_BITS_PER_KEY):
        place = pmod(xxhash64(*columns, lit(n)), lit(64)).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), place))
    return pmod(xxhash64(*columns), lit(n_words)), mask
