"""Skew-resistant joins that keep per-task cost bounded in the presence of hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, expr, get, getbit, lit

from reelkin.functions.bitmaps import bitmap_position
from reelkin.functions.salting import explode_salts
from reelkin.operators.grouping import has_large_group
from reelkin.operators.partitioning import prepare_for_skew_join
from reelkin.session import run_concurrently
from reelkin.sources.workspace import materialize

LONG_LIST = 2_000

_BITMAP_WORDS = 8


def join_on_shared_values(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    shared_col: str,
    long_list_threshold: int = LONG_LIST,
    has_long_list: bool | None = None,
    sift: bool = False,
) -> DataFrame:
    """Return one row per pair and ``shared_col`` value common to both members of the pair.

    ``left`` and ``right`` list each member's values, keyed by the columns they share with
    ``pairs``. For a user-movie pair, for example, they hold the user's neighbours and the movie's
    raters. Both are read more than once and should be materialized.

    By default, each pair is expanded by its left list and the values are looked up on the right,
    so a very long right list adds no cost. If the left list exceeds ``long_list_threshold``, the
    shorter list is expanded instead. Intermediate rows per pair are therefore roughly bounded by
    the threshold or the shorter list's length. Pass ``has_long_list`` to skip a scan if it is
    already known whether any left list exceeds the threshold.

    If most lookups would miss, set ``sift`` to drop most misses with a bitmap filter before the
    shuffle. This costs an extra scan of ``right`` and does not change the result.
    """
    left_key = [name for name in left.columns if name in pairs.columns]
    right_key = [name for name in right.columns if name in pairs.columns]

    def join_left_first(df: DataFrame) -> DataFrame:
        if sift:
            bitmaps = prepare_for_skew_join(
                _build_bitmaps(right, right_key, shared_col)
            )
            value = col(shared_col).try_cast(right.schema[shared_col].dataType)
            word, bit = bitmap_position(value, _BITMAP_WORDS)
            candidates = df.join(bitmaps, right_key).join(left, left_key)
            candidates = candidates.filter(getbit(get("bitmap", word), bit) == 1).drop(
                "bitmap"
            )
        else:
            candidates = df.join(left, left_key)
        return candidates.join(right, [*right_key, shared_col])

    def join_right_first(df: DataFrame, long_list_keys: DataFrame) -> DataFrame:
        filtered_right = right.join(
            materialize(df.select(right_key).distinct()), right_key, "left_semi"
        )
        filtered_left = left.join(long_list_keys, left_key, "left_semi")
        return df.join(filtered_right, right_key).join(
            filtered_left, [*left_key, shared_col]
        )

    if has_long_list is None:
        has_long_list = not long_list_threshold or has_large_group(
            left, left_key, long_list_threshold
        )
    if not has_long_list:
        return join_left_first(pairs)

    left_sizes = left.groupBy(left_key).agg(count("*").alias("left_size"))
    long_left_sizes, right_sizes = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(left_sizes.filter(col("left_size") > long_list_threshold)),
        lambda: materialize(
            right.groupBy(right_key).agg(count("*").alias("right_size"))
        ),
    )
    right_is_shorter = coalesce(col("right_size") < col("left_size"), lit(False))
    routed_pairs = materialize(
        pairs.join(long_left_sizes, left_key, "left")
        .join(right_sizes, right_key)
        .select(*pairs.columns, right_is_shorter.alias("flipped"))
    )
    left_first_df = join_left_first(routed_pairs.filter(~col("flipped")))
    return left_first_df.unionByName(
        join_right_first(routed_pairs.filter("flipped"), long_left_sizes)
    ).drop("flipped")


def _build_bitmaps(df: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
    """Build a fixed-size ``bitmap`` per key, with the bit for each of its values set."""
    word, bit = bitmap_position(col(value_col), _BITMAP_WORDS)
    bit_positions = df.select(*key_cols, word.alias("word"), bit.alias("bit"))
    word_exprs = (
        f"bit_or(if(word = {n}, shiftleft(1L, bit), 0L))" for n in range(_BITMAP_WORDS)
    )
    return bit_positions.groupBy(key_cols).agg(
        array(*map(expr, word_exprs)).alias("bitmap")
    )


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """Join on a key that may be skewed on both sides by salting it into bounded tiles.

    Left rows must have their salt, ``lane``, and the key's right-side bucket count, ``n_blocks``.
    Right rows must have their salt, ``block``, and the key's left-side bucket count, ``n_lanes``.
    Each lane and block combination is joined in exactly one tile.
    """
    tile_keys = [key, "lane", "block"]
    left = left.withColumn("block", explode_salts(col("n_blocks")))
    right = right.withColumn("lane", explode_salts(col("n_lanes")))
    left, right = (side.repartition(n_partitions, *tile_keys) for side in (left, right))
    return left.join(right.hint("merge"), tile_keys).drop(
        "lane", "n_lanes", "block", "n_blocks"
    )
