"""Frequent itemset mining over liked movies, with no limit on itemset size.

Itemsets form a prefix tree (Zaki, TKDE 2000). Siblings differ only in their last movie, and their
union, if frequent, becomes a child of the sibling with lower support. The most popular movie is
therefore always appended last and has no subtree. The children of one parent form a prefix class,
whose descendants can be mined from its supporting users alone. Large classes are extended one level
at a time with distributed joins; small classes are mined completely within a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    sort_array,
    struct,
)

from reelkin.functions.arrow import Batches, map_batches
from reelkin.functions.salting import salt_bucket_count, assign_salt, explode_salts
from reelkin.operators.overlap import pairwise_cosines
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.sources.workspace import materialize

MAX_LIKES_PER_TASK = 100_000

_ITEMSET_SCHEMA = pa.schema({"movie_ids": pa.list_(pa.int64()), "n_users": pa.int64()})
_SUPPORTERS_PER_BLOCK = 1_000
_ITEMSETS_PER_BATCH = 10_000

Basket = tuple[int, ...]


def mine_frequent_itemsets(
    likes: DataFrame, min_users: int, likes_per_task: int = MAX_LIKES_PER_TASK
) -> DataFrame:
    """Return each frequent itemset as ascending ``movie_ids`` with its support, ``n_users``.

    ``likes`` must contain materialized, distinct user-movie pairs. ``likes_per_task`` is the size
    limit for mining a prefix class in a single task. It affects performance only.
    """
    if min_users < 1:
        raise ValueError("A frequent set needs at least one user.")
    itemsets = materialize(
        likes.groupBy(col("movie_id").alias("set_id"))
        .agg(count("*").alias("n_users"))
        .filter(col("n_users") >= min_users)
        .withColumn("movie_ids", array("set_id"))
    )
    supporters = likes.selectExpr("movie_id AS set_id", "user_id")
    supporters = materialize(supporters.join(itemsets.drop("movie_ids"), "set_id"))
    results, cooccurrence_key = [itemsets], col("user_id")
    while not supporters.isEmpty():
        itemsets = materialize(
            _join_sibling_itemsets(itemsets, supporters, cooccurrence_key, min_users)
        )
        prefix_classes = itemsets.groupBy("parent_id").agg(
            count("*").alias("n_sets"),
            (F.sum("n_users") > likes_per_task).alias("is_large"),
        )
        with_siblings = itemsets.join(
            materialize(prefix_classes.filter("n_sets > 1")), "parent_id"
        )
        supporters = materialize(_find_supporting_users(with_siblings, supporters))
        results += [
            itemsets,
            _mine_descendant_itemsets(
                itemsets, supporters.filter("NOT is_large"), min_users
            ),
        ]
        supporters = supporters.filter("is_large")
        cooccurrence_key = concat_ws(" ", "parent_id", "user_id")
    all_itemsets = reduce(
        DataFrame.union, (df.select(_ITEMSET_SCHEMA.names) for df in results)
    )
    return all_itemsets.withColumn("movie_ids", sort_array("movie_ids"))


def _join_sibling_itemsets(
    itemsets: DataFrame, supporters: DataFrame, cooccurrence_key: Column, min_users: int
) -> DataFrame:
    """Return the frequent unions of sibling itemsets, which co-occur once per common user.

    ``pairwise_cosines`` counts co-occurrences without enumerating every movie pair in a very long
    user history.
    """
    cells = supporters.select("set_id", cooccurrence_key, "n_users", lit(1.0))
    pairs = pairwise_cosines(cells.toDF("id", "feature", "size", "value"), min_users)
    itemset_lookup = itemsets.select("set_id", struct("n_users", "set_id", "movie_ids"))
    return (
        pairs.join(itemset_lookup.toDF("id", "one"), "id")
        .join(itemset_lookup.toDF("other_id", "other"), "other_id")
        .selectExpr(
            "least(one, other) AS parent", "greatest(one, other) AS sibling", "n_shared"
        )
        .selectExpr(
            "monotonically_increasing_id() AS set_id",
            "array_append(parent.movie_ids, element_at(sibling.movie_ids, -1)) AS movie_ids",
            "n_shared AS n_users",
            "parent.set_id AS parent_id",
            "parent.n_users AS n_parent_users",
            "sibling.set_id AS sibling_id",
        )
    )


def _find_supporting_users(itemsets: DataFrame, supporters: DataFrame) -> DataFrame:
    """Intersect the supporters of each itemset's parent and sibling, salting the parent join."""
    tile_keys = ["parent_id", "block"]
    n_partitions = fan_out_partitions(supporters)
    replicated_itemsets = itemsets.withColumns(
        {"movie_id": element_at("movie_ids", -1)}
    ).withColumn(
        "block",
        explode_salts(salt_bucket_count(col("n_parent_users"), _SUPPORTERS_PER_BLOCK)),
    )
    salt = assign_salt(
        "user_id", salt_bucket_count(col("n_users"), _SUPPORTERS_PER_BLOCK)
    )
    parent_supporters = supporters.select("set_id", salt, "user_id").toDF(
        *tile_keys, "user_id"
    )
    return (
        replicated_itemsets.repartition(n_partitions, *tile_keys)
        .join(parent_supporters.repartition(n_partitions, *tile_keys), tile_keys)
        .join(
            supporters.selectExpr("set_id AS sibling_id", "user_id"),
            ["sibling_id", "user_id"],
        )
        .select("set_id", "user_id", "n_users", "parent_id", "movie_id", "is_large")
    )


def _mine_descendant_itemsets(
    itemsets: DataFrame, supporters: DataFrame, min_users: int
) -> DataFrame:
    """Mine all frequent descendants of the small prefix classes present in ``supporters``."""
    prefix = expr("any_value(slice(movie_ids, 1, size(movie_ids) - 1)) AS stem")
    prefix_classes = (
        supporters.repartition(fan_out_partitions(supporters), "parent_id")
        .groupBy("parent_id", "user_id")
        .agg(sort_array(collect_list("movie_id")).alias("basket"))
        .filter("size(basket) > 1")
        .groupBy("parent_id")
        .agg(collect_list("basket").alias("baskets"))
        .join(itemsets.groupBy("parent_id").agg(prefix), "parent_id")
    )
    kernel = partial(_mine_prefix_classes, min_users)
    return map_batches(
        prefix_classes, kernel, "movie_ids array<bigint>, n_users bigint"
    )


def _mine_prefix_classes(min_users: int, batches: Batches) -> Batches:
    def iter_itemsets() -> Iterator[tuple[list[int], int]]:
        for batch in batches:
            for prefix, baskets in zip(batch["stem"].to_pylist(), batch["baskets"]):
                basket_counts = Counter(map(tuple, baskets.as_py()))
                subsets = _frequent_subsets(basket_counts.items(), min_users)
                yield from (
                    ([*prefix, *subset], n) for subset, n in subsets if len(subset) > 1
                )

    for itemsets in batched(iter_itemsets(), _ITEMSETS_PER_BATCH):
        yield pa.record_batch(list(zip(*itemsets)), schema=_ITEMSET_SCHEMA)


def _frequent_subsets(
    baskets: Iterable[tuple[Basket, int]], min_users: int
) -> Iterator[tuple[Basket, int]]:
    """Yield frequent subsets and their support depth-first, recursing on basket suffixes."""
    support = Counter()
    pruned_baskets = Counter()
    occurrences_by_movie = defaultdict(list)
    for basket, n_users in baskets:
        support.update(dict.fromkeys(basket, n_users))
    for basket, n_users in baskets:
        pruned_baskets[
            tuple(movie for movie in basket if support[movie] >= min_users)
        ] += n_users
    for basket, n_users in pruned_baskets.items():
        for position, movie in enumerate(basket, start=1):
            occurrences_by_movie[movie].append((basket, position, n_users))
    for movie, occurrences in occurrences_by_movie.items():
        yield (movie,), support[movie]
        suffixes = [
            (basket[position:], n_users) for basket, position, n_users in occurrences
        ]
        for subset, n_users in _frequent_subsets(suffixes, min_users):
            yield (movie, *subset), n_users
