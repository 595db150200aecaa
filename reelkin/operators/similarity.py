"""User-user and movie-movie Pearson similarity.

The similarity is ``sum(a * b) / sqrt(sum(a * a) * sum(b * b))`` over two users' deviations on
their co-rated movies. Deviations are relative to the mean of all of a user's ratings, not just
the co-rated ones, so the results differ from ``corr``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.functions.salting import assign_salt, explode_salts
from reelkin.functions.stars import round_to_nine_decimals
from reelkin.operators.grouping import top_k_per_group
from reelkin.operators.joins import join_on_shared_values
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.overlap import (
    OverlapThresholds,
    cosine,
    cosine_sums,
    find_row_communities,
    pairwise_cosines,
)
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.sources.workspace import materialize

MIN_SHARED = 4
N_NEAREST = 10
MOVIE_PAIR = ["movie_id", "similar_movie_id"]

_DENSE_BLOCK_SIZE = 1_000
_CANDIDATES_PER_NEIGHBOR = 1.5


def scaled_deviation(n_ratings: str, rating_sum: str) -> Column:
    """Return a rating's deviation from the user's mean, scaled by the user's rating count.

    The scale factor cancels out in user similarity and avoids a division, so sums are exact for
    half-star ratings and rounding never pushes a similarity across a threshold. For other ratings,
    deviations within floating-point error of zero are set to zero.
    """
    scaled = f"{n_ratings} * rating - {rating_sum}"
    return expr(f"if(abs({scaled}) > 1e-12 * abs({rating_sum}), {scaled}, 0)")


def user_similarities(
    matrix: RatingMatrix,
    min_shared: int = MIN_SHARED,
    involving: DataFrame | None = None,
    limits: OverlapThresholds = OverlapThresholds(),
    placed: bool = False,
    communities: DataFrame | None = None,
) -> DataFrame:
    """Return n_shared and similarity, where defined, for each pair with user_id < neighbor_id.

    If ``involving`` (materialized, distinct user_id) is given, compute only those users' pairs.
    ``placed`` may add a ``community`` column, which speeds up downstream predictions. See
    ``pairwise_cosines`` for ``placed`` and ``communities`` (here with user_id and community).
    """
    row_communities = (
        None
        if communities is None
        else communities.selectExpr("user_id AS id", "community")
    )
    options = {"limits": limits, "placed": placed, "communities": row_communities}
    if involving is None:
        return _to_canonical_pairs(
            pairwise_cosines(_user_cells(matrix), min_shared, **options), WEIGHT_KEY
        )
    # distinct() lets the optimizer eliminate this join wherever the flag is unused.
    flags = (
        involving.selectExpr("user_id AS id")
        .distinct()
        .withColumn("involved", lit(True))
    )
    cells = _user_cells(matrix).join(flags, "id", "left")
    cosines = pairwise_cosines(cells, min_shared, wanted=col("involved"), **options)
    # Only hubs produce unrequested pairs, so skip the filter if there are none.
    if cells.filter(col("size") > limits.hub_above).isEmpty():
        return _to_canonical_pairs(cosines, WEIGHT_KEY)
    return pairs_involving(_to_canonical_pairs(cosines, WEIGHT_KEY), involving)


def user_communities(
    matrix: RatingMatrix, min_shared: int = MIN_SHARED
) -> DataFrame | None:
    """Precompute ``communities`` for repeated ``user_similarities`` calls on similar ratings."""
    communities = find_row_communities(_user_cells(matrix), min_shared)
    return (
        None if communities is None else communities.withColumnRenamed("id", "user_id")
    )


def candidate_neighbors(
    matrix: RatingMatrix,
    k: int = N_NEAREST,
    min_shared: int = MIN_SHARED,
    limits: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the ``user_similarities`` rows likely to be in some user's top ``k``.

    Candidates are selected before pairs are shuffled, by similarity excluding the most popular
    movies. Later lookups and ranking therefore scale with the number of users rather than pairs.
    """
    n_candidates = math.ceil(_CANDIDATES_PER_NEIGHBOR * k)
    cosines = pairwise_cosines(
        _user_cells(matrix), min_shared, limits=limits, shortlist=n_candidates
    )
    return _to_canonical_pairs(cosines, WEIGHT_KEY)


def movie_similarities(
    matrix: RatingMatrix,
    min_shared: int = MIN_SHARED,
    limits: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the adjusted cosine similarity, where defined, of each unordered movie pair."""
    cells = matrix.train.selectExpr(
        "movie_id AS id", "user_id AS feature", "deviation AS value"
    )
    sizes = materialize(cells.groupBy("id").agg(count("*").alias("size")))
    cells = materialize(cells.join(sizes, "id"))
    return _to_canonical_pairs(
        pairwise_cosines(cells, min_shared, limits=limits), MOVIE_PAIR
    )


def symmetrize_pairs(pairs: DataFrame, key: list[str] = WEIGHT_KEY) -> DataFrame:
    """Emit each pair in both directions, in a single pass."""
    first, second = key
    reversed_pair = struct(col(second).alias(first), col(first).alias(second))
    value_cols = [name for name in pairs.columns if name not in key]
    return pairs.select(
        inline(array(struct(first, second), reversed_pair)), *value_cols
    )


def to_directed_weights(similarities: DataFrame) -> DataFrame:
    """Convert user similarities to the directed weights used for prediction."""
    return symmetrize_pairs(similarities).withColumnRenamed("similarity", "weight")


def nearest(
    similarities: DataFrame, k: int = N_NEAREST, key: list[str] = WEIGHT_KEY
) -> DataFrame:
    """Return each ID's ``k`` nearest neighbors, ranked, using only positive similarities."""
    rounded_similarity = round_to_nine_decimals(col("similarity"))
    candidates = symmetrize_pairs(similarities.filter(rounded_similarity > 0), key)
    return top_k_per_group(candidates, key[0], [rounded_similarity.desc(), key[1]], k)


def pairs_involving(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Filter to pairs with at least one member in ``users``, which must be unique by user_id."""
    for key_col in WEIGHT_KEY:
        flags = users.select(
            col("user_id").alias(key_col), lit(True).alias(f"has_{key_col}")
        )
        pairs = pairs.join(flags, key_col, "left").select(
            *pairs.columns, f"has_{key_col}"
        )
    return pairs.filter("has_user_id OR has_neighbor_id").drop(
        "has_user_id", "has_neighbor_id"
    )


def co_ratings(matrix: RatingMatrix, user_pairs: DataFrame) -> DataFrame:
    """Return one row per given user pair and co-rated movie, with both users' deviations."""
    return _join_co_ratings(
        user_pairs, matrix.train.select(*RATING_KEY, "deviation"), "deviation"
    )


def pair_similarities(
    matrix: RatingMatrix, user_pairs: DataFrame, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Add n_shared and similarity to materialized, distinct user pairs, defaulting to 0."""
    canonical_key = {"low": least(*WEIGHT_KEY), "high": greatest(*WEIGHT_KEY)}
    keyed_pairs = user_pairs.withColumns(canonical_key)
    distinct_pairs = keyed_pairs.select(*canonical_key).distinct().toDF(*WEIGHT_KEY)
    co_rated = _join_co_ratings(distinct_pairs, _scaled_ratings(matrix), "scaled")
    similarities = _aggregate_similarity(co_rated, min_shared).withColumnsRenamed(
        dict(zip(WEIGHT_KEY, canonical_key))
    )
    return _fill_missing_similarity(
        keyed_pairs.join(similarities, list(canonical_key), "left").drop(*canonical_key)
    )


def dense_rows(
    matrix: RatingMatrix, users: DataFrame, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return dense rows of the user-user matrix, including zeros, for a small set of users.

    Each selected user is paired with every other user, so the output size is their product.
    """
    selected_users = materialize(
        matrix.users.join(users, "user_id", "left_semi").select("user_id")
    )
    user_side, neighbor_side = _self_join_sides(_scaled_ratings(matrix), "scaled")
    co_rated = materialize(user_side.join(selected_users, "user_id")).join(
        neighbor_side, "movie_id"
    )
    grid = _dense_grid(selected_users, matrix.users)
    return _fill_missing_similarity(
        grid.join(_aggregate_similarity(co_rated, min_shared), WEIGHT_KEY, "left")
    )


def _dense_grid(selected_users: DataFrame, all_users: DataFrame) -> DataFrame:
    """Build dense row keys by replicating bounded blocks of selected users to each salt bucket."""
    n_buckets = lit(fan_out_partitions(all_users))
    n_blocks = lit(max(1, math.ceil(selected_users.count() / _DENSE_BLOCK_SIZE)))
    blocks = (
        selected_users.groupBy(assign_salt("user_id", n_blocks))
        .agg(collect_list("user_id").alias("user_ids"))
        .withColumn("share", explode_salts(n_buckets))
    )
    return (
        all_users.selectExpr("user_id AS neighbor_id")
        .withColumn("share", assign_salt("neighbor_id", n_buckets))
        .join(blocks, "share")
        .select(explode("user_ids").alias("user_id"), "neighbor_id")
        .filter("user_id != neighbor_id")
    )


def _user_cells(matrix: RatingMatrix) -> DataFrame:
    scaled = scaled_deviation("n_ratings", "rating_sum")
    cells = matrix.train.select("user_id", "movie_id", "n_ratings", scaled)
    return cells.toDF("id", "feature", "size", "value")


def _scaled_ratings(matrix: RatingMatrix) -> DataFrame:
    return _user_cells(matrix).drop("size").toDF("user_id", "movie_id", "scaled")


def _to_canonical_pairs(cosines: DataFrame, key: list[str]) -> DataFrame:
    return cosines.select(
        least("id", "other_id").alias(key[0]),
        greatest("id", "other_id").alias(key[1]),
        *cosines.drop("id", "other_id").columns,
    )


def _self_join_sides(ratings: DataFrame, value_col: str) -> tuple[DataFrame, DataFrame]:
    user_side = ratings.withColumnRenamed(value_col, f"user_{value_col}")
    return user_side, ratings.withColumnsRenamed(
        {"user_id": "neighbor_id", value_col: f"neighbor_{value_col}"}
    )


def _join_co_ratings(
    user_pairs: DataFrame, ratings: DataFrame, value_col: str
) -> DataFrame:
    user_side, neighbor_side = _self_join_sides(ratings, value_col)
    return join_on_shared_values(
        user_pairs.select(WEIGHT_KEY), user_side, neighbor_side, "movie_id"
    )


def _aggregate_similarity(co_rated: DataFrame, min_shared: int) -> DataFrame:
    sums = co_rated.groupBy(WEIGHT_KEY).agg(
        *cosine_sums("user_scaled", "neighbor_scaled")
    )
    return sums.select(*WEIGHT_KEY, "n_shared", cosine(min_shared).alias("similarity"))


def _fill_missing_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.fillna(0, ["n_shared", "similarity"])
