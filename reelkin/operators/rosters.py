"""Look up neighbours' ratings within communities, without shuffling one row per lookup.

Each community is collected into one row holding its members' ratings and the movies to predict for
them. A user belongs to one community, and the community size bounds the ratings in its row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.similarity import symmetrize_pairs


def intra_community_terms(
    matrix: RatingMatrix, weights: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return one row per (user, movie) pair and same-community neighbour who rated the movie.

    ``weights`` must be materialized and symmetric, with ``community`` set if both users share one
    and null otherwise. The caller must bound the pairs per user. Each pair's rows are colocated.
    """
    intra_community = weights.filter("community IS NOT NULL")
    value_cols = [
        name for name in weights.columns if name not in (*WEIGHT_KEY, "community")
    ]
    communities = _collect_community_members(
        matrix, intra_community.select("user_id", "community").distinct(), pairs
    )
    user_expr, neighbor_expr = (
        f"people[int(array_position(ids, {name})) - 1]" for name in WEIGHT_KEY
    )
    member_pairs = (
        intra_community.filter("user_id < neighbor_id")
        .join(communities, "community")
        .selectExpr(f"{user_expr} AS own", f"{neighbor_expr} AS other", *value_cols)
    )
    return (
        symmetrize_pairs(member_pairs, ["own", "other"])
        .withColumn("movie_id", explode("own.asked"))
        .withColumn("place", expr("int(array_position(other.movies, movie_id)) - 1"))
        .filter("place >= 0")
        .selectExpr(
            "own.user_id AS user_id",
            "movie_id",
            "other.user_id AS neighbor_id",
            *value_cols,
            "get(other.ratings, place) - other.user_mean AS deviation",
        )
    )


def _collect_community_members(
    matrix: RatingMatrix, members: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Collect each community into parallel arrays of member structs (``people``) and ``ids``."""
    member_expr = "struct(user_id, user_mean, asked, rated.movie_id AS movies, rated.rating AS ratings)"
    return (
        matrix.train.select(*RATING_KEY, "rating", "user_mean")
        .unionByName(pairs, allowMissingColumns=True)
        .join(members, "user_id")
        .groupBy("user_id", "community")
        .agg(
            F.max("user_mean").alias("user_mean"),
            expr("collect_list(if(rating IS NULL, movie_id, NULL)) AS asked"),
            expr(
                "collect_list(if(rating IS NULL, NULL, struct(movie_id, rating))) AS rated"
            ),
        )
        .groupBy("community")
        .agg(expr(f"collect_list({member_expr}) AS people"))
        .withColumn("ids", col("people.user_id"))
    )
