"""Explanations of factor-model predictions (Hu, Koren and Volinsky, ICDM 2008).

A user's least-squares vector is inverse(A) times the sum of rating * movie vector. A is symmetric,
so one solve per target, for inverse(A) times the target's movie vector, decomposes the prediction
into one dot product for each of the user's ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelkin.columns import RATING_KEY
from reelkin.functions.salting import salt_bucket_count, assign_salt
from reelkin.functions.vectors import dot
from reelkin.operators.equations import add_equations, equation_terms, with_solution
from reelkin.operators.factorization import FactorModel
from reelkin.operators.joins import join_tiled
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.sources.workspace import materialize

TILE_SIZE = 512


def explain(
    model: FactorModel, ratings: DataFrame, pairs: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per pair and rating by its user, with that rating's ``contribution``.

    ``pairs`` and ``ratings`` must be deduplicated. The contributions sum to the pair's unclamped
    ``prediction``. Movies without a factor vector are excluded. A user's pairs and ratings are
    joined in tiles of bounded size, however many there are of each.
    """
    n_factors = model.settings.n_factors
    vectors = model.movies.select("movie_id", "factors")
    targets = materialize(
        pairs.join(vectors.toDF("movie_id", "movie_factors"), "movie_id")
    )
    salt_counts = targets.groupBy("user_id").agg(
        salt_bucket_count(count("*"), tile_size).alias("n_lanes")
    )
    salt_counts = materialize(salt_counts)
    user_ratings = ratings.select(*RATING_KEY, "rating").join(
        salt_counts, "user_id", "left_semi"
    )
    rated = materialize(user_ratings.join(vectors, "movie_id"))
    users = materialize(
        add_equations(equation_terms(rated, "user_id", n_factors), "user_id", n_factors)
        .join(salt_counts, "user_id")
        .withColumn("n_blocks", salt_bucket_count(col("n_ratings"), tile_size))
    )
    systems = targets.join(users, "user_id")
    solved = with_solution(
        systems, n_factors, model.settings.penalty, right_side="movie_factors"
    )
    salted_targets = solved.select(
        *targets.columns,
        "factors",
        "n_blocks",
        dot("factors", "moments", n_factors).alias("prediction"),
        assign_salt("movie_id", col("n_lanes")).alias("lane"),
    )
    # Few users need more than one tile, so this table is small and the join avoids shuffling histories.
    multi_tile_users = users.filter("n_lanes > 1 OR n_blocks > 1").select(
        "user_id", "n_lanes", "n_blocks"
    )
    histories = (
        rated.withColumnsRenamed(
            {"movie_id": "rated_movie_id", "factors": "rated_factors"}
        )
        .join(materialize(multi_tile_users), "user_id", "left")
        .fillna(1, ["n_lanes", "n_blocks"])
        .withColumn("block", assign_salt("rated_movie_id", col("n_blocks")))
        .drop("n_blocks")
    )
    return join_tiled(
        salted_targets, histories, "user_id", fan_out_partitions(rated)
    ).select(
        *RATING_KEY,
        *("rated_movie_id", "rating", "movie_factors", "rated_factors"),
        (col("rating") * dot("factors", "rated_factors", n_factors)).alias(
            "contribution"
        ),
        "prediction",
    )
