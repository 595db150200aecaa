"""Recommendations and nearest users from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelkin.columns import RATING_KEY
from reelkin.functions.bitmaps import bloom_prefilter
from reelkin.functions.vectors import unit_vector
from reelkin.operators.factorization import FactorModel
from reelkin.operators.grouping import top_k_per_group
from reelkin.operators.vector_search import VectorIndex
from reelkin.session import run_concurrently
from reelkin.sources.workspace import materialize


def recommend_top_movies(
    model: FactorModel, users: DataFrame, rated: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring movies for each known user, excluding pairs in ``rated``.

    Columns: user_id, rank, movie_id, score.
    """
    items = model.movies.select("movie_id", "factors").toDF("item_id", "vector")
    query_users = model.users.join(users, "user_id", "left_semi").select(
        "user_id", "factors"
    )
    rated_pairs = rated.select(RATING_KEY)
    index, queries, excluded = run_concurrently(
        users.sparkSession,
        lambda: VectorIndex.of(items, model.settings.n_factors),
        lambda: materialize(query_users.toDF("query_id", "vector")),
        lambda: materialize(rated_pairs.toDF("query_id", "item_id")),
    )
    return index.search(queries, n, excluded).toDF(
        "user_id", "rank", "movie_id", "score"
    )


def nearest_users(model: FactorModel, users: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other users for each known user, by cosine similarity.

    Columns: user_id, rank, neighbor_id, similarity (0 for a zero vector).
    """
    n_factors = model.settings.n_factors
    user_vectors = model.users.select(
        "user_id", unit_vector("factors", n_factors).alias("vector")
    )
    # Users with identical ratings have identical vectors and always tie. A query needs at most k of
    # them besides the query user, so keep only k + 1 per vector.
    hashed = user_vectors.withColumn("taste", xxhash64("vector"))
    candidates = top_k_per_group(hashed, "taste", ["user_id"], k + 1).select(
        user_vectors.columns
    )
    query_users = bloom_prefilter(user_vectors, users.select("user_id")).join(
        users, "user_id", "left_semi"
    )
    index, queries = run_concurrently(
        users.sparkSession,
        lambda: VectorIndex.of(
            materialize(candidates.toDF("item_id", "vector")), n_factors
        ),
        lambda: materialize(query_users.toDF("query_id", "vector")),
    )
    self_pairs = queries.select("query_id", col("query_id").alias("item_id"))
    return index.search(queries, k, self_pairs).toDF(
        "user_id", "rank", "neighbor_id", "similarity"
    )
