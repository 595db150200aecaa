"""Top-N recommendations from neighbour-based predictions, with exposure and ranking metrics."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.functions.salting import salt_bucket_count, assign_salt
from reelkin.functions.stars import round_to_nine_decimals, weighted_estimate
from reelkin.operators import grouping
from reelkin.operators.grouping import GroupingSpec, top_k_per_group
from reelkin.operators.joins import join_on_shared_values, join_tiled
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.operators.prediction import weighted_sums
from reelkin.sources.workspace import materialize

LIST_LENGTH = 10
LIKED_FROM = 4.0

HISTORY_BLOCK = 256
LONG_HISTORY = 5_000


def recommend(
    matrix: RatingMatrix,
    weights: DataFrame,
    n: int = LIST_LENGTH,
    block_size: int = HISTORY_BLOCK,
    long_history: int = LONG_HISTORY,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies.

    The columns are user_id, rank, movie_id, prediction and n_neighbors. Only movies rated by a
    neighbour are candidates, so the cost scales with the weights rather than the catalogue size.
    Ties are broken by more neighbours, then by lower movie id.

    Neighbours' rating histories are shuffled to each user's partition and ranked there. The user's
    own history is included with a null weight to exclude already rated movies. Histories of hubs
    (neighbours with over ``long_history`` ratings) are pruned to what can affect the result.
    """
    rating_counts = matrix.users.selectExpr("user_id AS neighbor_id", "n_ratings")
    neighbor_edges = matrix.attach_mean(weights.select(*WEIGHT_KEY, "weight")).join(
        rating_counts, "neighbor_id"
    )
    self_edges = matrix.users.selectExpr(
        "user_id", "user_id AS neighbor_id", "n_ratings"
    )
    edges = materialize(
        neighbor_edges.unionByName(self_edges, allowMissingColumns=True)
    )
    hubs = edges.filter(f"weight IS NOT NULL AND n_ratings > {long_history}")
    if hubs.isEmpty():
        return _top_n_candidates(_full_history_terms(matrix, edges, block_size), n)

    hubs = materialize(hubs)
    unaffected = materialize(edges.join(hubs, "user_id", "left_anti"))
    non_hub_edges = edges.join(hubs, "user_id", "left_semi").join(
        hubs, WEIGHT_KEY, "left_anti"
    )
    terms = materialize(
        _full_history_terms(matrix, materialize(non_hub_edges), block_size)
    )
    with_hubs = _top_n_candidates(
        terms.unionByName(_pruned_hub_terms(matrix, hubs, terms, n)), n
    )
    without_hubs = _top_n_candidates(
        _full_history_terms(matrix, unaffected, block_size), n
    )
    return without_hubs.unionByName(with_hubs)


def compute_exposure(ratings: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return how often each rated movie is rated, recommended and ranked first, and mean rank."""
    rater_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_raters"))
    exposure = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_recommended"),
        count_if(col("rank") == 1).alias("n_first"),
        avg("rank").alias("mean_rank"),
    )
    return rater_counts.join(exposure, "movie_id", "left").fillna(
        0, ["n_recommended", "n_first"]
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at ``n`` for every user who has a relevant movie."""
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_relevant", lit(n)).cast("int"))
    return (
        relevant.join(recommendations.filter(col("rank") <= n), RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("rank").alias("n_hits"),
            coalesce(F.sum(1 / log2(col("rank") + 1)), lit(0.0)).alias("gain"),
        )
        .select(
            "user_id",
            "n_relevant",
            "n_hits",
            (col("n_hits") / n).alias(f"precision_at_{n}"),
            (col("n_hits") / col("n_relevant")).alias(f"recall_at_{n}"),
            (col("gain") / ideal_dcg).alias(f"ndcg_at_{n}"),
        )
    )


def _top_n_candidates(terms: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` movies, excluding those already rated (null-weight terms)."""
    numerator, weight_sum = weighted_sums()
    candidates = (
        terms.groupBy(RATING_KEY)
        .agg(
            F.max("user_mean").alias("user_mean"),
            count("*").alias("n_neighbors"),
            numerator.alias("numerator"),
            weight_sum.alias("weight_sum"),
            expr("bool_or(weight IS NULL) AS rated"),
        )
        .filter("NOT rated")
        .select(*RATING_KEY, weighted_estimate().alias("prediction"), "n_neighbors")
    )
    order = [
        round_to_nine_decimals(col("prediction")).desc(),
        desc("n_neighbors"),
        "movie_id",
    ]
    return top_k_per_group(candidates, "user_id", order, n).select(
        "user_id", "rank", "movie_id", "prediction", "n_neighbors"
    )


def _full_history_terms(
    matrix: RatingMatrix, edges: DataFrame, block_size: int
) -> DataFrame:
    """Return one term per user-neighbour edge and rating by that neighbour.

    Histories are shuffled as arrays of about ``block_size`` ratings, each joined to salt buckets of
    about as many users. The arrays are exploded after repartitioning by user, or directly after the
    join if that repartitioning would overload a task.
    """
    n_blocks = salt_bucket_count(col("n_ratings"), block_size)
    n_partitions = max(map(fan_out_partitions, (matrix.train, edges)))
    n_salts = salt_bucket_count(count("*"), block_size).alias("n_lanes")
    salt_counts = materialize(edges.groupBy("neighbor_id").agg(n_salts))
    histories = (
        matrix.train.withColumnRenamed("user_id", "neighbor_id")
        .groupBy("neighbor_id", assign_salt("movie_id", n_blocks).alias("block"))
        .agg(collect_list(struct("movie_id", "deviation")).alias("history"))
        .selectExpr(
            "*", "history.movie_id AS movie_ids", "history.deviation AS deviations"
        )
        .join(salt_counts, "neighbor_id")
    )
    salted_edges = edges.join(salt_counts, "neighbor_id").withColumns(
        {"lane": assign_salt("user_id", col("n_lanes")), "n_blocks": n_blocks}
    )
    joined = join_tiled(salted_edges, histories, "neighbor_id", n_partitions)
    term_counts = edges.groupBy("user_id").agg(F.sum("n_ratings").alias("load"))
    if term_counts.filter(col("load") > grouping.HOT_GROUP_SIZE).isEmpty():
        joined = joined.repartition(n_partitions, "user_id")
    terms = joined.selectExpr("*", "posexplode(movie_ids) AS (place, movie_id)")
    return terms.selectExpr(
        *RATING_KEY, "user_mean", "weight", "deviations[place] AS deviation"
    )


def _pruned_hub_terms(
    matrix: RatingMatrix, hubs: DataFrame, other_terms: DataFrame, n: int
) -> DataFrame:
    """Return the terms from each user's hub neighbours that can affect the top ``n``.

    All movies that appear in ``other_terms`` are kept. Movies rated only by hubs tie if each hub
    rated them identically, so only the lowest ids in each tie group (``level``) can be recommended.
    Tie groups are computed once for all users with the same set of hubs (``panel``).
    """
    history = matrix.train.selectExpr(
        "user_id AS neighbor_id", "movie_id", "rating", "deviation"
    )
    hub_set_hash = bit_xor(xxhash64("neighbor_id")).alias("panel")
    hub_sets = materialize(hubs.groupBy("user_id").agg(hub_set_hash))
    members = materialize(
        hubs.join(hub_sets, "user_id").select("panel", "neighbor_id").distinct()
    )
    history = materialize(history.join(members, "neighbor_id", "left_semi"))

    tie_key = ["panel", "level"]
    ratings_hash = bit_xor(xxhash64("neighbor_id", "rating")).alias("level")
    hub_movies = (
        members.join(history, "neighbor_id")
        .groupBy("panel", "movie_id")
        .agg(ratings_hash)
    )
    by_tie_group = GroupingSpec(tuple(tie_key), has_hot_group=True)
    hub_movies = materialize(
        by_tie_group.with_position(materialize(hub_movies), "movie_id")
    )
    group_sizes = materialize(hub_movies.groupBy(tie_key).agg(count("*").alias("size")))

    other_pairs = other_terms.select(RATING_KEY).distinct()
    overlap = materialize(
        other_pairs.join(hub_sets, "user_id").join(hub_movies, ["panel", "movie_id"])
    )
    n_to_keep = least(zeroifnull("count") + n, "size")
    top_per_group = (
        hub_sets.join(group_sizes, "panel")
        .join(overlap.groupBy("user_id", "level").count(), ["user_id", "level"], "left")
        .withColumn("position", explode(sequence(lit(0), n_to_keep - 1)))
        .join(hub_movies, [*tie_key, "position"])
    )
    candidates = overlap.select(RATING_KEY).union(top_per_group.select(RATING_KEY))
    candidates = materialize(candidates.distinct())
    return join_on_shared_values(candidates, hubs, history, "neighbor_id").select(
        other_terms.columns
    )
