"""Neighbour-based rating prediction (Resnick et al., CSCW 1994).

A prediction is the user's mean plus ``sum(weight * deviation) / sum(|weight|)`` over the neighbours
who have rated the movie.

Weights are directed, from user_id to neighbor_id, one row per pair. The caller must filter them by
the neighbour rule and materialize them, as they are read twice. Targets are distinct (user, movie)
pairs with their user_mean, such as ``matrix.scorable`` or the result of ``matrix.attach_mean``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.functions.stars import weighted_estimate
from reelkin.operators.cleaning import distinct_users
from reelkin.operators.grouping import has_large_group
from reelkin.operators.joins import LONG_LIST, join_on_shared_values
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.presets import POSITIVE, WEIGHT_FLOOR, Preset
from reelkin.operators.rosters import intra_community_terms
from reelkin.operators.similarity import (
    MOVIE_PAIR,
    N_NEAREST,
    to_directed_weights,
    symmetrize_pairs,
    nearest,
    user_similarities,
)
from reelkin.sources.workspace import materialize

# Floating-point tolerance. Movie similarities are sums of inexact deviations, so one that equals
# the threshold may be computed as up to this much below it.
_SUMMATION_NOISE = 1e-12


def fit_weights(
    matrix: RatingMatrix,
    preset: Preset = POSITIVE,
    targets: DataFrame | None = None,
    communities: DataFrame | None = None,
) -> DataFrame:
    """Compute and materialize neighbour weights from the ratings, using the given preset.

    If ``targets`` is given, pairs in which neither user has a target are skipped. Weights are
    assigned to communities (``communities``, if given); see ``placed`` in ``user_similarities``.
    """
    users = None if targets is None else materialize(distinct_users(targets))
    similarities = user_similarities(
        matrix, preset.min_shared, involving=users, placed=True, communities=communities
    )
    accepted = similarities.filter(preset.rule.accepts("similarity")).drop("n_shared")
    return to_directed_weights(materialize(accepted))


def fit_knn_weights(matrix: RatingMatrix, k: int = N_NEAREST) -> DataFrame:
    """Compute and materialize the weight and rank of each user's ``k`` nearest neighbours."""
    neighbors = nearest(user_similarities(matrix), k)
    return materialize(
        neighbors.select(*WEIGHT_KEY, col("similarity").alias("weight"), "rank")
    )


def raters(matrix: RatingMatrix) -> DataFrame:
    """Return the training ratings keyed by neighbour: neighbor_id, movie_id, deviation."""
    return matrix.train.selectExpr("user_id AS neighbor_id", "movie_id", "deviation")


def neighbor_terms(
    matrix: RatingMatrix,
    weights: DataFrame,
    pairs: DataFrame,
    sift: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Return one row per pair and neighbour who rated its movie, with weight and deviation.

    ``sift`` enables the Bloom filter in ``join_on_shared_values``, which helps when users have many
    neighbours. ``gather`` rebalances the join output to colocate each pair's rows. Weights with a
    ``community`` (from ``placed=True`` similarities) look up ratings in that community's member
    array, so only the remaining weights need the join.
    """
    pairs = pairs.select(RATING_KEY)

    def join_ratings(edges: DataFrame, sift: bool) -> DataFrame:
        terms = join_on_shared_values(
            pairs, edges, raters(matrix), "neighbor_id", sift=sift
        )
        return terms.hint("rebalance", *RATING_KEY) if gather else terms

    if "community" not in weights.columns or has_large_group(
        pairs, ["user_id"], LONG_LIST
    ):
        return join_ratings(weights.drop("community"), sift)
    # Inter-community weights mostly belong to highly active users, who also have the most pairs.
    inter_community = weights.filter("community IS NULL").drop("community")
    return join_ratings(inter_community, sift=True).unionByName(
        intra_community_terms(matrix, weights, pairs)
    )


def weighted_sums(weight: Column | None = None) -> tuple[Column, Column]:
    """Return the numerator and weight sum aggregates. Both are null if there are no terms."""
    weight = col("weight") if weight is None else weight
    return F.sum(weight * col("deviation")), F.sum(F.abs(weight))


def aggregate_per_target(
    targets: DataFrame, terms: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each target's terms, keeping targets that have no terms.

    The targets are unioned with the terms before aggregating, which avoids an outer join.
    """
    passthrough_cols = [name for name in targets.columns if name not in RATING_KEY]
    combined = terms.drop(*passthrough_cols).unionByName(
        targets.withColumn("is_target", lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy(RATING_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ["is_target", *passthrough_cols]),
            *aggregates,
        )
        .filter("is_target")
        .drop("is_target")
    )


def estimate(targets: DataFrame, terms: DataFrame) -> DataFrame:
    """Add n_neighbors, numerator, weight_sum and prediction to the targets, from their terms."""
    numerator, weight_sum = weighted_sums()
    sums = aggregate_per_target(
        targets,
        terms,
        count("deviation").alias("n_neighbors"),
        zeroifnull(numerator).alias("numerator"),
        zeroifnull(weight_sum).alias("weight_sum"),
    )
    return sums.withColumn("prediction", weighted_estimate())


def predict(matrix: RatingMatrix, weights: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``estimate`` columns to the targets. A null user_mean gives a null prediction."""
    return estimate(targets, neighbor_terms(matrix, weights, targets))


def with_contributions(terms: DataFrame) -> DataFrame:
    """Add each term's ``contribution`` to the prediction's offset from the user's mean."""
    terms = materialize(terms)
    totals = materialize(
        terms.groupBy(RATING_KEY).agg(F.sum(F.abs("weight")).alias("weight_sum"))
    )
    contribution = col("weight") * col("deviation") / col("weight_sum")
    return terms.join(totals, RATING_KEY).select(
        *RATING_KEY,
        "neighbor_id",
        "weight",
        "deviation",
        contribution.alias("contribution"),
    )


def predict_with_fallback(
    matrix: RatingMatrix, weights: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Predict a rating for every distinct pair, using the first available ``source``.

    The fallback order is neighbours, user mean, movie mean, then global mean.
    """
    movie_means = matrix.train.groupBy("movie_id").agg(
        avg("rating").alias("movie_mean")
    )
    global_mean = matrix.train.agg(avg("rating")).scalar()
    source = (
        when(col("user_mean").isNotNull() & (col("n_neighbors") > 0), "neighbors")
        .when(col("user_mean").isNotNull(), "user_mean")
        .when(col("movie_mean").isNotNull(), "movie_mean")
        .otherwise("global_mean")
    )
    targets = matrix.attach_mean(pairs, keep_unknown=True)
    return (
        estimate(targets, neighbor_terms(matrix, weights, pairs))
        .join(materialize(movie_means), "movie_id", "left")
        .select(
            *RATING_KEY,
            coalesce("prediction", "movie_mean", global_mean).alias("prediction"),
            source.alias("source"),
        )
    )


def predict_item_based(
    matrix: RatingMatrix,
    similarities: DataFrame,
    targets: DataFrame,
    floor: float = WEIGHT_FLOOR,
) -> DataFrame:
    """Like ``predict``, but use the user's own ratings of movies similar to the target movie."""
    similar = similarities.filter(col("similarity") >= floor - _SUMMATION_NOISE)
    undirected = materialize(
        similar.select(*MOVIE_PAIR, col("similarity").alias("weight"))
    )
    weights = symmetrize_pairs(undirected, MOVIE_PAIR)
    history = matrix.train.selectExpr(
        "user_id", "movie_id AS similar_movie_id", "deviation"
    )
    terms = join_on_shared_values(
        targets.select(RATING_KEY), history, weights, "similar_movie_id"
    )
    return estimate(targets, terms)
