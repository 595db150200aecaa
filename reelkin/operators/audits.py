"""Data quality checks to run on the inputs before relying on a model built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.functions.stars import round_to_nine_decimals
from reelkin.operators.cleaning import distinct_pairs, is_complete, is_finite
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.prediction import predict
from reelkin.operators.presets import STRONG_WEIGHT, WEIGHT_FLOOR, NeighborRule
from reelkin.operators.similarity import pair_similarities
from reelkin.operators.tallies import aggregate_per_label, count_outcomes, total
from reelkin.session import run_concurrently
from reelkin.sources.formats import MALFORMED, STATUSES
from reelkin.sources.workspace import materialize

COVERAGE_OUTCOMES = (
    "unknown_user",
    "unrated",
    "unknown_movie",
    "no_neighbor",
    "supported",
)
SIMILARITY_BANDS = ("none", "negative", "zero", "weak", "moderate", "strong")
WEIGHT_TOLERANCE = 1e-9


def count_lines_by_status(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's parsed lines by status and report its first malformed line number."""
    status = col("status")
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(status == name).alias(f"n_{name}") for name in STATUSES),
        F.min(when(status == MALFORMED, col("line_no"))).alias("first_malformed_line"),
    )


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Summarize the size, density and skew of a rating matrix in one row, using a single scan.

    ``n_co_ratings`` is the number of rows that a naive self-join on ``movie_id`` would produce.
    """
    marginals = ratings.groupingSets([["user_id"], ["movie_id"]], *RATING_KEY).agg(
        count("*").alias("n"), F.sum("rating").alias("rating_sum")
    )
    is_user = col("user_id").isNotNull()
    is_movie = col("movie_id").isNotNull()
    n_users = count_if(is_user)
    n_movies = count_if(is_movie)
    n_ratings = total("n", is_user)

    def max_count(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("n"))), lit(0))

    return marginals.withColumn("n_pairs", expr("n * (n - 1) DIV 2")).agg(
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        n_ratings.alias("n_ratings"),
        try_divide(n_ratings, n_users.cast("double") * n_movies).alias("density"),
        try_divide(total("rating_sum", is_user), n_ratings).alias("mean_rating"),
        max_count(is_user).alias("max_user_ratings"),
        max_count(is_movie).alias("max_movie_ratings"),
        total("n_pairs", is_movie).alias("n_co_ratings"),
    )


def audit_weights(raw_weights: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row counting a weight table's invalid rows and the anomalies in its valid pairs."""
    kind = (
        when(~is_complete([*WEIGHT_KEY, "weight"]), "null")
        .when(~is_finite(col("weight")), "not_finite")
        .when(col("user_id") == col("neighbor_id"), "self")
        .otherwise("usable")
    )
    grouped = raw_weights.groupBy(kind.alias("kind"), *WEIGHT_KEY).agg(
        count("*").alias("n"),
        F.max("weight").alias("weight"),
        F.min("weight").alias("lowest"),
    )
    pairs, known_users = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(grouped),
        lambda: materialize(
            ratings.select("user_id", lit(True).alias("known")).distinct()
        ),
    )
    is_valid = col("kind") == "usable"
    reversed_pairs = pairs.filter(is_valid).select("neighbor_id", "user_id", "weight")
    pair_checks = {
        "n_pairs": lit(True),
        "n_conflicting": col("weight") != col("lowest"),
        "n_out_of_range": F.abs("weight") > 1,
        "n_one_way": col("reverse").isNull(),
        "n_asymmetric": F.abs(col("weight") - col("reverse")) > WEIGHT_TOLERANCE,
        "n_unknown_user": col("user_known").isNull() | col("neighbor_known").isNull(),
    }
    return (
        pairs.join(reversed_pairs.toDF(*WEIGHT_KEY, "reverse"), WEIGHT_KEY, "left")
        .join(known_users.toDF("user_id", "user_known"), "user_id", "left")
        .join(known_users.toDF("neighbor_id", "neighbor_known"), "neighbor_id", "left")
        .agg(
            total("n").alias("n_rows"),
            *(
                total("n", col("kind") == name).alias(f"n_{name}")
                for name in ("null", "not_finite", "self", "usable")
            ),
            *(
                count_if(is_valid & check).alias(name)
                for name, check in pair_checks.items()
            ),
        )
    )


def measure_weight_drift(matrix: RatingMatrix, weights: DataFrame) -> DataFrame:
    """Compare stored weights with current similarities, flagging pairs that cross the weight floor."""
    crosses_floor = NeighborRule.POSITIVE.accepts(
        "weight"
    ) != NeighborRule.POSITIVE.accepts("similarity")
    return pair_similarities(matrix, weights).withColumn("crosses_floor", crosses_floor)


def count_neighbors(matrix: RatingMatrix, weights: DataFrame) -> DataFrame:
    """Count each user's neighbours under each rule, considering only users who have ratings."""
    rule_conditions = {f"n_{rule}": rule.accepts() for rule in NeighborRule}
    known_neighbors = matrix.users.select(col("user_id").alias("neighbor_id"))
    neighbor_counts = (
        weights.join(known_neighbors, "neighbor_id", "left_semi")
        .groupBy("user_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in rule_conditions.items()
            )
        )
    )
    users = matrix.users.select("user_id", "n_ratings")
    return users.join(neighbor_counts, "user_id", "left").fillna(
        0, list(rule_conditions)
    )


def count_similarity_bands(matrix: RatingMatrix, similarities: DataFrame) -> DataFrame:
    """Count the cells of the dense user-user matrix in bands defined by the neighbour thresholds.

    Pairs without a similarity are counted by subtraction, so the dense matrix is never built.
    """
    n_users = matrix.users.count()
    n_cells = lit(n_users * (n_users - 1))
    similarity = round_to_nine_decimals(col("similarity"))
    band = (
        when(similarity < 0, "negative")
        .when(similarity == 0, "zero")
        .when(similarity < WEIGHT_FLOOR, "weak")
        .when(similarity <= STRONG_WEIGHT, "moderate")
        .otherwise("strong")
    )
    counts = similarities.groupBy(band.alias("band")).agg((2 * count("*")).alias("n"))

    def build_metrics(name: str) -> list[Column]:
        n_pairs = (
            n_cells - total("n") if name == "none" else total("n", col("band") == name)
        )
        return [n_pairs.alias("n_pairs"), try_divide(n_pairs, n_cells).alias("share")]

    return aggregate_per_label(counts, "band", SIMILARITY_BANDS, build_metrics)


def measure_coverage(
    matrix: RatingMatrix, weights: DataFrame, holdout_pairs: DataFrame
) -> DataFrame:
    """Count the holdout pairs that get a neighbour-based score, and break down the rest by reason."""
    movies = materialize(
        matrix.train.select("movie_id", lit(True).alias("trained")).distinct()
    )
    outcome = (
        when(col("user_mean").isNull(), "unknown_user")
        .when(col("rating").isNull(), "unrated")
        .when(col("trained").isNull(), "unknown_movie")
        .when(col("n_neighbors") == 0, "no_neighbor")
        .otherwise("supported")
    )
    scored = predict(matrix, weights, matrix.scorable).select(
        *RATING_KEY, "rating", "n_neighbors"
    )
    outcomes = (
        matrix.attach_mean(distinct_pairs(holdout_pairs), keep_unknown=True)
        .join(scored, RATING_KEY, "left")
        .join(movies, "movie_id", "left")
        .select("user_id", outcome.alias("outcome"), lit(1).alias("n_pairs"))
    )
    return count_outcomes(outcomes, COVERAGE_OUTCOMES, "n_pairs")
