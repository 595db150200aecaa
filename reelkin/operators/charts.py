"""A global movie ranking that also covers cold-start users with no ratings or neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, count, count_if, lit

from reelkin.columns import RATING_KEY
from reelkin.functions.stars import round_to_nine_decimals
from reelkin.operators.grouping import GroupingSpec
from reelkin.operators.recommendation import LIST_LENGTH
from reelkin.sources.workspace import materialize

DAMPING = 5.0


def build_movie_chart(ratings: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Rank movies by damped mean rating, returning a 1-based chart_position, n_ratings and score.

    ``ratings`` must be materialized and deduplicated. The score is a Bayesian average that adds
    ``damping`` pseudo-ratings at the global mean, so a single five-star rating cannot rank first.
    Ties are broken by higher rating count, then by lower id.
    """
    prior = damping * ratings.agg(avg("rating")).scalar()
    totals = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), F.sum("rating")
    )
    score = (totals[2] + prior) / (col("n_ratings") + damping)
    scored = materialize(totals.select("movie_id", "n_ratings", score.alias("score")))
    sort_keys = {
        "by_score": -round_to_nine_decimals(col("score")),
        "by_count": -col("n_ratings"),
    }
    single_group = scored.withColumns({"chart": lit(0), **sort_keys})
    ranked = GroupingSpec(("chart",), has_hot_group=True).with_position(
        single_group, *sort_keys, "movie_id"
    )
    return ranked.selectExpr(
        "movie_id", "position + 1 AS chart_position", "n_ratings", "score"
    )


def top_unrated_movies(
    chart: DataFrame, ratings: DataFrame, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` chart rows that each user has not rated, with their rank.

    All three inputs must be materialized, and ``users`` must be distinct. Positions are computed
    without scanning the chart per user: a user's k-th unrated movie is at position k plus the
    number of their rated movies that have fewer than k unrated movies above them.
    """
    user_ratings = ratings.select(RATING_KEY).join(users, "user_id", "left_semi")
    rated = materialize(
        user_ratings.join(chart, "movie_id").select("user_id", "chart_position")
    )
    gaps = (
        GroupingSpec.of(rated, "user_id")
        .with_position(rated, "chart_position")
        .selectExpr("user_id", "chart_position - 1 - position AS n_unrated_above")
        .filter(col("n_unrated_above") < n)
        .unionByName(users, allowMissingColumns=True)
    )
    positions = array(
        *(k + count_if(col("n_unrated_above") < k) for k in range(1, n + 1))
    )
    user_positions = materialize(gaps.groupBy("user_id").agg(positions.alias("places")))
    max_position = user_positions.agg(F.max(array_max("places"))).scalar()
    return (
        user_positions.selectExpr(
            "user_id", "posexplode(places) AS (index, chart_position)"
        )
        .join(
            materialize(chart.filter(col("chart_position") <= max_position)),
            "chart_position",
        )
        .selectExpr("user_id", "index + 1 AS rank", *chart.columns)
    )
