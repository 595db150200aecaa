"""A static neighbour model that serves predictions to streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from reelkin.columns import WEIGHT_KEY
from reelkin.jobs.inputs import read_neighbor_model
from reelkin.operators.grouping import has_large_group
from reelkin.operators.joins import LONG_LIST
from reelkin.operators.prediction import estimate, raters
from reelkin.operators.presets import NeighborRule
from reelkin.session import run_concurrently
from reelkin.sources.buckets import BucketedTable
from reelkin.sources.workspace import materialize, new_scratch_path

_USER = ["user_id"]
_MOVIE = ["movie_id"]
_RATER = ["neighbor_id", "movie_id"]


class FrozenModel:
    """Means, weights and ratings, profiled and bucketed once so batches read only what they need.

    Each (user, movie) pair is joined to the user's neighbours and then to their ratings, which
    avoids scanning every rater of a popular movie. If the user is a hot key (over ``LONG_LIST``
    neighbours) and the movie has fewer raters than the user has neighbours, the pair is joined to
    the raters and then to their weights. The tables for that join order are written only if a hot
    user exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        ratings_path: str,
        weights_path: str,
        rule: NeighborRule,
    ):
        matrix, weights = read_neighbor_model(spark, ratings_path, weights_path, rule)
        means = matrix.users.select("user_id", "user_mean")
        ratings = raters(matrix)
        self._has_busy_user, self._means, self._neighbors, self._ratings = (
            run_concurrently(
                spark,
                partial(has_large_group, weights, _USER, LONG_LIST),
                partial(_write_bucketed, means, _USER),
                partial(_write_bucketed, weights, _USER),
                partial(_write_bucketed, ratings, _RATER),
            )
        )
        if self._has_busy_user:
            neighbor_counts = weights.groupBy(_USER).agg(count("*").alias("n_listed"))
            hot_users = materialize(neighbor_counts.filter(col("n_listed") > LONG_LIST))
            rater_counts = ratings.groupBy(_MOVIE).agg(count("*").alias("n_raters"))
            self._busy, self._audiences, self._raters, self._weights = run_concurrently(
                spark,
                partial(_write_bucketed, hot_users, _USER),
                partial(_write_bucketed, rater_counts, _MOVIE),
                partial(_write_bucketed, ratings, _MOVIE),
                partial(
                    _write_bucketed,
                    weights.join(hot_users, _USER, "left_semi"),
                    WEIGHT_KEY,
                ),
            )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict ratings for materialized, distinct ``pairs``, skipping users with no ratings."""
        targets, terms = run_concurrently(
            pairs.sparkSession,
            partial(_lookup_join, pairs, self._means),
            partial(self._terms, pairs),
        )
        return estimate(targets, terms)

    def _terms(self, pairs: DataFrame) -> DataFrame:
        if not self._has_busy_user:
            return _two_hop_lookup(pairs, self._neighbors, self._ratings)
        flagged_pairs = materialize(
            pairs.join(self._busy.near(pairs), _USER, "left")
            .join(self._audiences.near(pairs), _MOVIE)
            .select(*pairs.columns, expr("(n_raters < n_listed) IS TRUE AS by_raters"))
        )
        neighbor_terms, rater_terms = run_concurrently(
            pairs.sparkSession,
            partial(
                _two_hop_lookup,
                flagged_pairs.filter("NOT by_raters"),
                self._neighbors,
                self._ratings,
            ),
            partial(
                _two_hop_lookup,
                flagged_pairs.filter("by_raters"),
                self._raters,
                self._weights,
            ),
        )
        return neighbor_terms.unionByName(rater_terms).drop("by_raters")


def _write_bucketed(rows: DataFrame, keys: list[str]) -> BucketedTable:
    return BucketedTable.write(rows, new_scratch_path(rows.sparkSession), keys)


def _lookup_join(wanted: DataFrame, table: BucketedTable) -> DataFrame:
    return wanted.join(table.near(wanted), list(table.keys))


def _two_hop_lookup(
    pairs: DataFrame, listed: BucketedTable, looked_up: BucketedTable
) -> DataFrame:
    return _lookup_join(materialize(_lookup_join(pairs, listed)), looked_up)
