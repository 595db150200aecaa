"""Sessionize rating histories and count movie-to-movie transitions within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, struct, unix_micros, when

from reelkin.operators.cleaning import filter_valid_ratings
from reelkin.operators.grouping import GroupingSpec, top_k_per_group
from reelkin.operators.recommendation import LIST_LENGTH
from reelkin.operators.timelines import with_preceding_aggregates
from reelkin.sources.workspace import materialize

SESSION_GAP_SECONDS = 1_800


def sessionize(
    raw_ratings: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return distinct (user, movie, timestamp) events with their session's ``started_at``.

    Each user's events are ordered by timestamp, then movie. A gap longer than ``max_gap_seconds``
    starts a new session. ``previous_movie_id`` is the preceding movie in the session, if any.
    """
    ratings = filter_valid_ratings(raw_ratings).drop("rating")
    order = ["rated_at", "movie_id"]
    by_user = GroupingSpec.of(ratings, "user_id")
    events = by_user.colocate(ratings).distinct()
    lagged = with_preceding_aggregates(
        events, by_user, order, maxima={"previous": struct(*order)}
    )
    gap_micros = unix_micros("rated_at") - unix_micros("previous.rated_at")
    is_same_session = gap_micros <= max_gap_seconds * 1_000_000
    session_start = when(is_same_session, None).otherwise(col("rated_at"))
    return with_preceding_aggregates(
        lagged, by_user, order, maxima={"last_opened_at": session_start}
    ).select(
        *events.columns,
        coalesce(session_start, "last_opened_at").alias("started_at"),
        when(is_same_session, col("previous.movie_id")).alias("previous_movie_id"),
    )


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate ``sessionize`` output per session: user_id, started_at, ended_at and n_events."""
    return events.groupBy("user_id", "started_at").agg(
        F.max("rated_at").alias("ended_at"), count("*").alias("n_events")
    )


def next_movies(events: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """For each movie, return the ``n`` other movies most often rated next in the same session.

    Ties are broken by lower id. ``share`` is relative to all transitions from the movie to another,
    including those outside the top ``n``.
    """
    transitions = events.selectExpr(
        "previous_movie_id AS movie_id", "movie_id AS next_movie_id"
    )
    by_transition = transitions.filter("movie_id != next_movie_id").groupBy(
        transitions.columns
    )
    counts = materialize(by_transition.agg(count("*").alias("n_steps")))
    totals = counts.groupBy("movie_id").agg(F.sum("n_steps").alias("n_from"))
    top_n = top_k_per_group(counts, "movie_id", [desc("n_steps"), "next_movie_id"], n)
    return top_n.join(totals, "movie_id").selectExpr(
        "movie_id", "rank", "next_movie_id", "n_steps", "n_steps / n_from AS share"
    )
