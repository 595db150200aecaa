"""Tests for history replay and sessionization, checked against a plain Python reference."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import unix_micros

from reelkin.jobs.audience import publish_next_movies
from reelkin.plans.common import table_paths
from tests.helpers import as_dict, assert_close, write_data_dir
from tests.samples import BASE_TIMESTAMP

HALF_HOUR_MICROS = 1_800_000_000


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that a hot key spans multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def history() -> list[tuple]:
    """Return (user, movie, rating, microsecond offset) rows with ties, updates and a hot user."""
    rng = random.Random(8)
    offsets = [
        0,
        1,
        HALF_HOUR_MICROS + 1,
        2 * HALF_HOUR_MICROS + 2,
        3 * HALF_HOUR_MICROS,
        9 * HALF_HOUR_MICROS,
        10 * HALF_HOUR_MICROS,
    ]
    users = [0] * 8 + [*range(1, 8)]
    return [
        (rng.choice(users), rng.randrange(14), rng.randint(1, 10) / 2, offset)
        for offset in rng.choices(offsets, k=220)
    ]


def write_timeline_data_dir(path, **tables) -> str:
    ratings = [
        (*row[:3], BASE_TIMESTAMP + timedelta(microseconds=row[3])) for row in history()
    ]
    return write_data_dir(
        path / "data", ratings=[*ratings, (0, 99, None, BASE_TIMESTAMP)], **tables
    )


def micros_since_base(col_name: str):
    return (unix_micros(col_name) - int(BASE_TIMESTAMP.timestamp()) * 10**6).alias(
        col_name
    )


def test_sessions_split_on_gaps_over_30_minutes(
    spark, tmp_path, any_group_size, many_ranges
):
    sessions = []
    for user, ts, movie in sorted(
        {(user, ts, movie) for user, movie, _, ts in history()}
    ):
        if (
            not sessions
            or sessions[-1][-1][0] != user
            or ts - sessions[-1][-1][1] > HALF_HOUR_MICROS
        ):
            sessions.append([])
        sessions[-1].append((user, ts, movie))
    transitions = Counter(
        (a[2], b[2])
        for session in sessions
        for a, b in pairwise(session)
        if a[2] != b[2]
    )
    expected = {}
    for movie in {src for src, _ in transitions}:
        next_movies = sorted(
            (-n, dst) for (src, dst), n in transitions.items() if src == movie
        )
        for rank, (neg_count, dst) in enumerate(next_movies[:3], start=1):
            expected[movie, rank] = (
                dst,
                -neg_count,
                neg_count / sum(n for n, _ in next_movies),
            )

    actual_df = publish_next_movies(
        spark,
        *table_paths(write_timeline_data_dir(tmp_path), "ratings"),
        f"{tmp_path}/out",
        3,
    )

    assert_close(as_dict(actual_df, 2), expected)
    sessions_df = spark.read.parquet(f"{tmp_path}/out/sessions")
    bounds_df = sessions_df.select(
        "user_id",
        micros_since_base("started_at"),
        micros_since_base("ended_at"),
        "n_events",
    )
    assert as_dict(bounds_df, 2) == {
        session[0][:2]: (session[-1][1], len(session)) for session in sessions
    }
