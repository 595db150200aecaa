"""Tests that streaming jobs produce the same tables regardless of batching or interruptions."""

import os
import time

import numpy as np
import pytest

from reelkin.operators.cleaning import distinct_pairs
from reelkin.operators.presets import NeighborRule
from reelkin.plans import streams_sql
from reelkin.plans.common import table_paths, table
from reelkin.sources import versions
from reelkin.sources.buckets import BucketedTable
from reelkin.sources.loaders import QUARANTINE_SCHEMA
from reelkin.sources.tables import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    WEIGHTS_SCHEMA,
)
from reelkin.sources.versions import VersionedTable
from reelkin.streaming import frozen
from reelkin.streaming.monitoring import track_daily_error, track_movie_activity
from reelkin.streaming.ratings import ingest_rating_files, track_user_means
from reelkin.streaming.serving import answer_requests
from tests.helpers import (
    as_dict,
    assert_same_rows,
    to_rating_rows,
    make_df,
    run_sql,
    write_lines,
    write_parquet_rows,
)
from tests.samples import make_edge_case_tables

# Stream name -> (job, static tables, streaming source table, last table committed per batch).
STREAMS = {
    "ingest": (ingest_rating_files, [], "rating_lines", "store"),
    "means": (track_user_means, ["ratings"], "rating_feed", "store"),
    "answers": (
        answer_requests,
        ["ratings", "neighbor_weights"],
        "probe_pairs",
        "predictions",
    ),
    "errors": (
        track_daily_error,
        ["ratings", "neighbor_weights"],
        "rating_feed",
        "seen_events",
    ),
    "activity": (track_movie_activity, [], "rating_feed", "seen_events"),
}
EXPECTED_SQL = {
    "ingest": streams_sql.STREAM_RATING_FILE_INGEST,
    "means": streams_sql.STREAM_USER_MEANS,
    "answers": streams_sql.STREAM_PROBE_PREDICTIONS,
    "errors": streams_sql.STREAM_DAILY_ERROR,
    "activity": streams_sql.STREAM_MOVIE_ACTIVITY,
}


@pytest.fixture(scope="module")
def power_cuts():
    """Yield a set of version path prefixes; add one to fail its next commit at the final step."""
    failing_prefixes = set()
    write_text = versions.write_text

    def flaky_write_text(spark, path, text):
        for prefix in list(failing_prefixes):
            if path.startswith(prefix):
                failing_prefixes.remove(prefix)
                raise OSError("power cut")
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versions, "write_text", flaky_write_text)
        yield failing_prefixes


def test_text_ingest_keeps_latest_rating_and_quarantines_bad_lines(spark, tmp_path):
    # The incomplete line is synthetic test data.
    write_lines(
        tmp_path / "in/a.csv",
        ["userId,movieId,rating,timestamp", "1,1,4.0,200", "1,2,,5"],
    )
    ingest_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_lines(tmp_path / "in/b.csv", ["1,1,5.0,100", "1,2,1.5,1"])

    current_df = ingest_rating_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert as_dict(current_df.drop("rated_at"), 2) == {(1, 1): 4.0, (1, 2): 1.5}
    quarantine_df = VersionedTable(
        spark, str(tmp_path / "out/quarantine"), QUARANTINE_SCHEMA
    ).read()
    assert as_dict(quarantine_df.drop("file_name"), 1) == {
        3: ("missing rating", "1,2,,5")
    }


def test_predictions_match_sql_for_users_with_many_neighbors(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(frozen, "LONG_LIST", 3)
    input_paths = table_paths(awkward_dir, "ratings", "neighbor_weights")
    model = frozen.FrozenModel(spark, *input_paths, NeighborRule.SIGNED)
    predictions_df = model.predict(
        distinct_pairs(table(spark, awkward_dir, "probe_pairs"))
    )
    expected = run_sql(awkward_dir, EXPECTED_SQL["answers"])
    assert_same_rows(predictions_df.select(expected.column_names), expected)


def test_hot_user_and_hot_movie_predictions_read_smaller_join_side(
    spark, tmp_path, monkeypatch
):
    hot_movie, hot_user, n_users = -1, 0, 3_000
    ratings = {
        (u, m): 2.0 if m == hot_movie else 4.0
        for u in range(n_users)
        for m in (hot_movie, u // 2)
    }
    weight_rows = [(hot_user, u, 0.5) for u in range(1, n_users)] + [(1, 8, 0.5)]
    ratings_path = write_parquet_rows(
        tmp_path / "ratings.parquet", to_rating_rows(ratings), RATINGS_SCHEMA
    )
    weights_path = write_parquet_rows(
        tmp_path / "weights.parquet", weight_rows, WEIGHTS_SCHEMA
    )
    model = frozen.FrozenModel(spark, ratings_path, weights_path, NeighborRule.SIGNED)
    original_near = BucketedTable.near
    n_rows_read = []

    def spy_near(bucketed_table, keys_df):
        n_rows_read.append(original_near(bucketed_table, keys_df).count())
        return original_near(bucketed_table, keys_df)

    monkeypatch.setattr(BucketedTable, "near", spy_near)
    monkeypatch.delattr(BucketedTable, "read")
    predictions_df = model.predict(
        make_df(
            spark, [(hot_user, 70), (hot_user, 10**6), (1, hot_movie)], PAIRS_SCHEMA
        )
    )

    actual = as_dict(
        predictions_df.select("user_id", "movie_id", "n_neighbors", "prediction"), 2
    )
    assert actual == {
        (hot_user, 70): (2, 4.0),
        (hot_user, 10**6): (0, 3.0),
        (1, hot_movie): (1, 2.0),
    }
    assert max(n_rows_read) == 2
