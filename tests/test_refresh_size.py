"""Tests that incremental similarity refreshes are correct and shuffle only affected rows."""

import pytest

from reelkin.columns import RATING_KEY
from reelkin.functions import bitmaps
from reelkin.jobs.similarity_store import diff_similarities_for_users
from reelkin.operators import matrix
from reelkin.operators.similarity import pairs_involving, user_similarities
from reelkin.sources.tables import PAIRS_SCHEMA, RATINGS_SCHEMA
from reelkin.sources.versions import VersionedTable
from reelkin.sources.workspace import materialize
from tests.helpers import (
    as_dict,
    assert_same_rows,
    to_rating_rows,
    make_df,
    make_rating_matrix,
)
from tests.samples import make_skewed_ratings
from tests.shuffles import count_shuffles, session_without_broadcast_joins

N_ROWS = 20_000


@pytest.mark.parametrize("n_words", [2**20, 1], ids=["fine sieve", "coarse sieve"])
def test_unaffected_user_pairs_are_not_shuffled_or_deleted(spark, monkeypatch, n_words):
    monkeypatch.setattr(bitmaps, "_SIEVE_WORDS", n_words)
    session = session_without_broadcast_joins(spark)
    existing_df = session.range(N_ROWS).selectExpr(
        "id user_id", "id + 1 neighbor_id", "0.5D similarity"
    )
    rows = [(4, 5, 0.5), (5, 6, 0.7), (5, 9, 0.1), (9, 10, 0.5)]
    recomputed_df = make_df(
        session, rows, "user_id bigint, neighbor_id bigint, similarity double"
    )

    with count_shuffles(spark) as shuffle_metrics:
        changes_df = diff_similarities_for_users(
            existing_df, recomputed_df, make_df(session, [(5,), (9,)], "user_id bigint")
        )
        actual = as_dict(changes_df.select("user_id", "neighbor_id", "change"), 2)

    assert actual == {(5, 6): "update", (5, 9): "insert", (8, 9): "delete"}
    assert 0 < shuffle_metrics.n_rows < N_ROWS / 3


def test_bulk_key_lookup_does_not_shuffle_table(spark, tmp_path):
    session = session_without_broadcast_joins(spark)
    df = session.range(N_ROWS).selectExpr("id user_id", "id % 7 movie_id")
    table = VersionedTable(session, str(tmp_path), PAIRS_SCHEMA, RATING_KEY)
    table.commit(df)
    lookup_keys_df = materialize(df.filter("user_id % 100 = 0"))

    with count_shuffles(spark) as shuffle_metrics:
        assert_same_rows(table.lookup(lookup_keys_df), lookup_keys_df)

    assert 0 < shuffle_metrics.n_rows < N_ROWS / 10


@pytest.mark.parametrize("reach", [0, 1_000], ids=["few users", "many users"])
def test_updated_ratings_replace_existing_ratings(spark, monkeypatch, reach):
    monkeypatch.setattr(matrix, "_RATINGS_AROUND_A_USER", reach)
    base_ratings = make_skewed_ratings(5)
    updates = {(0, 0): 0.5, (0, 1): 5, (7, 24): 1, (99, 0): 2}
    existing_df, updates_df = (
        make_df(spark, to_rating_rows(ratings), RATINGS_SCHEMA)
        for ratings in (base_ratings, updates)
    )
    users_df = make_df(spark, [(0,), (7,), (99,)], "user_id bigint")

    actual_df = user_similarities(
        matrix.RatingMatrix.around(existing_df, users_df, updates_df),
        involving=users_df,
    )

    all_similarities_df = user_similarities(
        make_rating_matrix(spark, base_ratings | updates)
    )
    assert_same_rows(actual_df, pairs_involving(all_similarities_df, users_df))
