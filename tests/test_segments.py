"""Tests for taste segments, recomputing centroids and both error bounds from the output tables."""

import numpy as np
import pytest

from reelkin.jobs.audience import segment_users
from reelkin.operators.segments import Segments, fit_segments
from reelkin.plans.audience import taste_segments
from reelkin.plans.common_sql import current
from tests.helpers import assert_same_rows, make_df, run_sql


def make_taste_vectors_df(spark, vectors):
    rows = enumerate(np.asarray(vectors, dtype=float).tolist())
    return make_df(spark, rows, "user_id bigint, taste array<double>").repartition(3)


def verify_and_get_centroids(users_df) -> np.ndarray:
    """Check segment IDs, distances, and the variance and convergence bounds; return centroids."""
    rows = users_df["taste", "segment", "distance"].collect()
    tastes, segments, distances = map(np.array, zip(*rows))
    assert set(segments) == set(range(segments.max() + 1))
    centroids = np.array(
        [tastes[segments == s].mean(axis=0) for s in range(segments.max() + 1)]
    )
    sq_distances = np.square(tastes[:, None] - centroids).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(tastes)), segments]
    assert distances == pytest.approx(np.sqrt(assigned_sq_distances), abs=1e-9)
    assert (
        assigned_sq_distances.sum()
        <= 0.65 * np.square(tastes - tastes.mean(axis=0)).sum() + 1e-20
    )
    assert sq_distances.min(axis=1).sum() >= 0.999 * assigned_sq_distances.sum() - 1e-20
    return centroids


def test_taste_segments_includes_every_user_with_ratings(spark, awkward_dir):
    users_df = taste_segments(spark, awkward_dir)
    counts_sql = f"WITH {current()} SELECT user_id, count(*) AS n_ratings FROM kept GROUP BY user_id"
    assert_same_rows(users_df["user_id", "n_ratings"], run_sql(awkward_dir, counts_sql))
    expected_dtypes = {"taste": "array<double>", "segment": "int", "distance": "double"}
    assert users_df.dtypes[2:] == list(expected_dtypes.items())
    assert len(verify_and_get_centroids(users_df)) == 20


def test_rare_vectors_missed_by_sampling_get_own_segments(spark):
    rare_vectors = [[0.0, 0.0], [0.0, 1.0], [1.0, 1e-12], [-1.0, 0.0]]
    tastes_df = make_taste_vectors_df(spark, [[1.0, 0.0]] * 30_000 + rare_vectors)
    assert (
        len(verify_and_get_centroids(fit_segments(tastes_df, 6).assign(tastes_df))) == 5
    )


def test_empty_segment_is_reseeded_with_farthest_vector(spark):
    tastes_df = make_taste_vectors_df(spark, [[0.0], [1.0], [2.0], [9.0]])
    segments = Segments.around(tastes_df, np.array([[1.0], [100.0]]))
    assert segments.sizes.tolist() == [4, 0] and segments.spread == pytest.approx(50)
    assert segments.without_empty(tastes_df).centres.tolist() == [[1.0], [9.0]]


def test_empty_input_produces_no_segments(spark):
    tastes_df = make_taste_vectors_df(spark, [])
    segments = fit_segments(tastes_df)
    assert segments.assign(tastes_df).isEmpty() and segments.table(spark).isEmpty()
