"""Tests for integer k-means and Orchard's search against a brute-force reference."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.clustering import fit_centroids, with_inertia
from reelkin.llm.orchard import NeighborLists, to_exact_integers
from tests.helpers import make_df
from tests.llm.corpora import sort_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(
    rows: list[tuple], n_clusters: int, rounds: int
) -> tuple[list, list]:
    def hash_sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    points = [
        (i, [math.floor(1024 * x) for x in vector])
        for i, vector in sorted(rows, key=hash_sort_key)
    ]
    centroids = [point for _, point in points[:n_clusters]]
    for _ in range(rounds):
        labels = [nearest(point, centroids)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(coords) // len(members) for coords in zip(*members)
            ]
    assignments = [(vec_id, *nearest(point, centroids)) for vec_id, point in points]
    inertias = [
        sum(d for _, c, d in assignments if c == cluster)
        for cluster in range(len(centroids))
    ]
    return centroids, [(*row, inertias[row[1]], sum(inertias)) for row in assignments]


def assert_matches_reference(
    spark, valid_rows: list, invalid_rows: list, n_clusters: int
) -> None:
    df = make_df(spark, valid_rows + invalid_rows, SCHEMA).repartition(3)
    df = df.selectExpr("*", "'theirs' AS cluster", "'theirs' AS distance")
    centroids = fit_centroids(df, n_clusters, dimensions=3, rounds=4)
    expected_centroids, expected_rows = reference_k_means(
        valid_rows, n_clusters, rounds=4
    )
    assert centroids.vectors == expected_centroids
    assert sort_rows(with_inertia(centroids.assign(df)).collect()) == sort_rows(
        expected_rows
    )


@pytest.mark.parametrize("n_rows", [0, 3, 300])
def test_clusters_match_reference(spark, n_rows):
    grid_vectors = np.random.default_rng(0).integers(-3, 4, (200, 3)) / 7
    duplicate_rows = [(1_000 + n // 2, [-0.5, 0.25, 0.0]) for n in range(99)]
    valid_rows = [
        (None, [0.1] * 3),
        *duplicate_rows,
        *enumerate(grid_vectors.tolist()),
    ][:n_rows]
    invalid_rows = [
        (2_000, None),
        (2_001, [1.0, None, 1.0]),
        (2_002, [math.nan] * 3),
        (2_003, []),
    ]
    invalid_rows += [
        (2_004, [0.0, -math.inf, 0.0]),
        (2_005, [1.0] * 2),
        (2_006, [1.0] * 4),
    ]
    assert_matches_reference(spark, valid_rows, invalid_rows[:n_rows], n_clusters=8)


def test_large_magnitude_vectors_are_clustered(spark):
    rows = [(1, [3e6, 0.0, 0.0]), (2, [-1e20, 1.0, 0.0]), (3, [0.5, 0.0, 0.0])]
    assert_matches_reference(spark, rows, [], n_clusters=3)


POINTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=12
)


@settings(deadline=None)
@given(POINTS, POINTS, st.sampled_from([1, 2**28, 2**70]))
def test_search_returns_nearest_centroid_with_lowest_index(points, centroids, scale):
    points, centroids = (
        [[x * scale for x in p] for p in vectors] for vectors in (points, centroids)
    )
    matrix = to_exact_integers(np.array(points, dtype=object))
    clusters, distances, _ = NeighborLists(centroids).nearest(matrix)
    assert list(zip(clusters, distances)) == [
        nearest(point, centroids) for point in points
    ]


def test_search_prunes_most_centroids_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-10_000, 10_000, (400, 3))
    points = centroids.repeat(5, axis=0) + rng.integers(-50, 50, (2_000, 3))
    clusters, _, n_computed = NeighborLists(centroids.tolist()).nearest(points)
    assert np.array_equal(clusters, np.arange(400).repeat(5))
    assert n_computed < len(points) * len(centroids) / 8
