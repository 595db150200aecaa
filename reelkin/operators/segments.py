"""Audience segmentation: k-means over all users' taste vectors, with no empty clusters.

Each iteration is one scan. Tasks pre-aggregate users by nearest centroid, so only one row per task
and segment is shuffled, even if most users have the same vector. Only initialization uses a sample.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, xxhash64

from reelkin.functions.arrow import Batches, map_batches, to_lists, to_matrix

N_SEGMENTS = 20

_SAMPLES_PER_SEGMENT = 100
_SAMPLE_ITERATIONS = 20
_ROUNDING_TOLERANCE_PER_USER = 1e-24
_PARTIAL_STATS_SCHEMA = (
    "segment bigint, n bigint, total array<double>, error double, "
    "reach double, farthest array<double>"
)


@dataclass(frozen=True)
class Segments:
    """The result of one k-means iteration, which assigns each user to the nearest input centroid.

    ``anchors`` are the input centroids and ``centres`` are the updated ones (the segment means).
    ``error`` is the sum of squared distances to the input centroids. ``outlier`` is the vector
    farthest from its input centroid, or None if every vector equals one.
    """

    anchors: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    error: float
    outlier: list[float] | None

    @classmethod
    def around(cls, vectors: DataFrame, anchors: np.ndarray) -> Self:
        """Run one k-means iteration over the materialized ``taste`` column."""
        partial_stats = map_batches(
            vectors.select("taste"),
            partial(_compute_partial_stats, anchors),
            _PARTIAL_STATS_SCHEMA,
        )
        means = (F.sum(col("total")[i]) / F.sum("n") for i in range(anchors.shape[1]))
        stats = partial_stats.groupBy("segment").agg(
            F.sum("n"),
            array(*means),
            F.sum("error"),
            F.max(struct("reach", "farthest")),
        )
        sizes = np.zeros(len(anchors), dtype=np.int64)
        centres = anchors.copy()
        labels, counts, means, errors, outliers = map(list, zip(*stats.collect()))
        sizes[labels], centres[labels] = counts, means
        max_error, farthest = max(outliers)
        return cls(
            anchors, sizes, centres, sum(errors), farthest if max_error else None
        )

    @property
    def spread(self) -> float:
        """The within-cluster sum of squared distances to the updated centroids (inertia)."""
        squared_shifts = np.square(self.centres - self.anchors).sum(axis=1)
        return self.error - float(self.sizes @ squared_shifts)

    def without_empty(self, vectors: DataFrame) -> Self:
        """Reseed empty segments with outliers, one at a time, and drop any that remain empty.

        A reseeded segment always keeps its outlier, so this takes at most one pass per segment.
        """
        segments = self
        while not segments.sizes.all() and segments.outlier is not None:
            anchors = segments.anchors.copy()
            anchors[segments.sizes.argmin()] = segments.outlier
            segments = self.around(vectors, anchors)
        if segments.sizes.all():
            return segments
        return self.around(vectors, segments.anchors[segments.sizes > 0])

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each row's ``segment`` and its Euclidean ``distance`` to that segment's centre."""
        new_cols = {
            "segment": lit(None).cast("int"),
            "distance": lit(None).cast("double"),
        }
        kernel = partial(_assign_segments, self.anchors, self.centres)
        return map_batches(vectors, kernel, vectors.withColumns(new_cols).schema)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment, with its n_users and centre."""
        labels = np.arange(len(self.sizes), dtype=np.int32)
        columns = {
            "segment": labels,
            "n_users": self.sizes,
            "centre": to_lists(self.centres),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_segments(
    vectors: DataFrame,
    n_segments: int = N_SEGMENTS,
    tolerance: float = 0.001,
    seed: int = 0,
) -> Segments:
    """Cluster materialized (user_id, taste) rows into ``n_segments`` segments.

    If there are fewer distinct vectors than that, each gets its own segment. Iteration stops once
    reassigning users to the nearest centre would reduce ``spread`` by at most the fraction
    ``tolerance``. Convergence is checked on all users, for the segments that are returned.
    """
    if n_segments < 1 or tolerance <= 0:
        raise ValueError("The number of segments and the tolerance must be positive.")
    shuffled = vectors.orderBy(xxhash64(lit(seed), "user_id")).select("taste")
    sample = np.array(
        [vector for (vector,) in shuffled.take(_SAMPLES_PER_SEGMENT * n_segments)]
    )
    if not len(sample):
        return Segments(
            np.empty((0, 0)), np.empty(0, dtype=np.int64), np.empty((0, 0)), 0.0, None
        )
    updated = Segments.around(vectors, _init_centroids(sample, n_segments, seed))
    while True:
        segments = updated.without_empty(vectors)
        updated = Segments.around(vectors, segments.centres)
        rounding_tolerance = _ROUNDING_TOLERANCE_PER_USER * segments.sizes.sum()
        if (
            segments.spread - updated.error
            <= tolerance * segments.spread + rounding_tolerance
        ):
            return segments


def _init_centroids(sample: np.ndarray, n_segments: int, seed: int) -> np.ndarray:
    """Run k-means on the sample with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    centroids = sample[:1].copy()
    while len(centroids) < n_segments:
        _, errors = _nearest_centroid(sample, centroids)
        probabilities = errors / errors.sum() if errors.any() else None
        centroids = np.vstack([centroids, rng.choice(sample, p=probabilities)])
    for _ in range(_SAMPLE_ITERATIONS):
        labels, _ = _nearest_centroid(sample, centroids)
        for label in np.unique(labels):
            centroids[label] = sample[labels == label].mean(axis=0)
    return centroids


def _nearest_centroid(
    points: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Subtract directly: a matrix product loses the precision to separate near-identical vectors.
    errors = np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in anchors]
    )
    return errors.argmin(axis=0), errors.min(axis=0)


def _compute_partial_stats(anchors: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        points = to_matrix(batch["taste"], anchors.shape[1])
        labels, errors = _nearest_centroid(points, anchors)
        groups = (
            (s, points[labels == s], errors[labels == s]) for s in np.unique(labels)
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "segment": label,
                    "n": len(members),
                    "total": members.sum(axis=0),
                    "error": member_errors.sum(),
                    "reach": member_errors.max(),
                    "farthest": members[member_errors.argmax()],
                }
                for label, members, member_errors in groups
            ]
        )


def _assign_segments(
    anchors: np.ndarray, centres: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        points = to_matrix(batch["taste"], anchors.shape[1])
        labels, _ = _nearest_centroid(points, anchors)
        distances = np.linalg.norm(points - centres[labels], axis=1)
        assigned = batch.append_column("segment", pa.array(labels, pa.int32()))
        yield assigned.append_column("distance", pa.array(distances))
