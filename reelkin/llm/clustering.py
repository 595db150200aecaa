"""K-means clustering of embeddings in integer arithmetic, so results don't depend on partitioning.

Each iteration is one scan. Every task finds its vectors' nearest centroids with Orchard's algorithm
and pre-aggregates the vectors by cluster, so only partial sums are shuffled, however skewed the
clusters are. Only the centroids, whose number is a parameter, are collected or sent to the tasks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, forall, lit, sha2, size

from reelkin.functions.arrow import Batches, map_batches, to_matrix
from reelkin.llm.corpus import stage
from reelkin.llm.orchard import NeighborLists, to_exact_integers

SCALE = 1024

_SUM_TYPE = pa.decimal128(38)


@dataclass(frozen=True)
class Centroids:
    """Centroids indexed by cluster id, with each component x quantized to ``floor(scale * x)``."""

    vectors: list[list[int]]
    dimensions: int
    scale: int = SCALE

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return each valid row's vec_id, nearest ``cluster`` and squared centroid ``distance``.

        Ties go to the lower cluster id. Rows are validated as in ``fit_centroids``, and need not be
        the training rows. Overflow is an error only if the distance itself exceeds 64 bits.
        """
        kernel = partial(_assign_clusters, self.vectors, self.dimensions, self.scale)
        valid_rows = _usable(embeddings, self.dimensions)
        return map_batches(
            valid_rows, kernel, "vec_id bigint, cluster int, distance bigint"
        )


def fit_centroids(
    embeddings: DataFrame,
    n_clusters: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = SCALE,
) -> Centroids:
    """Run k-means on the rows whose ``embedding`` has ``dimensions`` components, all finite.

    The initial centroids are the vectors with the lowest SHA-256 of ``seed:vec_id``; null ids sort
    last, and ties are broken by vector. Each iteration sets a centroid to the floor of its
    cluster's mean, and leaves it unchanged if the cluster is empty. Duplicate rows all count. With
    fewer rows than clusters there is one centroid per row, so none for an empty table. Other
    columns are ignored.
    """
    vectors = stage(_usable(embeddings, dimensions))
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = vectors.orderBy(sort_key.asc_nulls_last(), "embedding").take(
        n_clusters
    )
    centroids = [[math.floor(scale * x) for x in row.embedding] for row in initial_rows]
    for _ in range(rounds if centroids else 0):
        previous = centroids
        centroids = _update_centroids(vectors, centroids, scale)
        if centroids == previous:
            break
    return Centroids(centroids, dimensions, scale)


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``: the per-cluster and overall sums of ``distance``."""
    assignments = stage(assignments)
    totals = dict(assignments.groupBy("cluster").agg(F.sum("distance")).collect())
    inertias = [totals.get(cluster, 0) for cluster in range(max(totals, default=0) + 1)]
    return assignments.select(
        "*",
        lit(inertias).cast("array<bigint>")[col("cluster")].alias("cluster_inertia"),
        lit(sum(inertias)).cast("bigint").alias("inertia"),
    )


def _usable(embeddings: DataFrame, dimensions: int) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = embeddings.filter((size("embedding") == dimensions) & is_finite)
    return valid_rows.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _update_centroids(
    vectors: DataFrame, centroids: list[list[int]], scale: int
) -> list[list[int]]:
    schema = "cluster bigint, axis bigint, n bigint, total decimal(38, 0)"
    sums = map_batches(
        vectors.select("embedding"), partial(_sum_by_cluster, centroids, scale), schema
    )
    totals = sums.groupBy("cluster", "axis").agg(F.sum("n"), F.sum("total"))
    updated = [list(centroid) for centroid in centroids]
    for cluster, axis, n, total in totals.collect():
        updated[cluster][axis] = int(total) // n
    return updated


def _quantize_embeddings(
    batch: pa.RecordBatch, dimensions: int, scale: int
) -> np.ndarray:
    return to_exact_integers(
        np.floor(to_matrix(batch["embedding"], dimensions).astype(float) * scale)
    )


def _sum_by_cluster(
    centroids: list[list[int]], scale: int, batches: Batches
) -> Batches:
    index = NeighborLists(centroids)
    shape = np.shape(centroids)
    counts = np.zeros(len(centroids), dtype=np.int64)
    totals = np.zeros(shape, dtype=object)
    for batch in batches:
        points = _quantize_embeddings(batch, shape[1], scale)
        clusters, _, _ = index.nearest(points)
        sums = np.zeros(shape, dtype=points.dtype)
        np.add.at(sums, clusters, points)
        counts += np.bincount(clusters, minlength=len(centroids))
        totals += sums
    cluster, axis = np.nonzero(np.broadcast_to(counts[:, None], shape))
    total = pa.array(totals[cluster, axis].tolist(), _SUM_TYPE)
    yield pa.record_batch(
        {"cluster": cluster, "axis": axis, "n": counts[cluster], "total": total}
    )


def _assign_clusters(
    centroids: list[list[int]], dimensions: int, scale: int, batches: Batches
) -> Batches:
    index = NeighborLists(centroids) if centroids else None
    for batch in batches:
        if index is None:
            raise ValueError("These centroids were fitted to an empty table.")
        clusters, distances, _ = index.nearest(
            _quantize_embeddings(batch, dimensions, scale)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": clusters.astype(np.int32),
                "distance": distances.astype(np.int64),
            }
        )
