"""Exact nearest-centroid search using sorted neighbour lists (Orchard, ICASSP 1991).

By the triangle inequality, if a point is at distance r from a centroid, any centroid more than 2r
from that one is farther from the point. The search scans the current centroid's neighbour list in
order of distance, switches to the list of any closer centroid it finds, and stops at the first
entry strictly beyond 2r.
"""

import numpy as np

_MAX_LONG = 2**63 - 1


class NeighborLists:
    """An index of integer centroids, each with a list of all centroids sorted by distance."""

    def __init__(self, centroids: list[list[int]]):
        self._centroids = to_exact_integers(np.array(centroids, dtype=object))
        pairwise_distances = np.stack(
            [
                _squared_distances(self._centroids, centroid)
                for centroid in self._centroids
            ]
        )
        self._neighbors = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbors, axis=1)
        self._axis = int(np.argmax(self._centroids.astype(float).var(axis=0)))
        self._along_axis = np.argsort(self._centroids[:, self._axis], kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the nearest centroids, their squared distances and the number of distances computed.

        ``points`` must come from ``to_exact_integers``. The search is vectorised over all points.
        Ties go to the lower centroid index, so entries at exactly twice the distance are visited.
        """
        n_centroids = len(self._centroids)
        active = np.arange(len(points))
        current = self._first_guess(points)
        best_distances = _squared_distances(points, self._centroids[current])
        cursors = np.zeros(len(points), dtype=np.int64)
        visited = np.zeros((len(points), n_centroids), dtype=bool)
        visited[active, current] = True
        while len(active):
            within_bound = (
                self._gaps[current[active], cursors[active]]
                <= 4 * best_distances[active]
            )
            active = active[within_bound]
            candidates = self._neighbors[current[active], cursors[active]]
            cursors[active] += 1

            is_unvisited = ~visited[active, candidates]
            rows = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[rows, candidates] = True
            distances = _squared_distances(points[rows], self._centroids[candidates])
            is_better = (distances < best_distances[rows]) | (
                (distances == best_distances[rows]) & (candidates < current[rows])
            )
            improved = rows[is_better]
            current[improved], best_distances[improved], cursors[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
            active = active[cursors[active] < n_centroids]
        return current, best_distances, int(visited.sum())

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's closest centroid along the axis with the highest centroid variance."""
        sorted_coords = self._centroids[self._along_axis, self._axis].astype(float)
        midpoints = (sorted_coords[:-1] + sorted_coords[1:]) / 2
        return self._along_axis[
            np.searchsorted(midpoints, points[:, self._axis].astype(float))
        ]


def to_exact_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast an integer-valued matrix to int64, or to Python ints if a distance could overflow."""
    max_abs = int(np.abs(matrix).max(initial=0))
    if 4 * matrix.shape[1] * (2 * max_abs) ** 2 <= _MAX_LONG:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return (differences * differences).sum(axis=1)
