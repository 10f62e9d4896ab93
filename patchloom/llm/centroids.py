"""The in-memory part of a posting-list index: balanced centroids and a proximity graph for searching them."""

import numpy as np

_SPLIT_STEPS = 6
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 32
# Number of nearest centroids considered for each allowed replica of a vector.
_CANDIDATES_PER_REPLICA = 2
_MAX_CELLS_PER_BATCH = 1 << 21
# Coordinates are clipped to this magnitude before computing distances, so that sums of squares cannot overflow.
_MAX_DISTANCE = 1e100


def _compute_balanced_means(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return the means of equal-sized clusters found by bisecting k-means. Sibling clusters are adjacent in the list."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[np.square(points - points[0]).sum(axis=1).argmax()] - points[0]
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _compute_balanced_means(low, num_clusters // 2) + _compute_balanced_means(
        high, num_clusters - num_clusters // 2
    )


def fit_balanced_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit between one and ``max_centroids`` centroids that evenly partition the sample's distinct points."""
    points = (
        np.unique(sample.clip(-_MAX_DISTANCE, _MAX_DISTANCE), axis=0)
        if len(sample)
        else np.zeros((1, 1))
    )
    return np.stack(
        _compute_balanced_means(points, max(1, min(max_centroids, len(points))))
    )


class CentroidGraph:
    """A nearest-neighbour graph over the output of :func:`fit_balanced_centroids`, with a few long-range links.

    Long-range links connect centroids at power-of-two offsets in split order, which keeps the graph strongly connected.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_centroids = len(centroids)
        offsets = 1 << np.arange(num_centroids.bit_length())
        long_links = (
            np.arange(num_centroids)[:, None] + np.append(offsets, -offsets)
        ) % num_centroids
        self._links = np.hstack(
            [self._nearest(self.centroids, _GRAPH_DEGREE + 1)[0], long_links]
        ).astype(np.int32)
        self._entries = np.unique(np.arange(_BEAM_WIDTH) * num_centroids // _BEAM_WIDTH)

    def _fitted(self, points: np.ndarray) -> np.ndarray:
        dim = self.centroids.shape[1]
        return np.pad(
            points[:, :dim], [(0, 0), (0, max(0, dim - points.shape[1]))]
        ).clip(-_MAX_DISTANCE, _MAX_DISTANCE)

    def _nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and squared distances of each point's ``k`` nearest centroids, nearest first."""
        center = np.median(self.centroids, axis=0)
        k = min(k, len(self.centroids))
        centroids = self.centroids - center
        ids = []
        sq_dists = []
        for batch in np.array_split(
            points - center, 1 + len(points) * len(centroids) // _MAX_CELLS_PER_BATCH
        ):
            pairwise = (
                np.square(batch).sum(axis=1)[:, None]
                + np.square(centroids).sum(axis=1)
                - 2 * batch @ centroids.T
            )
            top_k = np.argpartition(pairwise, k - 1, axis=1)[:, :k]
            ids.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(pairwise, top_k, 1).argsort(axis=1), 1
                )
            )
            sq_dists.append(np.take_along_axis(pairwise, ids[-1], 1).clip(0))
        return np.vstack(ids), np.vstack(sq_dists)

    def assign(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroids, nearest first, and a mask of the posting lists it is assigned to.

        Besides its nearest list, a point is replicated to lists whose centroid is at most ``boundary_ratio`` times as
        far, up to ``max_replicas`` in total. A centroid is skipped if it is much closer to an already assigned centroid
        than to the point, since a query that probes either list will also probe the other.
        """
        ids, sq_dists = self._nearest(
            self._fitted(points), _CANDIDATES_PER_REPLICA * max_replicas
        )
        assigned = sq_dists <= boundary_ratio**2 * sq_dists[:, :1]
        for rank in range(1, ids.shape[1]):
            assigned[:, rank] &= assigned[:, :rank].sum(axis=1) < max_replicas
            for prev_rank in range(rank):
                rows = np.flatnonzero(assigned[:, rank] & assigned[:, prev_rank])
                deltas = (
                    self.centroids[ids[rows, rank]]
                    - self.centroids[ids[rows, prev_rank]]
                )
                assigned[rows, rank] = (
                    9 * np.square(deltas).sum(axis=1) >= sq_dists[rows, rank]
                )
        return ids, assigned

    def select(self, point: np.ndarray, ratio: float, min_probes: int) -> np.ndarray:
        """Select the centroids within ``ratio`` times the distance to the nearest one, and at least ``min_probes``.

        The beam search expands every centroid that qualifies so far or is among the nearest visited.
        """
        point = self._fitted(point[None])[0]
        visited = np.zeros(len(self.centroids), bool)
        ids, distances, expanded, frontier = (
            np.empty(0, int),
            np.empty(0),
            np.empty(0, bool),
            self._entries,
        )

        def candidate_mask(k: int) -> np.ndarray:
            nearest = np.sort(distances)[:k]
            return (distances <= nearest[-1]) | (distances / ratio <= nearest[0])

        while len(frontier):
            visited[frontier] = True
            ids = np.append(ids, frontier)
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - point, axis=1)
            )
            to_expand = candidate_mask(max(_BEAM_WIDTH, min_probes)) & ~expanded
            expanded |= to_expand
            is_neighbour = np.zeros_like(visited)
            is_neighbour[self._links[ids[to_expand]]] = True
            frontier = np.flatnonzero(is_neighbour & ~visited)
        return ids[candidate_mask(min_probes)]
