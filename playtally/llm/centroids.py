"""Balanced clustering, and a graph index for approximate nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

_SPLIT_ITERATIONS = 6
_NEAR_LINKS = 24
_ENTRY_POINTS = 32
_STEPS_PER_BEAM = 16
_MAX_CELLS_PER_CHUNK = 1 << 20


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared row distances with one matrix product, subject to rounding error."""
    squared_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def chunk_rows(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks to limit the size of intermediate arrays."""
    chunk_size = max(_MAX_CELLS_PER_CHUNK // cells_per_row, 1)
    return [
        rows[start : start + chunk_size]
        for start in range(0, max(len(rows), 1), chunk_size)
    ]


def smallest_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to ``k`` smallest values per row, smallest value first."""
    k = min(k, distances.shape[1])
    columns = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(distances, columns, axis=1), axis=1)
    return np.take_along_axis(columns, order, axis=1)


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit the centroids of ``n_clusters`` equal-sized clusters using balanced bisecting k-means."""
    if n_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (n_clusters // 2) // n_clusters
    direction = sample[0] - sample[-1]
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(sample @ direction, kind="stable")
        left = sample[order[:split_index]]
        right = sample[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    child_centroids = fit_balanced_centroids(
        left, n_clusters // 2
    ), fit_balanced_centroids(right, n_clusters - n_clusters // 2)
    return np.concatenate(child_centroids)


def _expansions_per_step(beam_width: int) -> int:
    """Return the number of centroids to expand per search step, which grows with the beam width."""
    return -(-beam_width // _STEPS_PER_BEAM)


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbors and to index offsets 1, 2, 4, ...

    The long-range links keep every centroid within a few hops, however the data is clustered.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph for the given centroids."""
        n_centroids = len(centroids)
        skip_offsets = 1 << np.arange((n_centroids - 1).bit_length())
        links = []
        for rows in chunk_rows(np.arange(n_centroids), n_centroids):
            distances = squared_distances(centroids[rows], centroids)
            np.put_along_axis(
                distances, (rows[:, None] + skip_offsets) % n_centroids, -1, axis=1
            )
            links.append(smallest_k_indices(distances, _NEAR_LINKS + len(skip_offsets)))
        return cls(centroids, np.concatenate(links))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search for the ``beam_width`` nearest centroids and return indices and distances."""
        n_centroids, dimensions = self.centroids.shape
        beam_width = min(beam_width, n_centroids)
        cells_per_query = max(
            n_centroids // 8,
            min(self.links.shape[1] * _expansions_per_step(beam_width), n_centroids)
            * dimensions,
        )
        results = [
            self._walk(chunk, beam_width)
            for chunk in chunk_rows(queries, cells_per_query)
        ]
        return tuple(np.concatenate(part) for part in zip(*results))

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_centroids = len(self.centroids)
        rows = np.arange(len(queries))[:, None]
        beam = np.zeros((len(queries), beam_width), np.intp)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        visited = np.zeros((len(queries), n_centroids), bool)
        candidates = np.tile(
            np.arange(0, n_centroids, -(-n_centroids // _ENTRY_POINTS)),
            (len(queries), 1),
        )
        while True:
            is_new = ~visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) != 0
            )
            visited[rows, candidates] = True
            deltas = self.centroids[candidates[is_new]] - queries[np.nonzero(is_new)[0]]
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.linalg.norm(deltas, axis=1)
            distances = np.hstack([distances, candidate_distances])
            best = np.argsort(distances, axis=1, kind="stable")[:, : beam.shape[1]]
            distances = distances[rows, best]
            beam = np.hstack([beam, candidates])[rows, best]
            is_open = np.hstack([is_open, is_new])[rows, best]
            if not is_open.any():
                return beam, distances
            nearest_open = np.argsort(~is_open, axis=1, kind="stable")[
                :, : _expansions_per_step(beam_width)
            ]
            is_open[rows, nearest_open] = False
            candidates = np.sort(
                self.links[beam[rows, nearest_open]].reshape(len(queries), -1)
            )
