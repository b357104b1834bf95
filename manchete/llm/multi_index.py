"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and the pairs of codes form a grid of cells. The
multi-sequence algorithm enumerates cells by distance from a query vector without computing every distance.

A dense cluster is a large group of near duplicates that would skew any grid. Each gets a dedicated cell, numbered after
the grid cells, for the vectors within half the match angle of its centroid. These all match each other, so they need no
pairwise comparison. Clusters too small to appear in the sample are detected later, within the cells they occupy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_CENTROIDS = 1024
MAX_DENSE_CLUSTERS = 256
VECTORS_PER_CELL = 64
# A cell with at least this many queries and this many candidates is searched for local dense clusters.
DENSE_CELL_SIZE = 128

_MIN_CENTROIDS = 4
_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024
_DENSE_CLUSTER_TRIALS = 2048
_MIN_DENSE_CLUSTER_SIZE = 8
# Tolerance for rounding error, added to or subtracted from angles in whichever direction is safe.
_MARGIN = 1e-6


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. All-zero rows are unchanged."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2.0 * points @ codebook.T


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))


def _fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first points. The points must already be in random order."""
    codebook = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _centroid_distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        totals = np.zeros_like(codebook)
        sizes = np.bincount(labels, minlength=len(codebook))
        np.add.at(totals, labels, points)
        codebook[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
    return codebook


def _find_dense_clusters(sample: np.ndarray, angle: float) -> np.ndarray:
    """Return the centroids of the largest clusters of mutually matching vectors."""
    seeds = sample[:_DENSE_CLUSTER_TRIALS]
    centroids = [sample[:0]]
    is_unassigned = np.ones(len(sample), bool)
    sizes = sum(
        (batch @ seeds.T >= math.cos(angle)).sum(axis=0)
        for batch in _split_into_batches(sample)
    )
    for row in np.argsort(-sizes, kind="stable")[
        : (sizes >= _MIN_DENSE_CLUSTER_SIZE).sum()
    ]:
        if is_unassigned[row] and len(centroids) <= MAX_DENSE_CLUSTERS:
            is_match = is_unassigned & (sample @ sample[row] >= math.cos(angle))
            centroid = normalize_rows(sample[is_match].sum(axis=0, keepdims=True))
            in_cluster = is_unassigned & (sample @ centroid[0] >= math.cos(angle / 2))
            if in_cluster.sum() >= _MIN_DENSE_CLUSTER_SIZE:
                centroids.append(centroid)
                is_unassigned &= ~in_cluster
    return np.vstack(centroids)


def _compute_angles(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.arccos((unit_vectors @ centroids.T).clip(-1.0, 1.0))


def split_by_dense_clusters(
    queries: np.ndarray, candidates: np.ndarray, angle: float
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Split all query-candidate pairs into blocks of (query indices, candidate indices, guaranteed-match flag).

    Applies the triangle inequality to the angles from each dense cluster's centroid. Omitted pairs cannot match.
    """
    remaining = np.arange(len(candidates))
    if min(len(queries), len(candidates)) >= DENSE_CELL_SIZE:
        queries = normalize_rows(queries)
        candidates = normalize_rows(candidates)
        for centroid in _find_dense_clusters(
            candidates[np.linspace(0, len(candidates) - 1, DENSE_CELL_SIZE, dtype=int)],
            angle,
        ):
            candidate_angles = _compute_angles(candidates[remaining], centroid)
            query_angles = _compute_angles(queries, centroid)
            in_cluster = candidate_angles <= angle / 2
            radius = candidate_angles[in_cluster].max(initial=0.0) + _MARGIN
            matches_all = query_angles + radius <= angle
            may_match = query_angles - radius <= angle
            yield np.flatnonzero(matches_all), remaining[in_cluster], True
            yield np.flatnonzero(may_match & ~matches_all), remaining[in_cluster], False
            remaining = remaining[~in_cluster]
    yield np.arange(len(queries)), remaining, False


class _Frontier:
    """One priority queue per vector. Entries are grouped and each group's minimum is cached to keep scans short."""

    def __init__(self, distances: np.ndarray):
        num_vectors, num_entries = distances.shape
        self._size = math.isqrt(num_entries)
        self._each = np.arange(num_vectors)
        padded = np.pad(
            distances, ((0, 0), (0, -num_entries % self._size)), constant_values=np.inf
        )
        self._groups = padded.reshape(
            num_vectors, padded.shape[1] // self._size, self._size
        )
        self._least = self._groups.min(axis=2)

    def nearest(self) -> np.ndarray:
        """Return the index of each vector's minimum-distance entry, breaking ties by lowest index."""
        group = self._least.argmin(axis=1)
        return group * self._size + self._groups[self._each, group].argmin(axis=1)

    def replace(self, entries: np.ndarray, distances: np.ndarray) -> None:
        """Update the distance of one entry per vector."""
        group, offset = np.divmod(entries, self._size)
        self._groups[self._each, group, offset] = distances
        members = self._groups[self._each, group]
        self._least[self._each, group] = members[self._each, members.argmin(axis=1)]


@dataclass(frozen=True)
class MultiIndex:
    """An index of unit vectors: two codebooks, dense cluster centroids (`crowds`), and the maximum match `angle`."""

    first: np.ndarray
    second: np.ndarray
    crowds: np.ndarray
    angle: float

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, threshold: float) -> "MultiIndex":
        """Fit an index for `count` vectors and a cosine similarity `threshold` from a randomly ordered sample."""
        num_centroids = min(
            max(math.isqrt(count // VECTORS_PER_CELL), _MIN_CENTROIDS), MAX_CENTROIDS
        )
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        angle = math.acos(threshold)
        return cls(
            *(_fit_codebook(half, num_centroids) for half in halves),
            _find_dense_clusters(sample, angle),
            angle
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.crowds.shape[1]

    @property
    def grid(self) -> int:
        """The number of grid cells, which is also the cell ID of the first dense cluster."""
        return len(self.first) * len(self.second)

    def _half_distances(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.hsplit(unit_vectors, [self.width // 2])
        return _centroid_distances(left, self.first), _centroid_distances(
            right, self.second
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the cell each vector is assigned to."""
        left, right = self._half_distances(unit_vectors)
        cells = left.argmin(axis=1) * len(self.second) + right.argmin(axis=1)
        members, cluster_ids = np.nonzero(
            _compute_angles(unit_vectors, self.crowds) <= self.angle / 2 - _MARGIN
        )
        np.maximum.at(cells, members, self.grid + cluster_ids)
        return cells

    def traverse(self, unit_vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the `probes` nearest grid cells for each vector, nearest first.

        With the codes of both halves sorted by distance, the visited cells form a prefix of each grid row. The
        `frontier` holds the distance of the next cell in each row, and every step visits the nearest of these.
        """
        probes, vector_indices = min(probes, self.grid), np.arange(len(unit_vectors))
        half_distances = self._half_distances(unit_vectors)
        rows, columns = (
            np.argsort(half, axis=1, kind="stable")[:, :probes]
            for half in half_distances
        )
        left, right = (
            np.take_along_axis(half, codes, 1)
            for half, codes in zip(half_distances, (rows, columns))
        )
        right = np.pad(right, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = _Frontier(left + right[:, :1])
        next_columns = np.zeros(left.shape, np.intp)
        visited = np.empty((len(unit_vectors), probes), np.int32)
        for step in range(probes):
            row = frontier.nearest()
            column = next_columns[vector_indices, row]
            visited[:, step] = (
                rows[vector_indices, row] * len(self.second)
                + columns[vector_indices, column]
            )
            frontier.replace(
                row, left[vector_indices, row] + right[vector_indices, column + 1]
            )
            next_columns[vector_indices, row] = column + 1
        return visited

    def visits(
        self, unit_vectors: np.ndarray, assigned_cells: np.ndarray, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (vector index, cell ID) pairs to probe for matches, sorted by vector and then by cell.

        For any two vectors, the one with the lower cell ID is the query. Matches in dense clusters are never missed.
        """
        may_match = (
            _compute_angles(unit_vectors, self.crowds) <= 1.5 * self.angle + _MARGIN
        )
        cluster_cells = np.where(may_match, self.grid + np.arange(len(self.crowds)), -1)
        cells = np.hstack(
            [np.sort(self.traverse(unit_vectors, probes), axis=1), cluster_cells]
        )
        should_probe = (
            cells >= (assigned_cells + (assigned_cells >= self.grid))[:, None]
        )
        return np.nonzero(should_probe)[0], cells[should_probe]

    def probes_to_reach(self, unit_vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to reach each of the given grid cells from one vector."""
        left, right = (half[0] for half in self._half_distances(unit_vector[None]))
        distances = left[cells // len(right)] + right[cells % len(right)] + 1e-12
        return np.searchsorted(np.sort(right), distances[:, None] - left, "right").sum(
            axis=1
        )

    def probes_at_the_limit(self, sample: np.ndarray) -> np.ndarray:
        """Count the probes needed to match each vector with a synthetic neighbour at the similarity threshold."""
        directions = np.random.default_rng(0).normal(size=sample.shape)
        directions = normalize_rows(
            directions - sample * (directions * sample).sum(axis=1, keepdims=True)
        )
        pairs = np.stack(
            [
                sample,
                normalize_rows(
                    math.cos(self.angle) * sample + math.sin(self.angle) * directions
                ),
            ],
            axis=1,
        )
        cells = self.cells(pairs.reshape(-1, self.width)).reshape(-1, 2)
        on_grid = cells.max(axis=1) < self.grid
        probe_counts = (
            self.probes_to_reach(
                pair[pair_cells.argmin()], pair_cells.max(keepdims=True)
            )[0]
            for pair, pair_cells in zip(pairs[on_grid], cells[on_grid])
        )
        return np.fromiter(probe_counts, np.int64)
