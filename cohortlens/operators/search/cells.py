"""Geometry for partitioned search: the unit sphere is divided into Voronoi cells around k-means centroids."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.clinical import SEED
from cohortlens.operators.search.kernel import DISTANCE_DECIMALS, as_matrix

KMEANS_ITERATIONS = 6

# Floating-point tolerances for similarities and angles. They can only add cells to a search.
_SIMILARITY_TOLERANCE = 1e-12
_ANGLE_TOLERANCE = 1e-6

# Approximate number of vector-centroid pairs compared per batch.
_PAIR_BATCH_SIZE = 1 << 19


class Cells(NamedTuple):
    """Each cell's centroid, vector count and radius (the largest angle between its vectors and the centroid).

    A vector is assigned to the cell with the nearest centroid. Nearby cells have nearby indices.
    """

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Cells":
        """Build from an Arrow table with the columns centre, size and radius."""
        centroids = as_matrix(table["centre"]) if table.num_rows else np.empty((0, 0))
        return cls(centroids, table["size"].to_numpy(), table["radius"].to_numpy())

    def closest(
        self, queries: np.ndarray, n_probes: int, min_vectors: int
    ) -> np.ndarray:
        """Return a mask of each query's ``n_probes`` nearest cells, extended to cover ``min_vectors`` vectors."""
        similarity = queries @ self.centres.T
        # Each non-empty cell holds at least one vector, which bounds the number of cells needed.
        similarity[:, self.sizes == 0] = -np.inf
        max_cells = min(max(n_probes, min_vectors), np.count_nonzero(self.sizes))
        top_cells = np.argpartition(-similarity, max_cells - 1, axis=1)[:, :max_cells]
        query_idx = np.arange(len(queries))[:, None]
        top_cells = top_cells[
            query_idx, np.argsort(-similarity[query_idx, top_cells], axis=1)
        ]

        sizes = self.sizes[top_cells]
        is_needed = (np.arange(max_cells) < n_probes) | (
            np.cumsum(sizes, axis=1) - sizes < min_vectors
        )
        cutoff = similarity[query_idx, top_cells].min(
            axis=1, where=is_needed, initial=np.inf, keepdims=True
        )
        # Include ties at the cutoff so that an indexed vector always probes its own cell.
        return similarity >= cutoff - _SIMILARITY_TOLERANCE

    def within_reach(self, queries: np.ndarray, max_distance: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that could contain a vector within each query's ``max_distance``.

        The angle from a query to any vector in a cell has two lower bounds: the angle to the centroid minus the
        cell's radius, and the angle to the hyperplane separating that cell from the query's own. A non-empty
        cell is pruned only if one of these bounds rules it out.
        """
        similarity = queries @ self.centres.T
        query_cells, inverse_idx = np.unique(
            similarity.argmax(axis=1), return_inverse=True
        )
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * self.centres[query_cells] @ self.centres.T, 0)
            + _SIMILARITY_TOLERANCE
        )
        margin = (
            similarity.max(axis=1, keepdims=True) - similarity - _SIMILARITY_TOLERANCE
        )
        hyperplane_bound = np.arcsin(
            np.clip(margin / centroid_distances[inverse_idx], 0, 1)
        )
        radius_bound = angle(similarity) - self.radii
        max_angle = (
            angle(1 - max_distance - 10.0**-DISTANCE_DECIMALS) + _ANGLE_TOLERANCE
        )
        return (np.maximum(hyperplane_bound, radius_bound) <= max_angle[:, None]) & (
            self.sizes > 0
        )


def angle(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to an angle in radians."""
    return np.arccos(np.clip(similarity, -1, 1))


def row_slices(n_rows: int, n_cells: int) -> list[slice]:
    """Split ``n_rows`` vectors into slices small enough to compare with all centroids at once."""
    batch_size = max(1, _PAIR_BATCH_SIZE // n_cells)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    slices = row_slices(len(vectors), len(centroids))
    return np.concatenate(
        [(vectors[rows] @ centroids.T).argmax(axis=1) for rows in slices]
    ).astype(np.int32)


def fit_ordered_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit at most ``n_clusters`` centroids to a sample of unit vectors, ordered so that similar ones are adjacent."""
    centroids = _kmeans(sample.astype(np.float32), n_clusters)
    coarse_centroids = _kmeans(centroids, math.isqrt(len(centroids)))
    sorted_centroids = centroids[
        np.argsort(nearest_centroid(centroids, coarse_centroids), kind="stable")
    ].astype(np.float64)
    return sorted_centroids / np.linalg.norm(sorted_centroids, axis=1, keepdims=True)


def _kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = vectors[
        np.random.default_rng(SEED).permutation(len(vectors))[:n_clusters]
    ]
    for _ in range(KMEANS_ITERATIONS):
        assignments = nearest_centroid(vectors, centroids)
        for cluster in range(len(centroids)):
            vector_sum = vectors[assignments == cluster].sum(axis=0)
            norm = np.linalg.norm(vector_sum)
            if norm > 0:
                centroids[cluster] = vector_sum / norm
    return centroids
