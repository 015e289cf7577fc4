"""Spherical k-means clustering for a bounded sample of sparse vectors."""

from __future__ import annotations

import numpy as np

from dialrank.llm import arrays
from dialrank.llm.chain import SparseRows

_NUM_STARTS = 4
_NUM_ITERATIONS = 15


def fit_spherical_kmeans(vectors: SparseRows, n_features: int, k: int) -> np.ndarray:
    """Return the unit centroids of up to ``k`` non-empty clusters, largest cluster first.

    Keeps the best of several seeded initialisations, so the result is deterministic.
    """
    norms = np.sqrt(arrays.sum_per_row(vectors.values**2, vectors.bounds, np.float64))
    vectors = vectors.take(np.flatnonzero(norms))
    if not len(vectors.values):
        return np.zeros((0, n_features))
    used_columns, columns = np.unique(vectors.columns, return_inverse=True)
    values = vectors.values / np.repeat(norms[norms > 0], np.diff(vectors.bounds))
    unit_vectors = SparseRows(columns, values, vectors.bounds)
    runs = (
        _refine_centroids(
            unit_vectors, _init_centroids(unit_vectors, len(used_columns), k, seed)
        )
        for seed in range(_NUM_STARTS)
    )
    _, best_centroids = max(runs, key=lambda run: run[0])
    centroids = np.zeros((len(best_centroids), n_features))
    centroids[:, used_columns] = best_centroids
    return centroids


def _init_centroids(
    unit_vectors: SparseRows, n_features: int, k: int, seed: int
) -> np.ndarray:
    """Choose up to ``k`` initial centroids using k-means++ with cosine distance."""
    rng = np.random.default_rng(seed)
    distances = np.ones(len(unit_vectors.bounds) - 1)
    centroids = []
    while len(centroids) < k and distances.max() > 1e-6:
        row = unit_vectors.take(
            rng.choice(len(distances), 1, p=distances**2 / (distances**2).sum())
        )
        centroids.append(np.bincount(row.columns, row.values, n_features))
        distances = np.minimum(distances, 1 - unit_vectors.times(centroids[-1]))
    return np.array(centroids)


def _refine_centroids(
    unit_vectors: SparseRows, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return the total cosine similarity and the centroids."""
    row_indices = arrays.offsets_to_row_indices(unit_vectors.bounds)
    n_features = centroids.shape[1]
    labels = None
    for _ in range(_NUM_ITERATIONS):
        previous_labels = labels
        labels = np.argmax(
            [unit_vectors.times(centroid) for centroid in centroids], axis=0
        )
        sums = np.bincount(
            labels[row_indices] * n_features + unit_vectors.columns,
            unit_vectors.values,
            centroids.size,
        )
        sums = sums.reshape(centroids.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums / np.maximum(norms, 1e-12)
        if np.array_equal(previous_labels, labels):
            break
    sizes = np.bincount(labels)
    return (
        norms.sum(),
        centroids[np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]],
    )
