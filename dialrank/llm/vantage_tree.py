"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, stored in flat arrays.

A fingerprint goes to a node's inside child if its Hamming distance to the vantage point is at most
the node's radius, and to the outside child otherwise. By the triangle inequality, the distances of
two fingerprints to a vantage point differ by at most their distance to each other, so a search
visits both children only when the query is within that distance of the boundary.

Distances between unrelated fingerprints concentrate around 32, so a search within three bits would
visit both children at more than half of all nodes. However, any two fingerprints have at most half
of their differing bits under one of the ``HALF_MASKS``. One tree is therefore built per half, which
computes distances on that half and only needs a one-bit tolerance for such a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dialrank.llm import arrays

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_NUM_DISTANCES = 65
_LEAF_SIZE = 16
_COMPARISONS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``.

    Each node computes distances on the bits in its mask. Its slack is the maximum distance of a
    target pair on those bits.
    """

    depth: int
    vantages: np.ndarray
    masks: np.ndarray
    radii: np.ndarray
    slacks: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, depth: int, half_mask: int, max_distance: int
    ) -> VantageTree:
        """Build the tree level by level, choosing splits that minimise the remaining comparisons.

        A node uses all bits when that is cheaper, as when its points barely differ in ``half_mask``.
        """
        size = 1 << depth
        tree = cls(
            depth, *np.zeros((2, size), np.uint64), *np.zeros((2, size), np.int8)
        )
        masks = np.array([half_mask, _FULL_MASK], np.uint64)
        slacks = [max_distance // 2, max_distance]
        nodes = np.ones(len(points), np.int64)
        for width in 1 << np.arange(depth):
            permutation = np.argsort(arrays.mix64(points ^ np.uint64(width)))
            tree.vantages[nodes[permutation]] = points[permutation]
            diff_bits = points ^ tree.vantages[nodes]
            split_costs = [
                _estimate_split_costs(
                    nodes - width, width, np.bitwise_count(diff_bits & mask), slack
                )
                for mask, slack in zip(masks, slacks)
            ]
            level = slice(width, 2 * width)
            mask_indices, tree.radii[level] = np.divmod(
                np.hstack(split_costs).argmin(axis=1), _NUM_DISTANCES
            )
            tree.masks[level], tree.slacks[level] = masks[mask_indices], np.take(
                slacks, mask_indices
            )
            nodes = 2 * nodes + (tree._beyond(points, nodes) > 0)
        return tree

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def visits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and leaf indices of all pairs not pruned by the triangle inequality."""
        query_indices = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.depth):
            margin = self._beyond(queries[query_indices], nodes)
            slack = self.slacks[nodes]
            inside, outside = margin <= slack, margin > -slack
            query_indices = np.append(query_indices[inside], query_indices[outside])
            nodes = np.append(2 * nodes[inside], 2 * nodes[outside] + 1)
        return query_indices, nodes - (1 << self.depth)

    def portions(self, n_queries: int) -> Iterator[np.ndarray]:
        """Split query indices into batches small enough for each query to visit every leaf."""
        batch_size = max(_COMPARISONS_PER_BATCH >> self.depth, 64)
        return (
            np.arange(start, min(start + batch_size, n_queries))
            for start in range(0, n_queries, batch_size)
        )

    def _beyond(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            (points ^ self.vantages[nodes]) & self.masks[nodes]
        )
        return distances.view(np.int8) - self.radii[nodes]


def find_near_pairs(
    points: np.ndarray, queries: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and point indices of pairs within ``max_distance``, in bounded batches.

    Finds every such pair with at most ``max_distance // 2`` differing bits in ``half_mask``.
    """
    tree = VantageTree.fit(
        points, (len(points) // _LEAF_SIZE).bit_length(), half_mask, max_distance
    )
    point_leaves = tree.homes(points)
    points_by_leaf = np.argsort(point_leaves)
    leaf_sizes = np.bincount(point_leaves, minlength=1 << tree.depth)
    leaf_offsets = arrays.lengths_to_offsets(leaf_sizes)
    for batch in tree.portions(len(queries)):
        batch_indices, leaves = tree.visits(queries[batch])
        for chunk in arrays.iter_chunks(leaf_sizes[leaves], _COMPARISONS_PER_BATCH):
            point_indices, _ = arrays.take_rows(
                points_by_leaf, leaf_offsets, leaves[chunk]
            )
            query_indices = np.repeat(
                batch[batch_indices[chunk]], leaf_sizes[leaves[chunk]]
            )
            is_near = (
                np.bitwise_count(queries[query_indices] ^ points[point_indices])
                <= max_distance
            )
            yield query_indices[is_near], point_indices[is_near]


def _estimate_split_costs(
    nodes: np.ndarray, n_nodes: int, distances: np.ndarray, slack: int
) -> np.ndarray:
    """Estimate comparisons per node and radius: each side's points times the queries reaching it."""
    histogram = np.bincount(
        nodes * _NUM_DISTANCES + distances, minlength=n_nodes * _NUM_DISTANCES
    )
    n_inside = histogram.reshape(n_nodes, _NUM_DISTANCES).cumsum(axis=1)
    n_total = n_inside[:, -1:]
    inside_visits = np.pad(n_inside, ((0, 0), (0, slack)), "edge")[:, slack:]
    outside_visits = (
        n_total - np.pad(n_inside, ((0, 0), (slack, 0)))[:, :_NUM_DISTANCES]
    )
    return n_inside * inside_visits + (n_total - n_inside) * outside_visits
