"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.llm.batches import map_slices
from dialrank.operators.joins import fan_out
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import materialize

EDGE_SCHEMA = "id long, component long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to the smallest id in its ``component``. That root node gets no row.

    ``edges`` has two non-null id columns. Each task runs union-find on its local edges, then the
    large-star and small-star steps of Kiveris et al. (2014) merge the resulting trees until all are
    flat. Each step is an aggregation and a join, so even a skewed node with a third of all edges is
    spread across many tasks. Every iteration is materialized to the shared scratch folder.
    """
    forest = _build_local_forest(edges)
    while not _is_flat(forest):
        forest = _build_local_forest(_small_star(_large_star(forest)))
    return forest


def _build_local_forest(edges: DataFrame) -> DataFrame:
    """Run union-find per batch. Materializing first gives fewer, fuller batches that merge more."""
    return materialize(
        map_slices(
            materialize(edges), lambda *endpoints: [union_find(*endpoints)], EDGE_SCHEMA
        )
    )


def union_find(src: pa.Array | np.ndarray, dst: pa.Array | np.ndarray) -> Columns:
    """Run vectorised union-find with path compression, using the smallest id as each root."""
    ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    non_roots = np.flatnonzero(ids != ids[parent])
    return {"id": ids[non_roots], "component": ids[parent[non_roots]]}


def _find_min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("id").agg(F.min("component").alias("lowest"))


def _large_star(forest: DataFrame) -> DataFrame:
    """Attach each node to its parent's smallest parent, if there is one."""
    min_parents = materialize(_find_min_parents(forest)).withColumnRenamed(
        "id", "component"
    )
    joined = forest.join(min_parents, "component", "left")
    return joined.select("id", F.coalesce("lowest", "component").alias("component"))


def _small_star(forest: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child_id = F.when(F.col("component") == F.col("lowest"), F.col("id")).otherwise(
        F.col("component")
    )
    joined = forest.join(materialize(_find_min_parents(forest)), "id")
    return joined.select(child_id.alias("id"), "lowest").distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = [
        {"node": F.col("id"), "parents": 1},
        {"node": F.col("component"), "parents": 0},
    ]
    role_count = F.sum("parents") + F.max(1 - F.col("parents"))
    nodes = fan_out(forest, endpoints).groupBy("node").agg(role_count.alias("roles"))
    return nodes.filter("roles > 1").count() == 0
