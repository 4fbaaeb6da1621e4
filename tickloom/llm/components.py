"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from tickloom.llm.batches import rebatch_by_group
from tickloom.operators.skew import salted_join
from tickloom.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, chunk_links: int = 1_000_000) -> DataFrame:
    """Given edges between ``node`` and ``root`` IDs, return each node with its smallest reachable ID as ``root``.

    The smallest node of each component has no output row. Two steps alternate until every component
    is a star: tasks merge their edges locally, ``chunk_links`` at a time, and pointer jumping redirects
    each edge to its root's root. Path lengths shrink geometrically, and the edges of a high-degree node
    are never collected in one task. Each iteration is materialized to the shared directory, so losing
    an executor recomputes only part of that iteration.
    """
    star_edges = _merge_edges(edges, ["node", "root"], chunk_links)
    while not _has_converged(star_edges):
        min_roots = star_edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lower")
        )
        joined = salted_join(
            star_edges, min_roots, ["root"], spread_by=["node"], how="left"
        )
        star_edges = _merge_edges(
            joined.select("node", coalesce("lower", "root").alias("root")),
            ["node"],
            chunk_links,
        )
    return star_edges.distinct()


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a minimal equivalent set: one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _merge_edges(
    edges: DataFrame, partition_cols: list[str], chunk_links: int
) -> DataFrame:
    """Merge edges in chunks. This leaves each node one edge per chunk, so later passes can partition by node."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_group(batches, partition_cols, chunk_links):
            star_edges = build_star_edges(
                chunk["node"].to_numpy(), chunk["root"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), names=["node", "root"])

    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    return materialize(
        oriented_edges.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .mapInArrow(merge_partition, EDGE_SCHEMA)
    )


def _has_converged(star_edges: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as assigned to itself."""
    assignments = star_edges.select(
        explode(array("node", "root")).alias("node"), "root"
    )
    return (
        assignments.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
