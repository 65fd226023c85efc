"""Connected components of the graph produced by near-duplicate detection.

Edges are hash-partitioned into blocks of bounded size, and each block contracts its components to
star graphs. Every node then takes its lowest-ranked root (``leader``) across blocks, and the
algorithm recurses on the remaining edges between roots. Roots are ranked by a hash, so each level
eliminates a constant fraction of the nodes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from halfstar.llm.arrays import mix64
from halfstar.operators.joins import lookup
from halfstar.workspace import materialize

EDGES_PER_BLOCK = 250_000


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _find_local_roots(edges: DataFrame, n_blocks: int, level: int) -> DataFrame:
    """Map each ``node`` to a ``leader`` per block: the lowest-``rank`` node reachable within it."""

    def find_block_roots(block: pa.Table) -> pa.Table:
        nodes, labels = stars(block["a"].to_numpy(), block["b"].to_numpy())
        ranks = mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)).view(np.int64)
        order = np.lexsort([ranks, labels])
        root_idx = order[np.searchsorted(labels[order], labels)]
        return pa.table(
            {"node": nodes, "leader": nodes[root_idx], "rank": ranks[root_idx]}
        )

    partitioned = edges.withColumn("block", pmod(xxhash64("a", "b"), lit(n_blocks)))
    return partitioned.groupBy("block").applyInArrow(
        find_block_roots, "node BIGINT, leader BIGINT, rank BIGINT"
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup(df, roots.toDF(column, "_next"), [column])
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def _find_global_roots(
    edges: DataFrame, edges_per_block: int, level: int = 0
) -> DataFrame:
    """Map each non-isolated ``node`` to a ``leader`` that uniquely identifies its component."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    edges = materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    n_blocks = edges.count() // edges_per_block + 1
    local_roots = materialize(_find_local_roots(edges, n_blocks, level))
    if n_blocks == 1:
        return local_roots.drop("rank")
    roots = materialize(
        local_roots.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )
    root_edges = _replace_with_roots(
        _replace_with_roots(local_roots.drop("rank").toDF("a", "b"), "a", roots),
        "b",
        roots,
    )
    return materialize(
        _replace_with_roots(
            roots, "leader", _find_global_roots(root_edges, edges_per_block, level + 1)
        )
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each ``node``'s connected component.

    ``nodes`` must be materialized. ``edges`` holds pairs of its 64-bit node ids in ``a`` and ``b``.
    """
    roots = _find_global_roots(edges, edges_per_block)
    members = materialize(roots.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = lookup(members, component_ids, ["leader"]).select(
        "node", "component_id"
    )
    component_id = coalesce("component_id", "first_id")
    return nodes.join(node_components, "node", "left").withColumn(
        "component_id", component_id
    )
