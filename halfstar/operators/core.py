"""The k-core of the rating graph, computed by iteratively pruning low-degree users and movies.

Each iteration computes node degrees, drops the edges of nodes below the threshold and checkpoints
the rest, so the table shrinks. Edges with an endpoint near the threshold are also range-partitioned
into blocks by id, and removals cascade to convergence within a block in the same iteration.
"""

import sys
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, spark_partition_id

from halfstar.operators.features import union_by_kind
from halfstar.operators.joins import lookup
from halfstar.sources.tables import ID_COLUMNS
from halfstar.workspace import IterationCheckpointer

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2_000_000


def _prune_block(block: pa.Table, min_degree: int) -> pa.Table:
    """Prune low-degree nodes within one block until convergence and return the remaining edges."""
    node_indices = [
        np.unique(block[key].to_numpy(), return_inverse=True)[1] for key in ID_COLUMNS
    ]
    endpoints = np.stack([node_indices[0], node_indices[1] + node_indices[0].max() + 1])
    degrees = np.empty(endpoints.max() + 1)
    degrees[endpoints] = [
        block[f"n_{key}"].fill_null(2**53).to_numpy() for key in ID_COLUMNS
    ]
    edges_by_node = np.argsort(endpoints, axis=None) % len(block)
    local_degrees = np.bincount(endpoints.ravel())
    end_offsets = np.cumsum(local_degrees)
    is_kept = np.ones(len(block), bool)

    frontier = np.flatnonzero(degrees < min_degree)
    while len(frontier):
        lengths = local_degrees[frontier]
        positions = np.arange(lengths.sum()) + np.repeat(
            end_offsets[frontier] - np.cumsum(lengths), lengths
        )
        removed_edges = np.unique(
            edges_by_node[positions][is_kept[edges_by_node[positions]]]
        )
        is_kept[removed_edges] = False
        affected_nodes, decrements = np.unique(
            endpoints[:, removed_edges], return_counts=True
        )
        degrees[affected_nodes] -= decrements
        frontier = affected_nodes[degrees[affected_nodes] < min_degree]
    return block.select(ID_COLUMNS).filter(is_kept)


def find_k_core(
    edges: DataFrame, min_degree: int, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find the largest subgraph in which every user and movie has at least ``min_degree`` edges.

    Iterates until convergence and returns each node's ``kind``, ``id`` and degree ``n_links``.
    """
    degree = col("n_links")
    min_endpoint_degree = least(*[f"n_{key}" for key in ID_COLUMNS])
    checkpointers = {
        name: IterationCheckpointer() for name in ("links", "marked", *ID_COLUMNS)
    }
    edges = edges.select(*ID_COLUMNS)
    for range_cols in cycle([ID_COLUMNS, ID_COLUMNS[::-1]]):
        annotated = edges = checkpointers["links"].advance(edges)
        degrees = {
            key: checkpointers[key].advance(
                edges.groupBy(key).agg(count("*").alias("n_links"))
            )
            for key in ID_COLUMNS
        }
        nodes = union_by_kind(degrees["movie_id"], degrees["user_id"])
        is_low_degree = degree < 2 * min_degree
        lowest_degree, n_candidate_edges = (
            nodes.filter(is_low_degree).agg(F.min(degree), F.sum(degree)).first()
        )
        if lowest_degree is None or lowest_degree >= min_degree:
            return nodes

        for key, degree_df in degrees.items():
            annotated = lookup(
                annotated,
                degree_df.filter(is_low_degree).toDF(key, f"n_{key}"),
                [key],
                like=edges,
            )
        annotated = checkpointers["marked"].advance(annotated)
        edges = (
            annotated.filter(min_endpoint_degree.isNotNull())
            .repartitionByRange(n_candidate_edges // edges_per_block + 1, *range_cols)
            .withColumn("block", spark_partition_id())
            .groupBy("block")
            .applyInArrow(lambda block: _prune_block(block, min_degree), edges.schema)
            .unionByName(
                annotated.filter(min_endpoint_degree.isNull()).select(*ID_COLUMNS)
            )
        )
