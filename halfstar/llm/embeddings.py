"""Near-duplicate detection for embedding vectors.

:mod:`~halfstar.llm.projection_passes` finds and verifies edges within bounded windows, and the
edges from all passes define the connected components. A dense cluster has more edges than the
windows can hold, so edges incident to its dense (``CROWDED``) nodes are counted exactly, in bounded
tiles within each component, and never materialized as pairs.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from halfstar.functions.numeric import is_finite, truncating_div
from halfstar.llm.components import with_components
from halfstar.llm.projection_passes import (
    CROWDED,
    LINKED,
    ProjectionPasses,
    as_matrix,
    pairwise_cosine_similarity,
)
from halfstar.llm.scratch import stored_result
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.ordering import with_running_sums
from halfstar.operators.skew import compute_skew_threshold
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import materialize

COSINE_THRESHOLD = 0.98
WINDOW_SIZE = 512
MIN_PASSES = 16
MISS_PROBABILITY = 0.01

_MIN_BLOCK_SIZE = 128
_GROUP_KEYS = ["space", "component_id"]


def _is_comparable() -> Column:
    is_finite_nonzero = forall("embedding", is_finite) & exists(
        "embedding", lambda x: x != 0
    )
    return col("label").isNotNull() & is_finite_nonzero


def _count_sparse_edges(search_results: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``node``'s ``n_links`` contributions from edges between two non-dense nodes."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    sparse_nodes = members.filter(~col("is_crowded"))
    return (
        search_results.filter(col("kind") == LINKED)
        .select(inline(array(*directed_edges)))
        .join(sparse_nodes.select("node", "copies").toDF("other", "n_links"), "other")
        .join(sparse_nodes.select("node"), "node")
        .select("node", "n_links")
    )


def _build_dense_tiles(
    members: DataFrame, distinct_vectors: DataFrame, max_block_size: int
) -> DataFrame:
    """Split dense components into blocks, and pair blocks where either one has dense nodes."""
    dense_components = materialize(
        members.filter("is_crowded").select(*_GROUP_KEYS).distinct()
    )
    indicators = {"all": lit(1), "crowded": col("is_crowded").cast("int")}
    members = materialize(semi_join(members, dense_components).withColumns(indicators))
    order_by = [desc("is_crowded"), "node"]
    ranked = with_running_sums(
        members,
        _GROUP_KEYS,
        order_by,
        list(indicators),
        least_rows=compute_skew_threshold(members),
    )

    # Use the largest block size that still yields a tile for every shuffle partition.
    target_block_size = members.count() // isqrt(
        2 * get_shuffle_partitions(members.sparkSession)
    )
    block_size = min(max(target_block_size, _MIN_BLOCK_SIZE), max_block_size)
    block = truncating_div(col("all_before"), block_size)
    last_block, last_dense_block = (
        truncating_div(col(f"{name}_total") - 1, block_size) for name in indicators
    )
    paired_blocks = sequence(
        lit(0), when(block <= last_dense_block, last_block).otherwise(last_dense_block)
    )
    return (
        ranked.join(distinct_vectors.select("node", "embedding"), "node")
        .withColumn("block", block)
        .select(
            *members.columns,
            "embedding",
            "block",
            explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
    )


def _count_dense_edges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node``'s ``n_links`` contributions from edges with a dense endpoint."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = [
            tile.filter(pc.equal(tile["block"], tile[side]))
            for side in ("left", "right")
        ]
        nodes, copies, is_dense = (
            [block[name].to_numpy() for block in blocks]
            for name in ("node", "copies", "is_crowded")
        )
        vectors = [as_matrix(block["embedding"].combine_chunks()) for block in blocks]
        adjacency = (
            pairwise_cosine_similarity(*vectors) >= threshold
        ) & np.logical_or.outer(*is_dense)
        if tile["left"][0] == tile["right"][0]:
            adjacency = np.triu(adjacency, 1)
        counts = [adjacency @ copies[1], copies[0] @ adjacency]
        return pa.table(
            {"node": np.concatenate(nodes), "n_links": np.concatenate(counts)}
        )

    schema = "node BIGINT, n_links BIGINT"
    return tiles.groupBy(*_GROUP_KEYS, "left", "right").applyInArrow(
        count_tile_edges, schema
    )


@stored_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    window: int = WINDOW_SIZE,
    min_passes: int = MIN_PASSES,
    miss_probability: float = MISS_PROBABILITY,
    passes_at_once: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows share an edge if they have the same ``label`` and the double-precision cosine
    similarity of their ``embedding`` values is at least ``threshold``. There are no false
    positives. The search runs at least ``min_passes`` passes and continues until the miss rate for
    synthetic pairs at exactly the threshold is at most ``miss_probability``; more similar pairs are
    missed less often. ``passes_at_once`` passes run together, and each shuffles the distinct
    vectors once. A component is identified by its smallest id, and the row with that id is kept.

    A vector has no edges if it or its label is null, if it is empty or all zeros, or if it has a
    null or non-finite element. Vectors of different dimensions never match. Identical vectors are
    deduplicated before the search, and duplicate rows match each other. A null id is used as the
    component id only if there is no other. Other columns are ignored, and empty input produces
    empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "The threshold and the probability of a miss must lie between 0 and 1"
        )
    df = vectors.select("vec_id", "label", "embedding")
    if dict(df.dtypes)["embedding"] != "array<float>":
        df = df.withColumn("embedding", col("embedding").cast("array<double>"))
    blocking_key = concat_ws(" ", size("embedding"), col("label").cast("string"))
    distinct_vectors = materialize(
        df.filter(_is_comparable())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "space": blocking_key})
    )
    passes = ProjectionPasses(threshold, window, seed)
    search_results = passes.search(
        distinct_vectors, min_passes, miss_probability, passes_at_once
    )

    dense_nodes = search_results.filter(col("kind") == CROWDED).select(
        col("a").alias("node"), "kind"
    )
    members = materialize(
        with_components(distinct_vectors.drop("label", "embedding"), search_results)
        .join(dense_nodes, "node", "left")
        .select(
            "node", "copies", *_GROUP_KEYS, col("kind").isNotNull().alias("is_crowded")
        )
    )
    edge_counts = _count_sparse_edges(search_results, members).union(
        members.select("node", col("copies") - 1)
    )
    if not dense_nodes.isEmpty():
        edge_counts = edge_counts.union(
            _count_dense_edges(
                _build_dense_tiles(members, distinct_vectors, 2 * window), threshold
            )
        )
    degrees = edge_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = distinct_vectors.join(
        members.select("node", "component_id").join(degrees, "node"), "node"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup(
        df,
        clustered,
        ["label", "embedding"],
        least_rows=compute_skew_threshold(distinct_vectors),
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
