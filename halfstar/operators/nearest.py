"""Exact k-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Implements a multi-level version of the Voronoi join of Lu, Shen, Chen and Ooi (2012). A few pivots
partition the distinct unit vectors into cells, and large cells are split recursively; each level's
pivots are stored in a DataFrame. Searching a vector's own cell gives a lower bound on the
similarity of its true neighbours; if that cell has too few rows, the parent cell is used instead.
The search then descends only into cells whose boundary lies within the corresponding radius.
"""

import sys
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.functions.numeric import SCORE_DECIMALS, round_score
from halfstar.functions.sqltext import dot
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.ordering import get_top_k_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 512

_FAN_OUT = 16
_LEAF = ["level", "cell"]
# Similarities are quantized to fixed-point integers (ticks) for comparison and shuffling.
_TICKS = 10**SCORE_DECIMALS
_SCORES_PER_STEP = 1 << 20


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _batch_slices(rows: int, columns: int) -> list[slice]:
    """Split a ``rows`` by ``columns`` score matrix into row batches that fit in memory."""
    batch_size = max(1, _SCORES_PER_STEP // max(columns, 1))
    return [
        slice(start, start + batch_size) for start in range(0, max(rows, 1), batch_size)
    ]


def _compute_quantized_scores(
    query_vectors: np.ndarray, candidate_vectors: np.ndarray
) -> np.ndarray:
    return np.rint(query_vectors @ candidate_vectors.T * _TICKS).astype(np.int32)


def _squared_distance_sql(left: str, right: str, dimensions: int) -> str:
    return " + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(dimensions))


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    """Assign all rows to the root cell. Materialized because a literal can't be a join key."""
    return materialize(
        rows.withColumns({"level": lit(0), "cell": lit(0).cast("bigint")})
    )


def _build_pivot_tree(
    rows: DataFrame, dimensions: int, k: int, cell_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the split cells of each level, and the rows with their ``_LEAF`` key and ``parent``.

    Each split cell holds a sample of its vectors in ``drawn``; the first ``n_pivots`` are pivots.
    """
    levels, leaves = [], []
    rows = _assign_root_cell(rows.withColumn("parent", lit(None).cast("bigint")))
    sampled_vectors = sort_array(collect_list(struct("place", "id", "unit"))).alias(
        "drawn"
    )
    n_pivots = least(floor(3 * col("count") / cell_size), lit(_FAN_OUT)).cast("int")
    while True:
        distinct_vectors = rows.filter(col("place") == 1).select("cell", "id", "unit")
        oversized_cells = (
            distinct_vectors.groupBy("cell").count().filter(col("count") > cell_size)
        )
        sample_order = xxhash64("id", lit(len(levels)))
        cells = materialize(
            get_top_k_per_group(
                distinct_vectors, ["cell"], [sample_order], max(_FAN_OUT, k)
            )
            .join(oversized_cells, "cell")
            .groupBy("cell", "count")
            .agg(sampled_vectors)
            .withColumn("n_pivots", n_pivots)
        )
        if cells.isEmpty():
            return levels, reduce(DataFrame.unionByName, leaves, rows)
        rows = materialize(_descend_level(rows, cells, len(levels), dimensions))
        levels.append(cells)
        leaves.append(rows.filter(col("level") < len(levels)))
        rows = rows.filter(col("level") == len(levels))


def _descend_level(
    rows: DataFrame,
    cells: DataFrame,
    level: int,
    dimensions: int,
    radius_col: str | None = None,
) -> DataFrame:
    """Assign each row in a level's split ``cells`` to the child cell of its nearest pivot.

    With ``radius_col``, copy the row to every child cell that may hold a point within that radius.
    """
    squared_distance_sql = _squared_distance_sql("other.unit", "unit", dimensions)
    with_pivots = (
        lookup(rows, cells, ["cell"], count="count")
        .withColumn(
            "pivots", when(col("level") == level, F.slice("drawn", 1, "n_pivots"))
        )
        .withColumn(
            "squares", expr(f"transform(pivots, other -> {squared_distance_sql})")
        )
        .withColumn("lowest", array_min("squares"))
        .withColumn("own", expr("pivots[array_position(squares, lowest) - 1]"))
    )
    child_cell = col("own.id")
    if radius_col:
        pivot_distance_sql = (
            f"sqrt({_squared_distance_sql('other.unit', 'own.unit', dimensions)})"
        )
        # The distance to a child cell's boundary is the difference in squared distances divided by
        # twice the distance between the pivots.
        within_radius_sql = (
            f"squares[slot] - lowest <= 2 * {pivot_distance_sql} * {radius_col}"
        )
        child_cell = explode_outer(
            expr(f"filter(pivots, (other, slot) -> {within_radius_sql}).id")
        )
    has_child = col("part").isNotNull()
    updates = {
        "level": col("level") + has_child.cast("int"),
        "cell": coalesce("part", "cell"),
        "parent": when(has_child, col("cell")).otherwise(col("parent")),
    }
    return (
        with_pivots.withColumn("part", child_cell)
        .withColumns(updates)
        .select(*rows.columns)
    )


def _group_by_leaf(rows: DataFrame, *columns: str) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both cogroup sides share a lineage.
    rows = rows.select(*_LEAF, *columns).toDF(*_LEAF, *columns)
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *_LEAF).groupBy(
        *_LEAF
    )


def _build_queries(
    members: DataFrame, levels: list[DataFrame], dimensions: int, k: int
) -> DataFrame:
    """Build one query per distinct vector, starting at the root cell.

    ``floor`` is a lower bound, in ticks, on the similarity of the query's ``k`` nearest rows.
    """

    def compute_lower_bounds(cell: pa.Table) -> pa.Table:
        cell_queries = cell.filter(pc.equal(cell["place"], 1))
        lower_bounds = pa.nulls(len(cell_queries), pa.int32())
        if len(cell) >= k:
            query_vectors, candidate_vectors = (
                _to_matrix(table["unit"], dimensions) for table in (cell_queries, cell)
            )
            scores = (
                _compute_quantized_scores(query_vectors[batch_slice], candidate_vectors)
                for batch_slice in _batch_slices(len(cell_queries), len(cell))
            )
            lower_bounds = pa.array(
                np.concatenate([np.partition(batch, -k)[:, -k] for batch in scores])
            )
        return cell_queries.select(["id", "unit", "depth", "parent"]).append_column(
            "floor", lower_bounds
        )

    leaf_members = members.withColumn("depth", col("level"))
    schema = "id BIGINT, unit ARRAY<DOUBLE>, depth INT, parent BIGINT, floor INT"
    leaf_members = _group_by_leaf(
        leaf_members, "id", "unit", "place", "depth", "parent"
    )
    queries = _assign_root_cell(leaf_members.applyInArrow(compute_lower_bounds, schema))
    if levels:
        # Without a lower bound, queries from a nearly empty cell would search every other cell.
        cells_by_depth = [
            cells.withColumn("depth", lit(depth))
            for depth, cells in enumerate(levels, start=1)
        ]
        parents = reduce(DataFrame.unionByName, cells_by_depth).withColumnRenamed(
            "cell", "parent"
        )
        fallback_queries = lookup(
            queries.filter(isnull("floor")), parents, ["depth", "parent"], "count"
        )
        dot_product_sql = " + ".join(
            f"other[{i}] * unit[{i}]" for i in range(dimensions)
        )
        score_sql = f"int(rint(({dot_product_sql}) * {_TICKS}))"
        scores = sort_array(
            expr(f"transform(drawn.unit, other -> {score_sql})"), asc=False
        )
        fallback_queries = fallback_queries.withColumn(
            "floor", get(scores, k - 1)
        ).select(*queries.columns)
        queries = queries.filter(isnotnull("floor")).unionByName(fallback_queries)
    # The same dot product may round one tick lower when summed in a different order.
    return queries.withColumn("floor", coalesce(col("floor") - 1, lit(-2 * _TICKS)))


def _search_radius(dimensions: int) -> Column:
    """Return the maximum distance between rounded unit vectors that score at least ``floor``."""
    tolerance = 1 + sqrt(dimensions)
    return F.sqrt(2 * (_TICKS + tolerance - col("floor")) / _TICKS)


def _route_queries_to_leaves(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Copy each query to every leaf cell that may hold a vector scoring at least its ``floor``."""
    queries = queries.withColumn("reach", _search_radius(dimensions))
    for level, cells in enumerate(levels):
        queries = _descend_level(queries, cells, level, dimensions, "reach")
    return queries


def _search(
    queries: DataFrame, members: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` members that share a leaf cell and score at least ``floor``."""

    def find_top_k_in_cell(cell_queries: pa.Table, cell_members: pa.Table) -> pa.Table:
        cell_members = cell_members.sort_by("id")
        candidate_vectors = _to_matrix(cell_members["unit"], dimensions)
        results = []
        for batch_slice in _batch_slices(len(cell_queries), len(cell_members)):
            batch = cell_queries[batch_slice]
            scores = _compute_quantized_scores(
                _to_matrix(batch["unit"], dimensions), candidate_vectors
            )
            rows, columns = np.nonzero(scores >= batch["floor"].to_numpy()[:, None])
            order = np.lexsort((-scores[rows, columns], rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            rows, columns = rows[top_k], columns[top_k]
            arrays = [
                batch["id"].take(rows),
                cell_members["id"].take(columns),
                scores[rows, columns],
            ]
            results.append(pa.table(arrays, names=["id", "neighbour_id", "ticks"]))
        return pa.concat_tables(results)

    grouped_queries = _group_by_leaf(queries, "id", "unit", "floor")
    grouped_members = _group_by_leaf(members, "id", "unit")
    schema = "id BIGINT, neighbour_id BIGINT, ticks INT"
    candidates = grouped_queries.cogroup(grouped_members).applyInArrow(
        find_top_k_in_cell, schema
    )
    return get_top_k_per_group(candidates, ["id"], [desc("ticks"), "neighbour_id"], k)


def _find_nearest_per_row(
    unit_vectors: DataFrame, dimensions: int, k: int, cell_size: int
) -> DataFrame:
    """Return each ``id`` with a ``nearest`` array of the ``k`` rows closest to its unit vector."""
    # Among rows with the same unit vector, only the first k by ID can appear in any result.
    members = get_top_k_per_group(unit_vectors, ["unit"], ["id"], k)
    levels, members = _build_pivot_tree(members, dimensions, k, cell_size)
    routed_queries = _route_queries_to_leaves(
        _build_queries(members, levels, dimensions, k), levels, dimensions
    )
    sorted_neighbours = sort_array(
        collect_list(struct("place", "neighbour_id", "ticks"))
    )
    neighbours = _search(routed_queries, members, dimensions, k)
    neighbour_lists = materialize(
        neighbours.groupBy("id").agg(sorted_neighbours.alias("nearest"))
    )

    # The first row for each vector already has its neighbours, so only duplicates need a join.
    duplicate_vectors = materialize(members.filter(col("place") == 2).select("unit"))
    if duplicate_vectors.isEmpty():
        return neighbour_lists
    representatives = members.filter(col("place") == 1).select("id", "unit")
    representatives = materialize(semi_join(representatives, duplicate_vectors))
    shared_lists = materialize(
        neighbour_lists.join(representatives, "id")
    ).withColumnRenamed("id", "first_id")
    duplicate_rows = lookup(unit_vectors, shared_lists, ["unit"]).filter(
        col("id") != col("first_id")
    )
    return neighbour_lists.unionByName(duplicate_rows.select(*neighbour_lists.columns))


def find_cosine_neighbours(
    rows: DataFrame,
    key: str,
    vector_col: str,
    dimensions: int,
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours by cosine similarity, excluding the row itself.

    The output columns are ``key``, ``place``, ``neighbour_id`` and ``similarity``. Ties at nine
    decimals are broken by the smaller ID. Zero vectors can't be normalized and are excluded.
    """
    unit_vectors = materialize(
        rows.withColumn("norm", F.sqrt(dot(vector_col, vector_col, dimensions)))
        .filter(col("norm") > 0)
        .select(
            col(key).cast("bigint").alias("id"),
            transform(vector_col, lambda x: round_score(x / col("norm"))).alias("unit"),
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.neighbour_id != col("id")), 1, k
    )
    return (
        _find_nearest_per_row(unit_vectors, dimensions, k + 1, cell_size)
        .select("id", posexplode(neighbours).alias("index", "near"))
        .select("id", col("index") + 1, "near.neighbour_id", col("near.ticks") / _TICKS)
        .toDF(key, "place", "neighbour_id", "similarity")
    )
