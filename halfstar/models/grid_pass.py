"""Fit per-id effects for a penalty grid and subtract them from the rows in a single pass.

Built-in aggregates would need a sum per penalty, a join of those wide sums back to the rows, and a
second sum per penalty. Instead, the narrow rows are shuffled once and sorted by id. Each id's rows
are then contiguous within a task, which vectorizes all three steps over bounded chunks.

An id is *open* if its rows can't be processed together: it is a hot key salted across several
tasks, or it is larger than a chunk. Open ids are only partially aggregated, and the caller
finalizes those few aggregates.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.skew import SALT_COLUMN, salt_rows
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1 << 17

_FITTED, _LEFT, _OPEN = range(3)
_NUMBERS = ("n", "residual", "_first_n", "_first_sum")
# Separate columns let column pruning skip the many id sums when reading the few cell sums.
_SUM_COLUMNS = (
    "_kind TINYINT, n BIGINT, _id_sums ARRAY<DOUBLE>, _cell_sums ARRAY<DOUBLE>"
)


class GridSums(NamedTuple):
    """DataFrames with a row count ``n`` and a ``residual`` array holding one sum per penalty.

    ``fitted`` has one row per non-open id. ``left`` has the residuals after subtracting those ids'
    effects, grouped by the later columns. ``open`` is grouped by open id and the later columns.
    """

    fitted: DataFrame
    left: DataFrame
    open: DataFrame


def _find_id_run_starts(ids: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal ids. Each null is a separate run."""
    is_boundary = pc.not_equal(ids[1:], ids[:-1]).fill_null(True)
    return np.flatnonzero(np.append(True, is_boundary.to_numpy(zero_copy_only=False)))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], key: str, chunk_rows: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(chunk, is_first_id_split)`` pairs, splitting on id boundaries where possible."""
    buffer, is_first_id_split = [], False
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_rows:
            rows = pa.concat_batches(buffer)
            if last_run_start := _find_id_run_starts(rows[key])[-1]:
                yield rows[:last_run_start], is_first_id_split
                buffer = [rows[last_run_start:]]
                is_first_id_split = False
            else:
                yield rows, True
                buffer, is_first_id_split = [], True
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer), is_first_id_split


def _factorize_rows(labels: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    indexed = labels.append_column("_row", pa.array(np.arange(len(labels))))
    cells = indexed.group_by(labels.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    row_indices = cells["_row_list"].combine_chunks()
    codes = np.empty(len(labels), np.int64)
    codes[row_indices.flatten().to_numpy()] = (
        row_indices.value_parent_indices().to_numpy()
    )
    return cells.drop_columns("_row_list"), codes


def _to_list_array(sums: np.ndarray, is_null: pa.Array | None = None) -> pa.Array:
    """Convert a matrix with one row per penalty to a list array with one list per column."""
    offsets = np.arange(0, sums.size + 1, len(sums))
    return pa.ListArray.from_arrays(offsets, sums.T.ravel(), mask=is_null)


def _fit_chunk(
    rows: pa.RecordBatch,
    is_first_id_split: bool,
    key: str,
    later_columns: Sequence[str],
    penalties: Sequence[float],
) -> pa.Table:
    run_starts = _find_id_run_starts(rows[key])
    run_lengths = np.diff(run_starts, append=len(rows))
    is_open = np.logical_or.reduceat(
        rows["_is_open"].to_numpy(zero_copy_only=False), run_starts
    )
    is_open[0] |= is_first_id_split
    is_open_row = np.repeat(is_open, run_lengths)
    labels = {
        key: pc.if_else(is_open_row, rows[key], None),
        "_kind": np.where(is_open_row, _OPEN, _LEFT),
        "_is_unknown": rows["_first_sum"].is_null(),
    }
    cells, cell_indices = _factorize_rows(
        pa.table(labels | {name: rows[name] for name in later_columns})
    )

    n, residual, first_n, first_sum = (
        np.asarray(rows[name], float) for name in _NUMBERS
    )
    id_counts = np.add.reduceat(n, run_starts)
    weighted_first_sum = n * first_sum
    id_sums, cell_sums = (
        np.empty((len(penalties), len(groups))) for groups in (run_starts, cells)
    )
    for slot, penalty in enumerate(penalties):
        adjusted_residual = residual - weighted_first_sum / (first_n + penalty)
        id_sums[slot] = np.add.reduceat(adjusted_residual, run_starts)
        effects = np.where(is_open, 0, id_sums[slot] / (id_counts + penalty))
        cell_sums[slot] = np.bincount(
            cell_indices, adjusted_residual - n * np.repeat(effects, run_lengths)
        )

    fitted = {
        key: rows[key].take(run_starts[~is_open]),
        "_kind": np.full(np.count_nonzero(~is_open), _FITTED),
        "n": id_counts[~is_open],
        "_id_sums": _to_list_array(id_sums[:, ~is_open]),
    }
    cells = cells.append_column(
        "n", pa.array(np.bincount(cell_indices, n))
    ).append_column(
        "_cell_sums", _to_list_array(cell_sums, cells["_is_unknown"].combine_chunks())
    )
    return pa.concat_tables([pa.table(fitted), cells], promote_options="default")


def compute_grid_sums(
    cells: DataFrame,
    first_stage_stats: tuple[Column, Column],
    key: str,
    later_columns: Sequence[str],
    penalties: Sequence[float],
    salt_counts: Column | None = None,
) -> GridSums:
    """Materialize ``n`` and ``residual`` sums for the id ``key``, net of the first key's effects.

    ``first_stage_stats`` is the row count and residual sum for a cell's value of the first key. If
    they are null, the cell is counted but has no residual, and its id stays open. Null ids also
    stay open.
    """
    salt_counts = lit(1) if salt_counts is None else salt_counts
    chunk_rows = CHUNK_ROWS
    labels = cells.select(key, *later_columns).schema.toNullable()
    schema = StructType([*labels, *StructType.fromDDL(_SUM_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, is_first_id_split in _iter_chunks(batches, key, chunk_rows):
            sums = _fit_chunk(rows, is_first_id_split, key, later_columns, penalties)
            yield from sums.select(arrow_schema.names).cast(arrow_schema).to_batches()

    is_open = (salt_counts > 1) | isnull(key) | isnull("_first_sum")
    sums_df = materialize(
        salt_rows(cells, salt_counts)
        .repartition(get_shuffle_partitions(cells.sparkSession), key, SALT_COLUMN)
        .sortWithinPartitions(key)
        .withColumns(
            {"_first_n": first_stage_stats[0], "_first_sum": first_stage_stats[1]}
        )
        .select(key, *later_columns, *_NUMBERS, is_open.alias("_is_open"))
        .mapInArrow(fit_batches, schema)
    )

    def select_kind(kind: int, columns: Sequence[str], sums_col: str) -> DataFrame:
        rows = sums_df.where(col("_kind") == kind)
        return rows.select(*columns, "n", col(sums_col).alias("residual"))

    return GridSums(
        select_kind(_FITTED, [key], "_id_sums"),
        select_kind(_LEFT, later_columns, "_cell_sums"),
        select_kind(_OPEN, [key, *later_columns], "_cell_sums"),
    )
