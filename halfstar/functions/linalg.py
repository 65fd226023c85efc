"""Batched solvers for small linear systems, for which Spark has no built-in function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from halfstar.functions.sqltext import sql_array, sql_double

# Systems with at most this many unknowns are small enough to inline as column expressions.
MAX_INLINE_UNKNOWNS = 8


def solve_ridge(
    gram: Column | str, moment: Column | str, penalties: list[float]
) -> Column:
    """Solve ``(G + diag(penalties)) x = moment`` for each row using a vectorized Arrow UDF.

    ``gram`` holds the upper triangle of the symmetric matrix ``G`` in row-major order.
    """
    size = len(penalties)

    @arrow_udf("array<double>")
    def solve(grams: pa.Array, moments: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(size)
        entries = grams.flatten().to_numpy().reshape(-1, len(row_idx))
        matrices = np.empty((len(entries), size, size))
        matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = entries
        rhs = moments.flatten().to_numpy().reshape(-1, size, 1)
        solutions = np.linalg.solve(matrices + np.diag(penalties), rhs)
        offsets = np.arange(len(entries) + 1, dtype=np.int32) * size
        return pa.ListArray.from_arrays(offsets, solutions.ravel())

    return solve(gram, moment)


def with_ridge_solution(
    df: DataFrame, gram: str, moment: str, penalties: list[float]
) -> DataFrame:
    """Add a ``solution`` column equivalent to :func:`solve_ridge`, using Gaussian elimination.

    Intended for up to ``MAX_INLINE_UNKNOWNS`` unknowns. It uses only column expressions, so unlike
    with a Python UDF, Spark retains the partitioning information. The matrix must be positive
    definite, since no pivoting is performed.
    """
    size, input_columns = len(penalties), df.columns

    def cell_name(row: int, column: int) -> str:
        return f"_cell_{row}_{column}"

    def with_exprs(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
        return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

    upper_indices = [(i, j) for i in range(size) for j in range(i, size)]
    rhs_indices = [(i, size) for i in range(size)]
    matrix_exprs = {
        cell_name(i, j): f"`{gram}`[{index}]"
        + (f" + {sql_double(penalties[i])}" if i == j else "")
        for index, (i, j) in enumerate(upper_indices)
    }
    df = with_exprs(
        df, matrix_exprs | {cell_name(i, j): f"`{moment}`[{i}]" for i, j in rhs_indices}
    )
    for k in range(size - 1):
        elimination_exprs = {
            cell_name(
                i, j
            ): f"{cell_name(i, j)} - {cell_name(k, i)} / {cell_name(k, k)} * {cell_name(k, j)}"
            for i, j in upper_indices + rhs_indices
            if i > k
        }
        df = with_exprs(df, elimination_exprs)
    for i in reversed(range(size)):
        solved_terms = "".join(
            f" - {cell_name(i, j)} * {cell_name(j, size)}" for j in range(i + 1, size)
        )
        df = with_exprs(
            df,
            {
                cell_name(
                    i, size
                ): f"({cell_name(i, size)}{solved_terms}) / {cell_name(i, i)}"
            },
        )
    return df.select(
        *input_columns,
        sql_array(cell_name(i, j) for i, j in rhs_indices).alias("solution"),
    )
