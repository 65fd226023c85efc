"""Helpers for expressions that are unrolled over the elements of an array.

These expressions are built as SQL strings, which Spark parses in a single call. Building hundreds
of them from Column objects takes longer than running the query on a small input.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_double(value: float) -> str:
    """Format a number as a SQL literal that Spark parses as DOUBLE rather than DECIMAL."""
    return f"{float(value)!r}D"


def sql_array(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(elements)})")


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to enable Spark code generation."""
    return expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(length)))
