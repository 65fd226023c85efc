"""Numeric expressions shared by profiles, models and rankings."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

# Round scores before comparing them, so that floating-point summation order can't break ties.
SCORE_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinity, in a form that allows Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -inf) & (value < inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), as_column(value))


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, SCORE_DECIMALS)


def double(value: float | None) -> Column:
    """Return a literal of type DOUBLE, even if the value is null."""
    return lit(value).cast("double")


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero; exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the exact ceiling division of a non-negative integer."""
    return truncating_div(dividend + (divisor - 1), divisor)


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))
