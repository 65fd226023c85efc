"""Strict parsers for the fields of a delimited line.

Spark's built-in casts are too lenient for raw input: they accept ``+5``, ``1e3`` and ``Infinity``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when


def trim_field(field: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(field, lit(" \t"))


def as_integer(field: Column) -> Column:
    """Parse digits with an optional minus sign as BIGINT; null if malformed or on overflow."""
    return when(field.rlike(r"\A-?[0-9]++\z"), field.try_cast("bigint"))


def as_decimal(field: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as DOUBLE; null if malformed."""
    return when(field.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), field.try_cast("double"))
