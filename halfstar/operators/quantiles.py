"""Exact quantiles from value counts, without shuffling a whole column to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from halfstar.operators.ordering import with_running_sums

QUARTILES = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}


def _value_at(index: Column) -> Column:
    """Return an aggregate expression for the value at zero-based ``index`` of the sorted column."""
    contains_index = (col("n_before") <= index) & (index < col("n_before") + col("n"))
    return F.max(when(contains_index, col("value")))


def _quantile(probability: float) -> Column:
    position = (col("n_total") - 1) * probability
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability ``p``.

    ``counts`` holds the frequency ``n`` of each ``value`` in its group. Quantiles are linearly
    interpolated at position ``p * (total - 1)``, which is type 7 of Hyndman and Fan (1996).
    """
    cumulative_counts = with_running_sums(
        counts.select(*group_cols, "value", "n"), group_cols, ["value"], ["n"]
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *[
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
