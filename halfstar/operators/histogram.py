"""Equal-width histograms, computed from value counts and returned as tables ready to plot."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    log10,
    sequence,
    when,
)

from halfstar.functions.numeric import is_finite
from halfstar.operators.profile import numeric_value

DEFAULT_BINS = 30

# Measured in bin widths. Keeps a value on a bin edge in the lower bin despite rounding error.
_EDGE_TOLERANCE = 1e-8


def histogram(values: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute a histogram of ``value``, weighted by ``n``, for each ``measure``.

    Bins are right-closed and centred on multiples of their width, which is chosen so that the
    minimum and maximum fall in the first and last bin. Empty bins are kept, non-finite values are
    dropped, and a constant measure gets a single bin.
    """
    if bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {bins}")
    values = values.filter(is_finite("value"))
    low = col("low")
    width = col("width")
    origin = col("origin")
    first_edge = width / 2 + floor((low - width / 2) / width) * width
    bin_specs = (
        values.groupBy("measure")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("width", (col("high") - low) / (bins - 1))
        .withColumn("origin", when(width > 0, first_edge).otherwise(low))
    )
    bin_index = when(
        width > 0, ceil((col("value") - origin) / width - _EDGE_TOLERANCE) - 1
    )
    # Safe to broadcast: one row per measure.
    binned_values = values.join(broadcast(bin_specs), "measure").select(
        "measure",
        origin,
        width,
        greatest(bin_index, lit(0)).cast("int").alias("bin"),
        "n",
    )
    all_bin_indices = sequence(lit(0), when(width > 0, bins - 1).otherwise(0))
    empty_bins = bin_specs.select(
        "measure",
        origin,
        width,
        explode(all_bin_indices).alias("bin"),
        lit(0).alias("n"),
    )
    lower_edge = origin + col("bin") * width
    return (
        binned_values.unionByName(empty_bins)
        .withColumns({"lower_edge": lower_edge, "upper_edge": lower_edge + width})
        .groupBy("measure", "bin", "lower_edge", "upper_edge")
        .agg(F.sum("n").alias("n"))
    )


def compute_value_histograms(
    counts: DataFrame, dimensions: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of each numeric dimension's values, weighted by row count."""
    values = counts.filter(col("dimension").isin(*dimensions)).select(
        col("dimension").alias("measure"), numeric_value().alias("value"), "n"
    )
    return histogram(values, bins)


def compute_activity_histograms(
    counts: DataFrame, measure_by_dimension: Mapping[str, str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram of the log10 row count per id for each dimension."""
    values = counts.filter(col("dimension").isin(*measure_by_dimension)).select(
        col("dimension").alias("measure"), log10("n").alias("value"), lit(1).alias("n")
    )
    return histogram(values.replace(dict(measure_by_dimension), subset="measure"), bins)
