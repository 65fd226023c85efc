"""Skew-tolerant running sums, row positions and top-k selection per group.

A window function sorts each group in a single task. To avoid that, hot groups are range-partitioned
into consecutive slices. Windows run within each slice, offset by the total of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from halfstar.operators.skew import (
    build_hot_key_predicate,
    get_hot_key_threshold,
    pieces,
)
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1
_GLOBAL_GROUP_COLUMN = "_whole_table"


def _slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    least_rows: int,
) -> DataFrame:
    """Range-partition rows into numbered slices. Materialized because range bounds are sampled."""
    num_slices = min(pieces(df.sparkSession), 4 * df.count() // least_rows + 1)
    return materialize(
        # Break ties by source partition so that long runs of equal rows are split too.
        df.withColumn(_SLICE_COLUMN, spark_partition_id())
        .repartitionByRange(num_slices, *group_cols, *order_by, _SLICE_COLUMN)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )


def _add_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's sums over preceding slices (``_carry_*``) and all slices (``_whole_*``)."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_key = struct(*group_cols, _SLICE_COLUMN)
    offsets = (
        sliced_df.groupBy(*group_cols, _SLICE_COLUMN)
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            slice_key.alias("_piece"),
            *[
                F.sum(column).over(preceding_window).alias(f"_carry_{column}")
                for column in value_cols
            ],
            *[
                F.sum(column).over(group_window).alias(f"_whole_{column}")
                for column in value_cols
            ],
        )
    )
    # Each offset row marks the start of a slice or a hot group. Both counts are bounded by the
    # number of shuffle partitions, so the broadcast doesn't grow with the data.
    return sliced_df.join(broadcast(offsets), slice_key == col("_piece"), "left")


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    least_rows: int | None = None,
) -> DataFrame:
    """For each value column ``v``, add ``v_before`` and ``v_total``.

    ``v_before`` sums the preceding rows of the group and ``v_total`` sums the whole group. Ties in
    ``order_by`` are ordered nondeterministically. Empty ``group_cols`` treats all rows as one
    group. ``df`` is scanned more than once, so pass a materialized table or a cheap view of one.
    Groups with fewer than ``least_rows`` rows are never sliced.
    """
    input_cols = df.columns
    least_rows = least_rows or get_hot_key_threshold(df.sparkSession)
    if group_cols:
        is_hot = build_hot_key_predicate(df, group_cols, least_rows=least_rows)
    else:
        df = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
        group_cols = [_GLOBAL_GROUP_COLUMN]
        is_hot = lit(True)

    window = Window.partitionBy(*group_cols)
    if is_hot is not None:
        sliced_df = _slice(df.filter(is_hot), group_cols, order_by, least_rows)
        unsliced_df = df.filter(~is_hot).withColumn(_SLICE_COLUMN, lit(_UNSLICED))
        df = _add_slice_offsets(sliced_df, group_cols, value_cols).unionByName(
            unsliced_df, allowMissingColumns=True
        )
        # Use an explicit partition count, or AQE would coalesce slices that compress well.
        df = df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_cols, _SLICE_COLUMN
        )
        window = Window.partitionBy(*group_cols, _SLICE_COLUMN)
    preceding_window = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )

    sums = []
    for column in value_cols:
        running_sum = coalesce(F.sum(column).over(preceding_window), lit(0))
        total = F.sum(column).over(window)
        if is_hot is not None:
            running_sum += coalesce(f"_carry_{column}", lit(0))
            total = coalesce(f"_whole_{column}", total)
        sums += [running_sum.alias(f"{column}_before"), total.alias(f"{column}_total")]
    return df.select(*input_cols, *sums)


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    least_rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    numbered_df = with_running_sums(
        df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"], least_rows
    )
    return numbered_df.drop("_row").withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_size"}
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), using map-side aggregation."""
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = F.max(struct(*order_by, *other_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)
