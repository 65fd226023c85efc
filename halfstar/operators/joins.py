"""Skew-tolerant many-to-one lookup joins against large tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, when

from halfstar.operators.skew import (
    SALT_COLUMN,
    pieces,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.tables import ID_COLUMNS
from halfstar.workspace import materialize

# Holds the ID of each row's target partition.
BLOCK_COLUMN = "_block"

# Estimated size of one hot key's row, counted against the broadcast threshold.
_BYTES_PER_KEY = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes of ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= get_broadcast_threshold(table.sparkSession)


def _left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        (
            col(key) == col(alias)
            if key in (*ID_COLUMNS, SALT_COLUMN, BLOCK_COLUMN)
            else col(key).eqNullSafe(col(alias))
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def lookup_in_blocks(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    """Left join ``rows`` already partitioned by ``BLOCK_COLUMN``, shuffling only ``table``.

    ``table`` must contain one copy of a key's row for each block that references the key.
    """
    return _left_join(
        rows, table.repartitionById(num_blocks, BLOCK_COLUMN), [*keys, BLOCK_COLUMN]
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    if partitions is None:
        return _left_join(rows, table, keys)
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    block_id = pmod(F.hash(*cast_keys), partitions)
    rows = rows.withColumn(BLOCK_COLUMN, block_id).repartitionById(
        partitions, BLOCK_COLUMN
    )
    return lookup_in_blocks(
        rows, table.withColumn(BLOCK_COLUMN, block_id), keys, partitions
    ).drop(BLOCK_COLUMN)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count: str | None = None,
    like: DataFrame | None = None,
    least_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``table``, which must have at most one row per join key.

    Spark chooses the join strategy; for a shuffle join, hot keys are salted. They are detected by
    sampling ``rows``, or ``like``, a DataFrame with the same keys that is cheaper to scan.
    Alternatively, ``count`` names a column of ``table`` with each key's expected row count, which
    is required for streaming input. In that case null IDs are salted too, since they have no count
    and never match. Keys with fewer than ``least_rows`` rows are never salted. If ``partitions`` is
    given, a shuffle uses exactly that many partitions.
    """
    if is_broadcastable(table):
        return _left_join(rows, table, keys)
    salt_counts = compute_salt_counts(
        table if count else like or rows, keys, count, least_rows
    )
    null_id_checks = [col(key).isNull() for key in keys if count and key in ID_COLUMNS]
    if salt_counts is None and not null_id_checks:
        return _shuffle_join(rows, table, keys, partitions)
    salt_counts = lit(1) if salt_counts is None else salt_counts
    null_salt_count = when(
        reduce(or_, null_id_checks, lit(False)), pieces(rows.sparkSession)
    )
    rows = salt_rows(rows, null_salt_count.otherwise(salt_counts))
    table = replicate_for_salts(table, salt_counts)
    return _shuffle_join(rows, table, [*keys, SALT_COLUMN], partitions).drop(
        SALT_COLUMN
    )


def select_hot_rows(table: DataFrame, count: str) -> DataFrame | None:
    """Materialize and return the rows with the highest ``count`` that fit in a broadcast.

    ``table`` should be materialized. Returns None if the selected rows cover less than a third of
    the total count, which is too little to justify a separate join.
    """
    key_budget = get_broadcast_threshold(table.sparkSession) // _BYTES_PER_KEY
    if key_budget <= 0:
        return None
    # Eight buckets per power of two, so the histogram has at most about 500 rows.
    count_bucket = floor(8 * log2(count))
    nonzero_df = table.filter(col(count) > 0)
    histogram = (
        nonzero_df.groupBy(count_bucket).agg(F.count("*"), F.sum(count)).collect()
    )
    min_bucket, covered_rows = None, 0
    for bucket, n_keys, n_rows in sorted(histogram, reverse=True):
        if (key_budget := key_budget - n_keys) < 0:
            break
        min_bucket = bucket
        covered_rows = covered_rows + n_rows
    if not covered_rows or 3 * covered_rows < sum(n_rows for *_, n_rows in histogram):
        return None
    return materialize(table.filter(count_bucket >= min_bucket))


def exclude_hot_keys(
    table: DataFrame, hot_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys :func:`lookup_with_hot_broadcast` leaves to its fallback."""
    if hot_df is None or not is_broadcastable(hot_df):
        return table
    return _left_join(table, hot_df.select(*keys), keys, "left_anti")


def lookup_with_hot_broadcast(
    rows: DataFrame,
    hot_df: DataFrame | None,
    keys: Sequence[str],
    fallback_lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast join the hot keys and pass only the remaining rows to ``fallback_lookup``.

    ``hot_df`` is the materialized hot-key subset of the lookup table. It is used only if it can be
    broadcast. ``rows`` is then scanned twice, so pass a materialized table or a cheap view of one.
    """
    if hot_df is None or not is_broadcastable(hot_df):
        return fallback_lookup(rows)
    cold_rows = exclude_hot_keys(rows, hot_df, keys)
    return _left_join(rows, hot_df, keys, "inner").unionByName(
        fallback_lookup(cold_rows)
    )


def lookup_counted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count: str,
    by_sample: bool = False,
) -> DataFrame:
    """Run :func:`lookup_with_hot_broadcast` against a materialized table with per-key row counts.

    ``count`` names the column with each key's expected row count. It also determines which keys to
    salt, unless ``by_sample`` is set, in which case the rows to be shuffled are sampled instead.
    """
    hot_df = (
        None
        if rows.isStreaming or is_broadcastable(table)
        else select_hot_rows(table, count)
    )
    cold_df = exclude_hot_keys(table, hot_df, keys)
    fallback_lookup = partial(
        lookup, table=cold_df, keys=keys, count=None if by_sample else count
    )
    return lookup_with_hot_broadcast(rows, hot_df, keys, fallback_lookup)


def _flag_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(rows, keys.withColumn("_mark", lit(True)), keys.columns)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct ``keys``, using :func:`lookup`."""
    return _flag_matches(rows, keys).filter(col("_mark").isNotNull()).drop("_mark")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of the distinct ``keys``, using :func:`lookup`."""
    return _flag_matches(rows, keys).filter(col("_mark").isNull()).drop("_mark")


class RepeatedLookup:
    """Join the same materialized rows to a new lookup table on each iteration of an algorithm.

    The first time a table is too large to broadcast, the rows are salted, partitioned, sorted and
    cached. After that, only the lookup tables are shuffled. Lost cache blocks are recomputed from
    the materialized rows.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._salts = lit(1)
        self._partitioned: DataFrame | None = None

    def attach(self, table: DataFrame) -> DataFrame:
        """Left join ``table`` to the rows; equivalent to ``lookup(rows, table, [key])``."""
        if is_broadcastable(table):
            return lookup(self._rows, table, [self._key])
        if self._partitioned is None:
            self._partition()
        salted_table = replicate_for_salts(table, self._salts)
        return _left_join(
            self._partitioned, salted_table, [self._key, SALT_COLUMN]
        ).drop(SALT_COLUMN)

    def _partition(self) -> None:
        salt_counts = compute_salt_counts(self._rows, [self._key])
        if salt_counts is not None:
            self._salts = salt_counts
        self._partitioned = (
            salt_rows(self._rows, self._salts)
            .repartition(
                get_shuffle_partitions(self._rows.sparkSession), self._key, SALT_COLUMN
            )
            .sortWithinPartitions(self._key, SALT_COLUMN)
            .persist()
        )
        # Populate the cache now, as the planner only sees its partitioning once it is loaded.
        self._partitioned.count()

    def close(self) -> None:
        """Unpersist the cached rows."""
        if self._partitioned is not None:
            self._partitioned.unpersist()
