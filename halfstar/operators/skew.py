"""Detect and salt hot keys, which have too many rows for a single task.

Marking a key as hot affects only how its rows are partitioned, never the result. Estimated counts
are therefore sufficient, and false positives are harmless.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
)

from halfstar.session import get_shuffle_partitions
from halfstar.sources.tables import ID_COLUMNS

SALT_COLUMN = "_salt"

# Session config: minimum row count for a key to be worth salting.
HOT_KEY_ROWS_CONF = "spark.halfstar.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLE_HITS = 100
_MAX_SHARE_DIVISOR = 256

# Session config: target rows per task for stages that sort or hash their entire input.
TASK_ROWS_CONF = "spark.halfstar.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the session's value for ``HOT_KEY_ROWS_CONF``."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def compute_skew_threshold(df: DataFrame) -> int:
    """Return a ``least_rows`` threshold: half a materialized table's rows per shuffle partition.

    Use it for rows so wide or expensive that salting pays off well below ``HOT_KEY_ROWS_CONF``.
    """
    spark = df.sparkSession
    half_partition_rows = df.count() // (2 * get_shuffle_partitions(spark))
    return max(
        half_partition_rows, min(get_hot_key_threshold(spark), _MAX_SHARE_DIVISOR)
    )


def pieces(spark: SparkSession) -> int:
    """Return the number of splits per table, high enough for hashing to distribute them evenly."""
    return 4 * get_shuffle_partitions(spark)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the session's value for ``TASK_ROWS_CONF``."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``TASK_ROWS_CONF``."""
    spark = df.sparkSession
    return max(
        get_shuffle_partitions(spark), ceil(df.count() / get_max_task_rows(spark))
    )


def compute_salt_counts(
    df: DataFrame,
    keys: Sequence[str],
    count: str | None = None,
    least_rows: int | None = None,
) -> Column | None:
    """Return the number of salts for each value of ``keys``, or None if no key needs salting.

    A key is hot if it has at least half the rows of an average shuffle partition, so at most two
    keys per partition are collected, regardless of data size. Each gets its proportional share of
    :func:`pieces`, rounded up to a power of two. If ``count`` names a column, ``df`` must have one
    row per key with that count; otherwise counts are estimated from a sample. Keys with fewer than
    ``least_rows`` rows (default: the ``HOT_KEY_ROWS_CONF`` setting) are not salted.
    """
    spark = df.sparkSession
    least_rows = least_rows or get_hot_key_threshold(spark)
    # Cast so that the hash also matches on tables whose keys have narrower or wider types.
    cast_keys = [
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    ]
    hash_expr = f"xxhash64({', '.join(cast_keys)})"
    if count:
        counts = df.selectExpr(f"{hash_expr} AS digest", f"`{count}` AS n")
    else:
        fraction = min(1.0, _SAMPLE_HITS / least_rows)
        sample = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .selectExpr(f"{hash_expr} AS digest")
        )
        counts = sample.groupBy("digest").agg((F.count("*") / fraction).alias("n"))
    share = try_divide("n", counts.agg(F.sum("n")).scalar())
    candidates = counts.filter(col("n") >= least_rows).withColumn(
        "pieces", share * pieces(spark)
    )

    hashes_by_salt_count = defaultdict(list)
    for row in candidates.filter(col("pieces") >= 2).collect():
        hashes_by_salt_count[2 ** ceil(log2(row.pieces))].append(f"{row.digest}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    count: str | None = None,
    least_rows: int | None = None,
) -> Column | None:
    """Return a predicate for the keys :func:`compute_salt_counts` would salt, or None if none."""
    salt_count = compute_salt_counts(df, keys, count, least_rows)
    return None if salt_count is None else salt_count > 1


def salt_rows(df: DataFrame, salt_count: Column) -> DataFrame:
    """Add ``SALT_COLUMN``, distributing each key's rows across ``salt_count`` values.

    The salt is a hash of the row's ids and its source partition id. This also spreads exact
    duplicates, and a task retried after executor loss assigns every row the same salt.
    """
    id_columns = [column for column in ID_COLUMNS if column in df.columns]
    return df.withColumn(
        SALT_COLUMN, pmod(F.hash(spark_partition_id(), *id_columns), salt_count)
    )


def replicate_for_salts(table: DataFrame, salt_count: Column) -> DataFrame:
    """Add ``SALT_COLUMN`` to the other side of a salted join, replicating each row per salt."""
    return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), salt_count - 1)))


def aggregate_wide(
    df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    agg_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply an aggregation by ``keys`` whose partial aggregates are much wider than an input row.

    Map-side aggregation saves nothing when each of a key's few rows is in a different task, so
    those rows are shuffled first and then aggregated. Hot keys still use map-side aggregation.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    if is_hot is None:
        return agg_fn(df.repartition(num_partitions, *keys))
    non_hot_df = df.filter(~is_hot).repartition(num_partitions, *keys)
    return agg_fn(non_hot_df).unionByName(agg_fn(df.filter(is_hot)))
