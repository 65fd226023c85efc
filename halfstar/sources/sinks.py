"""Output sinks. Each overwrites any previous output and returns the written data, read back."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from halfstar.session import run_concurrently

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def reconcile_row_counts(label: str, expected: int, actual: int) -> None:
    """Raise :class:`ReconciliationError` if the counts show dropped or duplicated rows."""
    if actual != expected:
        raise ReconciliationError(f"{label}: expected {expected}, found {actual}")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet, optionally partitioned by a column."""
    if partition_by:
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    log.info("Stored %s", path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_delimited(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV files, each with a header."""
    rows.write.mode("overwrite").csv(path, header=True)
    log.info("Stored %s", path)
    return rows.sparkSession.read.csv(
        path, schema=rows.schema, header=True, mode="FAILFAST"
    )
