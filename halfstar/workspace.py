"""Intermediate tables, kept in the folder that the cluster shares (``spark.checkpoint.dir``).

Writing a result down, rather than caching it, does three things at once: it survives the loss of
any executor, it cuts the lineage of multi-pass fits, and it gives Spark the result's true size, on
which the choice between a broadcast and a shuffle join rests.
"""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("intermediate_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique output path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/halfstar-output/{uuid4().hex}"


@contextmanager
def intermediate_tables() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block or decorated function when it exits.

    Any results that depend on them must be written or collected before then.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _store(
    rows: DataFrame, spark: SparkSession, by: Sequence[str] = ()
) -> tuple[DataFrame, TemporaryFolder]:
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/halfstar-scratch")
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    writer = rows.write.partitionBy(*by) if by else rows.write
    writer.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def materialize(
    rows: DataFrame, session: SparkSession | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back in ``session`` (default: their own).

    The table is kept until the enclosing :func:`intermediate_tables` scope exits, or otherwise
    until the application ends. It is partitioned by the columns in ``by``, which move to the end of
    the schema and allow partition pruning.
    """
    return _store(rows, session or rows.sparkSession, by)[0]


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Call :func:`materialize` with shuffle file cleanup enabled, unless the session disables it.

    Without cleanup, shuffle files remain until garbage collection happens to run on the driver.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(conf.unset, _SHUFFLE_CLEANUP_CONF)
        return materialize(rows)


def materialize_all(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """:func:`materialize` several independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


class IterationCheckpointer:
    """Materializes the state of each iteration, keeping only the latest on disk."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previously returned DataFrame must not be read again."""
        checkpointed_df, folder = _store(rows, rows.sparkSession)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpointed_df
