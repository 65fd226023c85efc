"""Limit the peak disk usage of a multi-step operator to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from halfstar.workspace import intermediate_tables, materialize

# A task holds several off-heap copies of each Arrow batch, and Spark's default batch size is 64 MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Lets Spark write tables with few partition directories without a sort, which could spill.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def _set_if_unset(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``SMALL_BATCH_CONF`` to the session unless a batch size is already configured.

    Operators never call this. It is meant for applications, whose writes trigger the final steps of
    the operators.
    """
    _set_if_unset(spark, SMALL_BATCH_CONF)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables on exit and shuffle files after each action within the block.

    The block runs with ``SMALL_BATCH_CONF``. Existing session settings take precedence and are left
    unchanged.
    """
    temporary_keys = _set_if_unset(spark, SMALL_BATCH_CONF | _LOW_DISK_CONF)
    try:
        with intermediate_tables():
            yield
    finally:
        for key in temporary_keys:
            spark.conf.unset(key)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run in a :func:`scratch_space`, materializing its result outside it."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_space(df.sparkSession):
            return outer_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper
