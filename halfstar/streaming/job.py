"""Base class and shared configuration for streaming jobs.

The feed has at-least-once delivery, and events may arrive weeks late. No job therefore sets a
watermark: each event is counted once however late it is, and results are corrected when it arrives.
The trade-off is unbounded state, which is why it is kept in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.workspace import intermediate_tables, materialize

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for any unset state store configs to queries started in the block."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query with its checkpoint and result tables in one ``output`` folder.

    A job restarted on the same folder resumes from its checkpoint. Spark then replays the
    uncommitted batch, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    def staged(self, batch: DataFrame) -> DataFrame:
        """Materialize the batch as an intermediate table in the job's own Spark session.

        It can then be reread without rerunning the stateful operators, and its joins get adaptive
        query execution and skew handling, which are disabled in a stateful stream's session.
        """
        return materialize(batch, self.spark)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        with _use_state_store_defaults(self.spark):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .foreachBatch(intermediate_tables()(self.write_batch))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
