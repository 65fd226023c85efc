"""The service's Parquet tables. Schemas are declared, never inferred."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources import folders

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "probe_ratings": "probe_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, "
        "logged_at TIMESTAMP"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts BIGINT",
    "movie_updates": (
        "change_id BIGINT, movie_id BIGINT, title STRING, genres STRING, is_removed BOOLEAN"
    ),
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, line STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
}

# Entity ID columns. Their cardinality grows with the data, and a null ID identifies no entity.
# In any other key column, null is treated as a regular value.
ID_COLUMNS = ("user_id", "movie_id")

# Input size limit per micro-batch. A larger backlog is processed in several batches.
BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    if not folders.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # The file source requires a folder or a glob. This glob also matches a single file.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(glob_pattern)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
