"""Column definitions and a reader for the Parquet tables of a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from halfstar.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed for it in ``COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])


def is_held_out() -> Column:
    """Flag the 25% of documents held out from model training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
