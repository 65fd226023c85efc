"""Common input readers. Models are trained on ``ratings`` and evaluated on ``probe_ratings``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.features import filter_finite_ratings, prepare_training_rows
from halfstar.sources.tables import read_table


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical rows that have a finite rating, including duplicates."""
    return filter_finite_ratings(read_table(spark, data_dir, "ratings"))


def read_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the held-out rows that have a finite rating."""
    return filter_finite_ratings(read_table(spark, data_dir, "probe_ratings"))


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue."""
    return read_table(spark, data_dir, "movies")


def read_enriched_train(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add genres, release year and rating year to :func:`read_train`, limited to ``columns``."""
    return prepare_training_rows(
        read_train(spark, data_dir), read_catalogue(spark, data_dir), columns
    )


def read_enriched_probe(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add genres, release year and rating year to :func:`read_probe`, limited to ``columns``."""
    return prepare_training_rows(
        read_probe(spark, data_dir), read_catalogue(spark, data_dir), columns
    )
