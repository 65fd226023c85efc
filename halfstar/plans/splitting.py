"""Queries that create, repair and compare train/validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.jobs import datasets
from halfstar.operators import split
from halfstar.operators.profile import compute_rating_value_counts
from halfstar.operators.timeline import with_prior_mean
from halfstar.operators.trends import compute_split_distances
from halfstar.plans.inputs import read_catalogue, read_probe, read_train
from halfstar.sources.sinks import write_table
from halfstar.sources.tables import read_table
from halfstar.workspace import resolve_output_folder


def prepare_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the zip archives and write the training and validation tables."""
    archives_df = read_table(spark, data_dir, "rating_archives")
    return datasets.prepare(archives_df, resolve_output_folder(spark, output))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic, exact 10% of each rating stratum in the training data as holdout."""
    return split.stratified_holdout(read_train(spark, data_dir))


def partition_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 10% holdout and the other rows as separate partitions, before coverage repair."""
    flagged_df = stratified_holdout(spark, data_dir)
    split_df = flagged_df.withColumn("dataset", split.dataset(col("held"))).drop(
        "stratum", "held"
    )
    return write_table(
        split_df,
        f"{resolve_output_folder(spark, output)}/ratings",
        partition_by="dataset",
    )


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training data 90/10, moving holdout rows with unseen users or movies back."""
    return split.split_with_coverage(read_train(spark, data_dir))


def latest_rating_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by time rather than at random, holding out the latest 10% of each user's ratings."""
    return split.temporal_holdout(read_train(spark, data_dir))


def _flag_probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.flag_known_ids(
        read_probe(spark, data_dir), read_train(spark, data_dir)
    )


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows whose user and movie both appear in the training data."""
    known_df = split.side(_flag_probe_coverage(spark, data_dir), split.VALIDATION)
    return known_df.drop("user_known", "movie_known")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows with a user or movie unseen in training, with a flag for each ID."""
    return split.side(_flag_probe_coverage(spark, data_dir), split.TRAIN)


def restore_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data with the rejected probe rows appended."""
    return split.append_unscorable_rows(
        read_train(spark, data_dir), _flag_probe_coverage(spark, data_dir)
    )


def repair_probe_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write unscorable probe rows with the training data and return each probe row's dataset."""
    flagged_df = datasets.repair_coverage(
        read_train(spark, data_dir),
        read_probe(spark, data_dir),
        resolve_output_folder(spark, output),
    )
    return flagged_df.select("probe_id", "user_known", "movie_known", "dataset")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating, genre and year distributions of the training and probe data."""
    dimensions = ["rating", "genres", "year_release", "year_eval"]
    combined_df = split.union_splits(
        read_train(spark, data_dir), read_probe(spark, data_dir)
    )
    counts_df = compute_rating_value_counts(
        combined_df, read_catalogue(spark, data_dir), dimensions, by=["dataset"]
    )
    return compute_split_distances(counts_df, dimensions)


def prior_movie_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped rating with the mean of its movie's strictly earlier ratings."""
    return with_prior_mean(read_train(spark, data_dir).dropna(subset="ts"), "movie_id")
