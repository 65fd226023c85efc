"""End-to-end study pipeline, from raw input to leaderboard, run as resumable stages.

Output folder layout::

    datasets/       train, validation and quarantined records
    profile/        summary statistics, distinct counts, histograms and top-N lists
    models/         effect tables for each model chain, the tuning curve and error metrics
    leaderboard/    the ten models, with the best one flagged
"""

import logging
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from halfstar.jobs.datasets import prepare, prepare_blocks, prepare_lines
from halfstar.jobs.publishing import write_leaderboard
from halfstar.jobs.report import write_report
from halfstar.models.leaderboard import compare_models
from halfstar.models.tuning import mark_best
from halfstar.operators.features import TRAINING_COLUMNS
from halfstar.operators.profile import compute_value_counts
from halfstar.operators.split import (
    HOLDOUT_SHARE,
    SEED,
    TRAIN,
    VALIDATION,
    union_splits,
)
from halfstar.session import run_concurrently
from halfstar.sources import folders
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    extract_archive_folder,
)
from halfstar.sources.lines import TEXT_ORDER_COLUMNS, read_text_lines
from halfstar.sources.sinks import write_table
from halfstar.sources.tables import SCHEMAS
from halfstar.workspace import intermediate_tables, materialize

log = logging.getLogger(__name__)

SOURCE_FORMATS = ("table", "zip", "text")


class StageRunner:
    """Run named stages, skipping those already completed for the same ``inputs`` fingerprint."""

    def __init__(self, spark: SparkSession, output: str, inputs: str):
        self._spark = spark
        self._output = output
        self._inputs = inputs

    def run(self, name: str, write_stage: Callable[[str], object]) -> str:
        """Call ``write_stage`` unless the stage is up to date, and return its output folder."""
        folder = f"{self._output}/{name}"
        marker_path = f"{self._output}/_finished/{name}"
        marker_matches = (
            folders.read_marker_file(self._spark, marker_path) == self._inputs
        )
        if marker_matches and folders.exists(self._spark, folder):
            log.info("Keeping the finished stage in %s", folder)
            return folder
        # Clear the marker first so that an interrupted write is never treated as complete.
        folders.write_note(self._spark, marker_path, "")
        with intermediate_tables():
            write_stage(folder)
        folders.write_note(self._spark, marker_path, self._inputs)
        return folder


def _fingerprint_inputs(spark: SparkSession, source: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    files = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def _write_profile(train: DataFrame, validation: DataFrame, folder: str) -> None:
    counts = compute_value_counts(
        union_splits(train, validation), TRAINING_COLUMNS, by=["dataset"]
    )
    write_report(materialize(counts), folder)


def _write_models(train: DataFrame, validation: DataFrame, folder: str) -> None:
    comparison = compare_models(train, validation)
    save_tasks = [
        partial(model.save, f"{folder}/{name}")
        for name, model in comparison.models.items()
    ]
    run_concurrently(
        train.sparkSession, partial(write_leaderboard, comparison, folder), *save_tasks
    )


def _write_ranking(
    train: DataFrame, validation: DataFrame, models: str, folder: str
) -> None:
    row_counts = {"n_train": train.count(), "n_validation": validation.count()}
    metrics = train.sparkSession.read.parquet(f"{models}/leaderboard")
    metrics = metrics.withColumns(
        {name: lit(n).cast("bigint") for name, n in row_counts.items()}
    )
    write_table(mark_best(metrics, ["step"]), folder)


def _run_stages(
    spark: SparkSession,
    output: str,
    inputs: str,
    write_datasets: Callable[[str], object],
) -> DataFrame:
    runner = StageRunner(spark, output, inputs)
    datasets_path = runner.run("datasets", write_datasets)
    splits = [
        spark.read.parquet(f"{datasets_path}/{name}") for name in (TRAIN, VALIDATION)
    ]
    _, models_path = run_concurrently(
        spark,
        lambda: runner.run("profile", partial(_write_profile, *splits)),
        lambda: runner.run("models", partial(_write_models, *splits)),
    )
    return spark.read.parquet(
        runner.run("leaderboard", partial(_write_ranking, *splits, models_path))
    )


def run_study(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "table",
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Run or resume the study and return the persisted leaderboard.

    Depending on ``source_format``, ``source`` is a Parquet ``table`` of archives, a folder of
    ``zip`` files, or a folder with the ``text`` files ``ratings.dat`` and ``movies.dat`` at any
    depth. Completed stages in ``output`` are reused unless the input files or settings changed.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"Expected one of {SOURCE_FORMATS}, not {source_format!r}")

    def write_datasets(folder: str) -> None:
        if source_format == "text":
            file_names = (RATINGS_MEMBER, MOVIES_MEMBER)
            line_dfs = [read_text_lines(spark, source, name) for name in file_names]
            prepare_lines(*line_dfs, TEXT_ORDER_COLUMNS, folder, share, seed)
        elif source_format == "zip":
            prepare_blocks(extract_archive_folder(spark, source), folder, share, seed)
        else:
            archives = spark.read.schema(SCHEMAS["rating_archives"]).parquet(source)
            prepare(archives, folder, share, seed)

    fingerprint = f"{_fingerprint_inputs(spark, source)} {source_format} {share} {seed}"
    return _run_stages(spark, output, fingerprint, write_datasets)


def _read_lines(spark: SparkSession, source: str, table: str) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS[table]).parquet(source)
    return read_text_lines(spark, source)


def study_lines(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Run the study like :func:`run_study`, reading rating and movie lines from separate paths.

    Each path is a text file, a folder of text files of any names and sizes, or a table of lines if
    it ends in ``.parquet``. The result doesn't depend on how the rating lines are ordered or split
    across files.
    """

    def write_datasets(folder: str) -> None:
        movie_lines = _read_lines(spark, movies, "movie_lines")
        order_columns = [
            column for column in TEXT_ORDER_COLUMNS if column in movie_lines.columns
        ]
        rating_lines = _read_lines(spark, ratings, "rating_lines")
        prepare_lines(rating_lines, movie_lines, order_columns, folder, share, seed)

    fingerprint = f"{_fingerprint_inputs(spark, ratings)} {_fingerprint_inputs(spark, movies)} {share} {seed}"
    return _run_stages(spark, output, fingerprint, write_datasets)
