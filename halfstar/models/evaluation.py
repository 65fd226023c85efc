"""Evaluation reports for scored DataFrames with ``rating`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    length,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.metrics import (
    mean_absolute_error,
    mean_error,
    rmse,
    squared_error,
)
from halfstar.functions.stars import clip_rating
from halfstar.operators.split import TRAIN, VALIDATION

# A difference in squared error below this is floating-point noise, not an improvement.
_NEGLIGIBLE_GAIN = 1e-9


def compute_split_errors(scored: DataFrame) -> DataFrame:
    """Summarize a split in one row: ``n_train``, ``n_validation``, ``train_rmse`` and ``rmse``."""

    def get_metric(dataset: str, metric: str) -> Column:
        return F.max(when(col("dataset") == dataset, col(metric)))

    metrics = scored.groupBy("dataset").agg(count("*").alias("n"), rmse().alias("rmse"))
    return metrics.agg(
        zeroifnull(get_metric(TRAIN, "n")).alias("n_train"),
        zeroifnull(get_metric(VALIDATION, "n")).alias("n_validation"),
        get_metric(TRAIN, "rmse").alias("train_rmse"),
        get_metric(VALIDATION, "rmse").alias("rmse"),
    )


def _drop_null_predictions(scored: DataFrame) -> DataFrame:
    return scored.filter(col("prediction").isNotNull())


def compute_error_by_support(scored: DataFrame) -> DataFrame:
    """Bucket errors by the digit count of the training counts ``n_movie_id`` and ``n_user_id``."""

    def count_digits(count_col: str) -> Column:
        return coalesce(length(col(count_col).cast("string")), lit(0))

    return (
        _drop_null_predictions(scored)
        .groupBy(
            count_digits("n_movie_id").alias("movie_band"),
            count_digits("n_user_id").alias("user_band"),
        )
        .agg(
            count("*").alias("n"),
            rmse().alias("rmse"),
            mean_absolute_error().alias("mae"),
            mean_error().alias("mean_error"),
        )
    )


def compute_error_by_segment(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute RMSE and mean error for every value, including null, of each dimension column."""
    dimension_cols = [col(name).cast("string").alias(name) for name in dimensions]
    return (
        _drop_null_predictions(scored)
        .unpivot(["rating", "prediction"], dimension_cols, "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(
            count("*").alias("n"),
            rmse().alias("rmse"),
            mean_error().alias("mean_error"),
        )
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star bucket, with raw and clipped RMSE."""
    prediction = col("prediction")
    return (
        _drop_null_predictions(scored)
        .groupBy(floor(2 * prediction + 0.5).alias("half_stars"))
        .agg(
            count("*").alias("n"),
            avg(prediction).alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            rmse().alias("rmse"),
            rmse(clip_rating(prediction)).alias("clipped_rmse"),
        )
    )


def run_paired_t_test(
    scored: DataFrame, incumbent: Column, challenger: Column
) -> DataFrame:
    """Run a paired t-test on the squared errors of two predictions.

    Errors are averaged per user first, since one user's errors are not independent of each other.
    """
    gain = squared_error(incumbent) - squared_error(challenger)
    return (
        scored.groupBy("user_id")
        .agg(avg(gain).alias("gain"))
        .agg(
            count("*").alias("n_users"),
            count_if(col("gain") > _NEGLIGIBLE_GAIN).alias("n_better"),
            avg("gain").alias("mean_gain"),
            try_divide(stddev_samp("gain"), sqrt(count("*"))).alias("std_error"),
        )
        .withColumn("t_value", try_divide("mean_gain", "std_error"))
    )
