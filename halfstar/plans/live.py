"""Streaming jobs that run until all available input has been processed.

When rerun with the same ``output``, a query processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.inputs import read_catalogue, read_train
from halfstar.sources.tables import stream_table
from halfstar.streaming.factors import OnlineFactorStream
from halfstar.streaming.ingest import RatingFileStream, SessionStream, TrainingRowStream
from halfstar.streaming.movies import (
    CurrentRatingStream,
    MovieEffectStream,
    ShiftAlertStream,
    TrendingStream,
)
from halfstar.streaming.serving import (
    DailyErrorStream,
    OutcomeStream,
    ScoringStream,
    union_requests_and_events,
)
from halfstar.workspace import resolve_output_folder


def _read_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")


def stream_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest or quarantine rating lines, and count valid, blank and rejected lines per file."""
    job = RatingFileStream(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "rating_lines"))


def stream_enrich_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate rating events into training rows with genres, release year and rating year."""
    job = TrainingRowStream(
        spark, resolve_output_folder(spark, output), read_catalogue(spark, data_dir)
    )
    return job.catch_up(_read_rating_stream(spark, data_dir))


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's streamed ratings using a 30-minute inactivity gap."""
    return SessionStream(spark, resolve_output_folder(spark, output)).catch_up(
        _read_rating_stream(spark, data_dir)
    )


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each movie's current rating count and mean, applying updates and deletes."""
    return CurrentRatingStream(spark, resolve_output_folder(spark, output)).catch_up(
        _read_rating_stream(spark, data_dir)
    )


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the global mean and regularized movie effects from streamed ratings."""
    job = MovieEffectStream(
        spark, resolve_output_folder(spark, output), read_train(spark, data_dir)
    )
    return job.catch_up(_read_rating_stream(spark, data_dir))


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five most-rated movies in each seven-day sliding window."""
    return TrendingStream(spark, resolve_output_folder(spark, output)).catch_up(
        _read_rating_stream(spark, data_dir)
    )


def stream_rating_shift_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag days when a movie has 10+ ratings averaging at least a star off its historical mean."""
    job = ShiftAlertStream(
        spark, resolve_output_folder(spark, output), read_train(spark, data_dir)
    )
    return job.catch_up(_read_rating_stream(spark, data_dir))


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request, falling back to the genre model for cold-start movies."""
    train = read_train(spark, data_dir)
    movies = read_catalogue(spark, data_dir)
    job = ScoringStream(spark, resolve_output_folder(spark, output), train, movies)
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily RMSE of a static model on streamed ratings."""
    job = DailyErrorStream(
        spark, resolve_output_folder(spark, output), read_train(spark, data_dir)
    )
    return job.catch_up(_read_rating_stream(spark, data_dir))


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each prediction request to the rating the user gave within 24 hours, if any."""
    requests = stream_table(spark, data_dir, "score_requests")
    job = OutcomeStream(spark, resolve_output_folder(spark, output))
    return job.catch_up(
        union_requests_and_events(requests, _read_rating_stream(spark, data_dir))
    )


def stream_online_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update user and movie biases and latent factors with each micro-batch of ratings."""
    job = OnlineFactorStream(
        spark, resolve_output_folder(spark, output), read_train(spark, data_dir)
    )
    return job.catch_up(_read_rating_stream(spark, data_dir))
