"""Streaming jobs that serve predictions and monitor their accuracy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    sqrt,
    unix_micros,
    when,
)

from halfstar.functions.dates import SECONDS_PER_DAY, utc_date
from halfstar.functions.metrics import error, squared_error
from halfstar.models.additive import AdditiveModel, is_covered, is_seen
from halfstar.models.fitting import GENRE_USER_KEYS, DEFAULT_PENALTY, fit, fit_baseline
from halfstar.operators.features import (
    deduplicate_valid_events,
    enrich,
    filter_finite_ratings,
    prepare_training_rows,
)
from halfstar.operators.joins import semi_join
from halfstar.operators.timeline import period_index, with_next_event
from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, UpsertTable
from halfstar.streaming.job import StreamJob

LATE_AFTER_SECONDS = 3600

_USER_MOVIE_KEYS = ("user_id", "movie_id")


class ScoringStream(StreamJob):
    """Scores requests with the movie model, falling back to the genre model for unseen movies."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, movies: DataFrame
    ):
        super().__init__(spark, output)
        self._movies = movies
        fit_functions = {
            "movie": lambda: fit_baseline(filter_finite_ratings(history)),
            "genre": lambda: fit(
                prepare_training_rows(history, movies), GENRE_USER_KEYS, DEFAULT_PENALTY
            ),
        }
        load_tasks = [
            partial(
                AdditiveModel.load_or_publish,
                spark,
                f"{output}/models/{name}",
                fit_model,
            )
            for name, fit_model in fit_functions.items()
        ]
        self._movie_model, self._genre_model = run_concurrently(spark, *load_tasks)
        self._predictions = AppendTable(
            spark,
            f"{output}/predictions",
            "request_id BIGINT, model_used STRING, prediction DOUBLE",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        requests = self._genre_model.predict(enrich(batch, self._movies), "by_genre")
        has_history = is_seen("movie_id")
        movie_prediction = self._movie_model.prediction(fallback=True)
        predictions = self._movie_model.attach(requests).select(
            "request_id",
            when(has_history, "movie").otherwise("genre").alias("model_used"),
            when(has_history, movie_prediction)
            .otherwise(col("by_genre"))
            .alias("prediction"),
        )
        self._predictions.write(predictions, batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read()


class DailyErrorStream(StreamJob):
    """Tracks a fixed model's daily error on live ratings. Late events update their event date."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, history: DataFrame):
        super().__init__(spark, output)
        self._model = AdditiveModel.load_or_publish(
            spark,
            f"{output}/model",
            lambda: fit_baseline(filter_finite_ratings(history)),
        )
        self._days = UpsertTable(
            spark,
            f"{output}/days",
            "rating_day DATE, n BIGINT, n_cold BIGINT, n_late BIGINT, squares DOUBLE, lean DOUBLE",
            keys=["rating_day"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_events(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Decimals preserve microsecond precision and can't overflow on an extreme `ts`.
        delay = unix_micros("logged_at").cast("decimal(19, 0)") / 1_000_000 - col("ts")
        events = self.staged(batch).withColumn("rating_day", utc_date("ts"))
        increments = self._model.transform(events, fallback=True).select(
            "rating_day",
            lit(1).alias("n"),
            when(is_covered(), 0).otherwise(1).alias("n_cold"),
            when(delay > LATE_AFTER_SECONDS, 1).otherwise(0).alias("n_late"),
            squared_error().alias("squares"),
            error().alias("lean"),
        )
        self._days.add(increments, batch_id)

    def result(self) -> DataFrame:
        n = col("n")
        metrics = {"rmse": sqrt(col("squares") / n), "mean_error": col("lean") / n}
        return self._days.read().withColumns(metrics).drop("squares", "lean")


def union_requests_and_events(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Union requests and valid rating events into the input stream for :class:`OutcomeStream`."""
    events = filter_finite_ratings(feed).dropna(subset="ts").drop("logged_at")
    return requests.unionByName(events, allowMissingColumns=True)


class OutcomeStream(StreamJob):
    """Matches each request to the user's first rating of the movie within ``horizon_seconds``.

    A stream-stream join would pair every request from a high-volume account with every one of its
    ratings, and can't emit unmatched requests without a watermark. Instead both streams are stored
    by period, and each batch reads and rematches only the requests that it can affect.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output: str, horizon_seconds: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, output)
        self._horizon = horizon_seconds
        match_schema = "request_id BIGINT, event_id BIGINT, rating DOUBLE"
        self._arrivals = UpsertTable(
            spark,
            f"{output}/arrivals",
            f"user_id BIGINT, movie_id BIGINT, ts BIGINT, period BIGINT, {match_schema}",
            keys=["request_id", "event_id"],
            day=col("period"),
        )
        self._outcomes = UpsertTable(
            spark,
            f"{output}/outcomes",
            f"{match_schema}, wait_seconds BIGINT",
            keys=["request_id"],
        )

    def _earlier_nearby(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' rows for the user-movie pairs in ``new_df``, within one period."""
        period = col("period")
        nearby_keys = new_df.select(
            *_USER_MOVIE_KEYS, explode(sequence(period - 1, period + 1)).alias("period")
        )
        return self.staged(self._arrivals.read(before=batch_id, among=nearby_keys))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        period = col("period")
        new_df = self.staged(batch.withColumn("period", period_index(self._horizon)))
        self._arrivals.write(new_df, batch_id)
        previous_df = self._earlier_nearby(new_df, batch_id)
        # Rematch only the earlier requests for which both periods that can hold a match were read.
        affected_keys = new_df.select(
            *_USER_MOVIE_KEYS, explode(array(period - 1, period)).alias("period")
        )
        rematch_df = semi_join(previous_df, affected_keys.distinct())
        requests = (
            new_df.unionByName(rematch_df).dropna(subset="request_id").drop("period")
        )
        events = (
            new_df.unionByName(previous_df)
            .dropna(subset="event_id")
            .drop("request_id", "period")
        )
        outcomes = with_next_event(
            requests, events, _USER_MOVIE_KEYS, self._horizon
        ).select(
            "request_id",
            "next_event.event_id",
            "next_event.rating",
            (col("next_event.ts") - col("ts")).alias("wait_seconds"),
        )
        self._outcomes.write(outcomes, batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()
