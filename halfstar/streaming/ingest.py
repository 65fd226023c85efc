"""Streaming jobs that ingest raw lines and events into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, try_divide, when

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.functions.numeric import finite_or_null
from halfstar.operators.features import deduplicate_valid_events, enrich
from halfstar.operators.timeline import (
    period_index,
    aggregate_session_parts,
    sessionize,
)
from halfstar.session import run_concurrently
from halfstar.sources.batches import AppendTable, UpsertTable
from halfstar.sources.lines import (
    LINE_STATUSES,
    classify_rating_lines,
    get_valid_rows,
    get_rejected_lines,
    status_count_aggregates,
)
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming.job import StreamJob

SESSION_GAP_SECONDS = 1800


class RatingFileStream(StreamJob):
    """Appends valid lines to ``ratings`` and malformed ones to ``quarantine``; counts per file."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ratings = AppendTable(
            spark,
            f"{output}/ratings",
            f"line_id BIGINT, file_name STRING, {SCHEMAS['ratings']}",
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", f"{SCHEMAS['rating_lines']}, reason STRING"
        )
        self._counts = AppendTable(
            spark,
            f"{output}/line_counts",
            "file_name STRING, n_good BIGINT, n_blank BIGINT, n_rejected BIGINT, "
            "n_rated BIGINT, total DOUBLE",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return classify_rating_lines(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = self.staged(batch)
        rating = when(col("status") == "good", finite_or_null("rating"))
        counts = lines.groupBy("file_name").agg(
            *status_count_aggregates(),
            count(rating).alias("n_rated"),
            F.sum(rating).alias("total"),
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.write(get_valid_rows(lines), batch_id),
            lambda: self.quarantine.write(get_rejected_lines(lines), batch_id),
            lambda: self._counts.write(counts, batch_id),
        )

    def result(self) -> DataFrame:
        totals = [F.sum(f"n_{status}").alias(f"n_{status}") for status in LINE_STATUSES]
        mean = try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating")
        return self._counts.read().groupBy("file_name").agg(*totals, mean)


class TrainingRowStream(StreamJob):
    """Appends rating events to ``training``, enriched with genres, release year and rating year."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame):
        super().__init__(spark, output)
        self._movies = movies
        self._training = AppendTable(
            spark,
            f"{output}/training",
            "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, genres STRING, "
            "year_release INT, year_eval INT",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_events(stream.drop("logged_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._training.write(enrich(self.staged(batch), self._movies), batch_id)

    def result(self) -> DataFrame:
        return self._training.read()


class SessionStream(StreamJob):
    """Groups each user's ratings into sessions.

    Spark's session windows need a watermark and process all of a user's events in one task. This
    job keeps small, mergeable partial aggregates instead. Each batch recomputes only the sessions
    in or adjacent to the periods it changed, so a late event can extend a session or merge two.
    A session is stored under every period it spans. Sessions only grow, so upserting a new one
    overwrites all the sessions merged into it.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, output)
        self._gap = gap_seconds
        day = period_index(max(SECONDS_PER_DAY // gap_seconds, 1), "period")
        span_schema = "first_ts BIGINT, last_ts BIGINT, n BIGINT"
        self._parts = UpsertTable(
            spark,
            f"{output}/parts",
            f"user_id BIGINT, period BIGINT, movie_id BIGINT, {span_schema}, total DOUBLE",
            keys=["user_id", "period", "movie_id"],
            day=day,
        )
        self._sessions = UpsertTable(
            spark,
            f"{output}/sessions",
            f"user_id BIGINT, period BIGINT, {span_schema}, n_movies BIGINT, mean_rating DOUBLE",
            keys=["user_id", "period"],
            day=day,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_session_parts(
            deduplicate_valid_events(stream.dropna(subset="ts")), self._gap
        )

    def _per_period(self, sessions: DataFrame) -> DataFrame:
        bounds = (
            period_index(self._gap, ts_column) for ts_column in ("first_ts", "last_ts")
        )
        return sessions.withColumn("period", explode(sequence(*bounds)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        keys = self._sessions.keys
        period = col("period")
        changed_keys = self._parts.write(self.staged(batch), batch_id).select(*keys)
        nearby_keys = changed_keys.withColumn(
            "period", explode(sequence(period - 1, period + 1))
        )
        affected = (
            self._sessions.read(before=batch_id, among=nearby_keys)
            .drop("period")
            .distinct()
        )
        periods = self.staged(
            self._per_period(affected).select(*keys).union(changed_keys).distinct()
        )
        recomputed = sessionize(self.staged(self._parts.read(among=periods)), self._gap)
        self._sessions.write(self._per_period(recomputed), batch_id)

    def result(self) -> DataFrame:
        is_first_period = col("period") == period_index(self._gap, "first_ts")
        return self._sessions.read().filter(is_first_period).drop("period")
