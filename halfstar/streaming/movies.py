"""Streaming jobs that track per-movie rating statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from halfstar.functions.dates import utc_date
from halfstar.functions.numeric import round_score, double, finite_or_null, sum_or_zero
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import DEFAULT_PENALTY, fit
from halfstar.operators.features import (
    count_and_total,
    deduplicate_valid_events,
    filter_finite_ratings,
)
from halfstar.operators.ordering import get_latest_per_key, get_top_k_per_group
from halfstar.sources.batches import UpsertTable
from halfstar.sources.versions import VersionedTable
from halfstar.streaming.job import StreamJob

_TOTALS_SCHEMA = "n BIGINT, total DOUBLE"


def _mean_rating() -> Column:
    return (col("total") / col("n")).alias("mean_rating")


class CurrentRatingStream(StreamJob):
    """Tracks each movie's count and mean of current ratings, applying updates and withdrawals.

    The stream keeps the latest event per user-movie pair, so duplicate deliveries have no effect.
    In a table of counts per movie and rating, each batch decrements a pair's old rating and
    increments its new one. Counts are exact, so replacing a rating adds no rounding error.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._pairs = UpsertTable(
            spark,
            f"{output}/pairs",
            "user_id BIGINT, movie_id BIGINT, rating DOUBLE",
            keys=["user_id", "movie_id"],
            hashed=["user_id", "movie_id"],
        )
        self._counts = UpsertTable(
            spark,
            f"{output}/counts",
            "movie_id BIGINT, rating DOUBLE, n BIGINT",
            keys=["movie_id", "rating"],
            hashed=["movie_id"],
        )
        self._movies = UpsertTable(
            spark,
            f"{output}/movies",
            "movie_id BIGINT, n_current BIGINT, n_withdrawn BIGINT, mean_rating DOUBLE",
            keys=["movie_id"],
            hashed=["movie_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.select("user_id", "movie_id", "ts", "event_id", "rating")
        return get_latest_per_key(events, ["user_id", "movie_id"], ["ts", "event_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_df = self._pairs.write(
            batch.withColumn("rating", finite_or_null("rating")), batch_id
        )
        old_df = self._pairs.read(before=batch_id, among=new_df.drop("rating"))
        deltas = new_df.withColumn("n", lit(1)).unionByName(
            old_df.withColumn("n", lit(-1))
        )
        self._counts.add(deltas.drop("user_id"), batch_id)

        n, rating = col("n"), col("rating")
        n_current = sum_or_zero(when(rating.isNotNull(), n))
        movie_stats = (
            self._counts.read(among=new_df.select("movie_id"))
            .groupBy("movie_id")
            .agg(
                n_current.alias("n_current"),
                (F.sum(n) - n_current).alias("n_withdrawn"),
                try_divide(F.sum(n * rating), n_current).alias("mean_rating"),
            )
        )
        self._movies.write(movie_stats, batch_id)

    def result(self) -> DataFrame:
        return self._movies.read()


class MovieEffectStream(StreamJob):
    """Tracks the global mean and regularized movie effects over historical and live ratings.

    Every event changes the mean and therefore all effects. So only counts and totals are stored,
    which change only for the rated movies, and the effects are computed from them at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        penalty: float = DEFAULT_PENALTY,
    ):
        super().__init__(spark, output)
        self._penalty = penalty
        self._live = UpsertTable(
            spark,
            f"{output}/live",
            f"movie_id BIGINT, {_TOTALS_SCHEMA}",
            keys=["movie_id"],
            hashed=["movie_id"],
        )
        self._history = VersionedTable(spark, f"{output}/history")
        if not self._history.committed():
            self._history.write(
                filter_finite_ratings(history)
                .groupBy("movie_id")
                .agg(*count_and_total())
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_valid_events(stream).groupBy("movie_id").agg(*count_and_total())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._live.write(batch, batch_id)

    def result(self) -> DataFrame:
        history = self._history.read().withColumn("n_live", lit(0))
        totals = history.unionByName(self._live.read().withColumn("n_live", col("n")))
        n, total = F.sum("n"), F.sum("total")
        mu = double(totals.agg(total / n).first()[0])
        return totals.groupBy("movie_id").agg(
            (n - F.sum("n_live")).alias("n_history"),
            F.sum("n_live").alias("n_live"),
            mu.alias("mu"),
            ((total - n * mu) / (n + self._penalty)).alias("effect"),
        )


class TrendingStream(StreamJob):
    """Tracks the ``k`` most-rated movies per sliding window of ``window_days`` UTC calendar days.

    Counts only increase, so a window's new top k comes from its previous top k and the movies that
    the batch updated. A batch therefore never reads the other movies' counts.
    """

    def __init__(
        self, spark: SparkSession, output: str, window_days: int = 7, k: int = 5
    ):
        super().__init__(spark, output)
        self._days = window_days
        self._k = k
        self._leaders = UpsertTable(
            spark,
            f"{output}/leaders",
            f"window_start DATE, place INT, movie_id BIGINT, {_TOTALS_SCHEMA}",
            keys=["window_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_valid_events(stream.dropna(subset="ts"))
            .withColumn("age", explode(sequence(lit(0), lit(self._days - 1))))
            .groupBy(date_sub(utc_date("ts"), "age").alias("window_start"), "movie_id")
            .agg(*count_and_total())
        )

    def _top(self, counts: DataFrame) -> DataFrame:
        return get_top_k_per_group(
            counts, ["window_start"], [desc("n"), "movie_id"], self._k
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates = self.staged(self._top(batch))
        previous_top_k = self._leaders.read(
            before=batch_id, among=candidates.select("window_start")
        )
        latest = get_latest_per_key(
            previous_top_k.unionByName(candidates), ["window_start", "movie_id"], ["n"]
        )
        self._leaders.write(self._top(latest), batch_id)

    def result(self) -> DataFrame:
        return self._leaders.read().select(
            "window_start", "place", "movie_id", "n", _mean_rating()
        )


class ShiftAlertStream(StreamJob):
    """Flags days when a movie's mean rating is ``min_shift`` or more from its historical mean."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        min_events: int = 10,
        min_shift: float = 1.0,
    ):
        super().__init__(spark, output)
        self._min_events = min_events
        self._min_shift = min_shift
        self._model = AdditiveModel.load_or_publish(
            spark,
            f"{output}/model",
            lambda: fit(filter_finite_ratings(history), ["movie_id"], DEFAULT_PENALTY),
        )
        self._busy_days = UpsertTable(
            spark,
            f"{output}/busy_days",
            "movie_id BIGINT, rating_day DATE, n BIGINT, mean_rating DOUBLE, expected DOUBLE",
            keys=["movie_id", "rating_day"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_valid_events(stream.dropna(subset="ts"))
            .groupBy("movie_id", utc_date("ts").alias("rating_day"))
            .agg(*count_and_total())
            .filter(col("n") >= self._min_events)
            .withColumn("mean_rating", _mean_rating())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Upsert days below the shift threshold too, so that they clear any earlier alert.
        self._busy_days.write(self._model.predict(batch, "expected"), batch_id)

    def result(self) -> DataFrame:
        shift = F.abs(col("mean_rating") - col("expected"))
        return self._busy_days.read().filter(round_score(shift) >= self._min_shift)
