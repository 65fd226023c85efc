"""Time-based operators on ratings, designed so that no hot user or movie overloads a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lag,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from halfstar.functions.numeric import truncating_div
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_running_sums
from halfstar.operators.skew import build_hot_key_predicate
from halfstar.workspace import materialize


def period_index(period_seconds: int, time_column: str = "ts") -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    ts = col(time_column)
    return truncating_div(ts, period_seconds) - (ts % period_seconds < 0).cast("int")


def _with_sliced_prior_mean(ratings: DataFrame, key: str) -> DataFrame:
    per_second = materialize(ratings.groupBy(key, "ts").agg(*count_and_total()))
    prior_stats = with_running_sums(per_second, [key], ["ts"], ["n", "total"]).select(
        key,
        "ts",
        col("n_before").alias("n_prior"),
        try_divide("total_before", "n_before").alias("prior_mean"),
    )
    return lookup(ratings, prior_stats, [key, "ts"])


def with_prior_mean(ratings: DataFrame, key: str) -> DataFrame:
    """Add ``n_prior`` and ``prior_mean`` over the key's ratings with a strictly smaller ``ts``.

    Non-hot keys use a single window. Hot keys are pre-aggregated per second and summed in slices.
    """
    # Clamp ts because the range frame subtracts 1, which would overflow the minimum 64-bit integer.
    time_window = Window.partitionBy(key).orderBy(greatest("ts", lit(1 - 2**63)))
    prior_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_columns = {
        "n_prior": count("*").over(prior_window),
        "prior_mean": avg("rating").over(prior_window),
    }
    is_hot = build_hot_key_predicate(ratings, [key])
    if is_hot is None:
        return ratings.withColumns(prior_columns)
    non_hot_df = ratings.filter(~is_hot).withColumns(prior_columns)
    return non_hot_df.unionByName(_with_sliced_prior_mean(ratings.filter(is_hot), key))


def aggregate_session_parts(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate batch or streaming rating events for sessionization.

    Each output row covers one user, movie and period of ``gap_seconds``. Events within a period are
    never further apart than the gap, so each period belongs to a single session.
    """
    return events.groupBy(
        "user_id", period_index(gap_seconds).alias("period"), "movie_id"
    ).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *count_and_total()
    )


def sessionize(session_parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial aggregates into sessions, split at gaps over ``gap_seconds``.

    The window runs over a user's periods instead of their ratings, so the time span bounds its size.
    """
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_same_session = (
        try_subtract("first_ts", lag("last_ts").over(user_window)) <= gap_seconds
    )
    period_sessions = (
        session_parts.groupBy("user_id", "period")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("opens", when(is_same_session, 0).otherwise(1))
        .select("user_id", "period", F.sum("opens").over(user_window).alias("session"))
    )
    return (
        lookup(session_parts, period_sessions, ["user_id", "period"])
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
        .drop("session")
    )


def with_next_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], horizon_seconds: int
) -> DataFrame:
    """Add ``next_event``: the key's first event from 0 to ``horizon_seconds`` after ``ts``.

    The column is a struct of the event's ``ts`` and its other columns, which break ties in order.
    This forward as-of join unions rows and events into one timeline instead of pairing them. Each
    timeline is partitioned into periods of ``horizon_seconds`` with one entry per second, and each
    period also includes the next period's events.
    """
    event = struct("ts", *events.drop("ts", *keys).columns).alias("event")
    period = period_index(horizon_seconds)
    event_rows = events.select(
        *keys, "ts", explode(array(period, period - 1)).alias("period"), event
    )
    query_rows = df.select(
        *keys, "ts", period.alias("period"), lit(True).alias("asked")
    )
    lookahead_window = Window.partitionBy(*keys, "period").orderBy(desc("ts"))
    next_events = (
        event_rows.unionByName(query_rows, allowMissingColumns=True)
        .dropna(subset=[*keys, "ts"])
        .groupBy(*keys, "period", "ts")
        .agg(F.min("event").alias("event"), F.max("asked").alias("asked"))
        .withColumn("next_event", F.min("event").over(lookahead_window))
        .filter(col("asked") & (col("next_event.ts") - col("ts") <= horizon_seconds))
        .select(*keys, "ts", "next_event")
    )
    return lookup(df, next_events, [*keys, "ts"])
