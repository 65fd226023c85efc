"""Detection of coordinated campaigns that inflate or deflate a movie's rating.

A campaign is a window of a few hours in which a much larger share of a movie's raters than usual
give it the same extreme rating. Counting distinct accounts rather than ratings avoids flagging a
single very active account, and comparing each movie with its own baseline avoids flagging movies
that are always rated highly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    sequence,
    struct,
    when,
    zeroifnull,
)

from halfstar.functions.stars import HIGHEST_RATING
from halfstar.models.fitting import DEFAULT_PENALTY, fit
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import lookup, semi_join
from halfstar.workspace import materialize

DIRECTIONS = ("up", "down")
# Ratings at or below this value count as downvotes; only the highest rating counts as an upvote.
MAX_DOWNVOTE_RATING = 1.0

_SECONDS_PER_HOUR = 3600
# Prior for smoothing a movie's baseline share of extreme ratings: its mean and its pseudo-count.
_PRIOR_SHARE = 0.2
_PRIOR_RATERS = 10


@dataclass(frozen=True)
class CampaignSettings:
    """Thresholds for flagging a time window as suspicious."""

    window_hours: int = 3
    min_accounts: int = 10
    # The probability of this many extreme raters by chance must be below exp(-min_surprise).
    min_surprise: float = 20.0
    # Minimum odds of an extreme rating relative to the baseline. Without it, a slight drift in a
    # heavily rated movie would be significant enough to be flagged.
    min_odds_ratio: float = 5.0


def _vote_direction() -> Column:
    rating = col("rating")
    return when(rating >= HIGHEST_RATING, "up").when(
        rating <= MAX_DOWNVOTE_RATING, "down"
    )


def _count_raters(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Count distinct ``raters`` per key, and those voting in each ``direction`` (``pushers``)."""
    vote_flags = [F.max(col("direction") == d).alias(d) for d in DIRECTIONS]
    return (
        ratings.groupBy(*keys, "user_id")
        .agg(*vote_flags)
        .groupBy(*keys)
        .agg(count("*").alias("raters"), *[count_if(d).alias(d) for d in DIRECTIONS])
        .unpivot([*keys, "raters"], list(DIRECTIONS), "direction", "pushers")
    )


def _find_candidate_windows(
    ratings: DataFrame, settings: CampaignSettings
) -> DataFrame:
    """Return :func:`_count_raters` for sliding windows (hourly ``start``) with enough voters."""
    hour = col("hour")
    offset = settings.window_hours - 1
    # A qualifying window must contain an hour with at least min_accounts / window_hours votes.
    # Hourly row counts are cheap and prune nearly all rows before the distinct account count.
    candidate_hours = (
        ratings.dropna(subset=["direction", "hour"])
        .groupBy("movie_id", "direction", "hour")
        .count()
        .filter(col("count") * settings.window_hours >= settings.min_accounts)
        .select(
            "movie_id", explode(sequence(hour - offset, hour + offset)).alias("hour")
        )
    )
    candidate_ratings = semi_join(ratings, materialize(candidate_hours.distinct()))
    windowed = candidate_ratings.withColumn(
        "start", explode(sequence(hour - offset, hour))
    )
    windows = _count_raters(windowed, ["movie_id", "start"])
    return windows.filter(col("pushers") >= settings.min_accounts)


def _find_suspicious_windows(
    ratings: DataFrame, settings: CampaignSettings
) -> DataFrame:
    """Return candidate windows that deviate from the movie's baseline, scored by ``surprise``."""
    windows = materialize(_find_candidate_windows(ratings, settings))
    overall = _count_raters(
        semi_join(ratings, windows.select("movie_id").distinct()), ["movie_id"]
    )
    overall = overall.withColumnsRenamed(
        {"raters": "all_raters", "pushers": "all_pushers"}
    )

    n_extreme = col("pushers")
    n_other = col("raters") - col("pushers")
    baseline = (col("all_pushers") - n_extreme + _PRIOR_SHARE * _PRIOR_RATERS) / (
        greatest(col("all_raters") - col("raters"), col("all_pushers") - n_extreme)
        + _PRIOR_RATERS
    )
    # The binomial log-likelihood ratio, which bounds the tail probability (Chernoff, 1952).
    log_likelihood_ratio = n_extreme * log(
        n_extreme / col("raters") / baseline
    ) + zeroifnull(n_other * log(n_other / col("raters") / (1 - baseline)))
    return (
        windows.join(overall, ["movie_id", "direction"])
        .filter(
            n_extreme * (1 - baseline) >= settings.min_odds_ratio * n_other * baseline
        )
        .select(
            "movie_id", "direction", "start", log_likelihood_ratio.alias("surprise")
        )
        .filter(col("surprise") >= settings.min_surprise)
    )


def _merge_windows_into_campaigns(
    ratings: DataFrame, settings: CampaignSettings
) -> DataFrame:
    """Merge overlapping suspicious windows into campaigns, with one row per campaign hour."""
    window_spec = Window.partitionBy("movie_id", "direction").orderBy("start")
    overlaps = col("start") - lag("start").over(window_spec) < settings.window_hours
    last_hour = F.max("start") + settings.window_hours - 1
    return (
        _find_suspicious_windows(ratings, settings)
        .withColumn("opening", when(overlaps, None).otherwise(col("start")))
        .withColumn("first_hour", F.max("opening").over(window_spec))
        .groupBy("movie_id", "direction", "first_hour")
        .agg(last_hour.alias("last_hour"), F.max("surprise").alias("surprise"))
        .select(
            "movie_id",
            "direction",
            (col("first_hour") * _SECONDS_PER_HOUR).alias("from_ts"),
            ((col("last_hour") + 1) * _SECONDS_PER_HOUR).alias("until_ts"),
            "surprise",
            explode(sequence("first_hour", "last_hour")).alias("hour"),
        )
    )


def _compute_campaign_impact(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return each targeted movie's regularized ``effect`` and campaign-free ``clean_effect``."""
    model = fit(ratings, ["movie_id"], DEFAULT_PENALTY)
    campaign_totals = members.groupBy("movie_id").agg(
        F.sum("n").alias("n_pushed"),
        F.sum(col("total") - col("n") * lit(model.mu)).alias("pushed"),
    )
    weight = col("n") + model.penalty
    clean_effect = (col("effect") * weight - col("pushed")) / (weight - col("n_pushed"))
    effects = campaign_totals.join(model.table("movie_id"), "movie_id")
    return effects.select("movie_id", "effect", clean_effect.alias("clean_effect"))


def find_campaigns(
    ratings: DataFrame, settings: CampaignSettings = CampaignSettings()
) -> DataFrame:
    """Detect campaigns and return one row per campaign and participating account.

    A campaign is keyed by ``movie_id``, ``direction`` and ``from_ts``, and also has ``until_ts``,
    ``surprise``, ``n_accounts``, and the movie's ``effect`` and ``clean_effect``. ``n_ratings``
    counts the account's votes in the campaign. ``n_campaigns`` counts all campaigns the account
    appears in, which helps distinguish paid accounts from users who matched by coincidence.
    """
    hour = when(col("ts") > 0, floor(col("ts") / _SECONDS_PER_HOUR))
    ratings = ratings.withColumns({"hour": hour, "direction": _vote_direction()})
    campaign_cols = ["movie_id", "direction", "from_ts", "until_ts", "surprise"]
    campaign_hours = materialize(_merge_windows_into_campaigns(ratings, settings))
    members = materialize(
        lookup(
            ratings.dropna(subset="direction"),
            campaign_hours,
            ["movie_id", "direction", "hour"],
        )
        .dropna(subset="from_ts")
        .groupBy(*campaign_cols, "user_id")
        .agg(*count_and_total())
    )
    sizes = members.groupBy(*campaign_cols).agg(count("*").alias("n_accounts"))
    campaigns_per_user = members.groupBy("user_id").agg(count("*").alias("n_campaigns"))
    return (
        members.join(
            sizes.join(_compute_campaign_impact(ratings, members), "movie_id"),
            campaign_cols,
        )
        .join(campaigns_per_user, "user_id")
        .withColumnRenamed("n", "n_ratings")
        .select(
            *campaign_cols,
            "n_accounts",
            "effect",
            "clean_effect",
            "user_id",
            "n_ratings",
            "n_campaigns"
        )
    )


def remove_campaign_ratings(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Filter out the campaign votes cast by the ``members`` returned by :func:`find_campaigns`."""
    member_structs = members.select(struct(*members.columns).alias("push"))
    is_campaign_rating = (
        (col("user_id") == col("push.user_id"))
        & (col("movie_id") == col("push.movie_id"))
        & (_vote_direction() == col("push.direction"))
        & col("ts").between(col("push.from_ts"), col("push.until_ts") - 1)
    )
    return ratings.join(member_structs, is_campaign_rating, "left_anti")
