"""Feature preparation: turns raw ratings and the catalogue into inputs for profiles and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from halfstar.functions.catalogue import release_year, single_genres
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import is_finite
from halfstar.functions.stars import RatingRange, clip_rating
from halfstar.operators.joins import (
    is_broadcastable,
    lookup,
    lookup_with_hot_broadcast,
    select_hot_rows,
    exclude_hot_keys,
)
from halfstar.workspace import materialize

TRAINING_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "genres",
    "year_release",
    "year_eval",
)
KIND_BY_ID_COLUMN = {"movie_id": "movie", "user_id": "user"}


def filter_finite_ratings(df: DataFrame) -> DataFrame:
    """Keep the rows with a finite rating. A single non-finite value would corrupt every mean."""
    return df.filter(is_finite("rating"))


def clip_ratings(ratings: DataFrame, rating_range: RatingRange) -> DataFrame:
    """Clip finite ratings to a range, for learners that are sensitive to extreme outliers."""
    if rating_range is None:
        return ratings
    return ratings.withColumn("rating", clip_rating("rating", rating_range))


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Keep the batch or streaming events with a finite rating, deduplicated by ``event_id``."""
    return filter_finite_ratings(events).dropDuplicates(["event_id"])


def links(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs in ``ratings``."""
    return ratings.select("user_id", "movie_id").distinct()


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` for each user-movie pair."""
    return ratings.groupBy("user_id", "movie_id").agg(*count_and_total())


def count_and_total() -> list[Column]:
    """Return the rating aggregates ``n`` and ``total``, sufficient to compute a mean or an effect."""
    return [count("*").alias("n"), F.sum("rating").alias("total")]


def explode_by_kind(df: DataFrame) -> DataFrame:
    """Explode each row into two ``kind`` and ``id`` rows, one for its movie and one for its user."""
    endpoints = [
        struct(lit(kind).alias("kind"), col(key).alias("id"))
        for key, kind in KIND_BY_ID_COLUMN.items()
    ]
    return df.select(inline(array(*endpoints)))


def union_by_kind(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Union a per-movie and a per-user table with matching columns, keyed by ``kind`` and ``id``."""
    movie_rows, user_rows = (
        df.select(lit(kind).alias("kind"), col(key).alias("id"), *df.drop(key).columns)
        for df, (key, kind) in zip(
            (movies, users), KIND_BY_ID_COLUMN.items(), strict=True
        )
    )
    return movie_rows.unionByName(user_rows)


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``year_release``, parsed from the title."""
    return movies.withColumn("year_release", release_year("title"))


def with_rating_year(df: DataFrame) -> DataFrame:
    """Add ``year_eval``, the UTC year of ``ts``."""
    return df.withColumn("year_eval", utc_year("ts"))


def build_movie_features(movies: DataFrame) -> DataFrame:
    """Return each movie's genres and release year, dropping the title to keep it out of joins."""
    return with_release_year(movies).select("movie_id", "genres", "year_release")


def with_single_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the array ``single_genres``, which is null for a movie missing from the catalogue."""
    genres = movies.select("movie_id", single_genres("genres").alias("single_genres"))
    return lookup(df, genres, ["movie_id"])


def enrich(
    df: DataFrame, movies: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``ts`` with ``genres``, ``year_release`` and ``year_eval``.

    The genres string is not split: ``Comedy|Drama`` is its own category. Rows whose movie is missing
    from the catalogue are kept, with null movie features. If ``columns`` is given, only those
    columns and ``movie_id`` are returned.
    """
    features = _select_movie_id_and_columns(build_movie_features(movies), columns)
    return _move_year_column_last(
        lookup(
            _select_movie_id_and_columns(_replace_ts_with_year(df), columns),
            features,
            ["movie_id"],
        )
    )


def _select_movie_id_and_columns(
    df: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    if columns is None:
        return df
    return df.select(*[name for name in df.columns if name in ("movie_id", *columns)])


def _replace_ts_with_year(df: DataFrame) -> DataFrame:
    """Replace the timestamp with its year to reduce shuffle size."""
    return with_rating_year(df).drop("ts")


def _move_year_column_last(df: DataFrame) -> DataFrame:
    if "year_eval" not in df.columns:
        return df
    renamed = df.withColumnRenamed("year_eval", "_year_eval")
    return renamed.withColumn("year_eval", col("_year_eval")).drop("_year_eval")


def prepare_training_rows(
    ratings: DataFrame, movies: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the enriched rows with a finite rating, prepared for multi-pass training.

    If the catalogue is too large to broadcast, only the most-rated movies are broadcast. The other
    movies' ratings are shuffled and then materialized, so the shuffle runs once. Pass ``columns``
    to prune unused columns from both the shuffle and the materialized copy.
    """
    df = filter_finite_ratings(ratings)
    features = _select_movie_id_and_columns(build_movie_features(movies), columns)
    drop_cols = [] if columns is None or "movie_id" in columns else ["movie_id"]
    if is_broadcastable(features):
        return enrich(df, movies, columns).drop(*drop_cols)
    df = _select_movie_id_and_columns(_replace_ts_with_year(df), columns)
    hot_movies = select_hot_rows(materialize(df.groupBy("movie_id").count()), "count")
    if hot_movies is not None:
        hot_movies = materialize(features.join(hot_movies, "movie_id", "left_semi"))

    def join_and_materialize(cold_ratings: DataFrame) -> DataFrame:
        cold_movies = exclude_hot_keys(features, hot_movies, ["movie_id"])
        joined = materialize(
            lookup(cold_ratings, cold_movies, ["movie_id"]).drop(*drop_cols)
        )
        return joined.withColumns({name: lit(None) for name in drop_cols})

    return _move_year_column_last(
        lookup_with_hot_broadcast(
            df, hot_movies, ["movie_id"], join_and_materialize
        ).drop(*drop_cols)
    )
