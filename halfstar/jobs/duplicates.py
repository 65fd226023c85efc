"""Deduplicate movies listed under several ids, using one canonical id in catalogue and ratings.

Output layout::

    id_map/    every movie id in either table, mapped to its canonical id
    movies/    the deduplicated catalogue
    ratings/   all ratings, remapped to canonical ids
    report/    rating counts per id before the merge and per canonical id after it
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.numeric import double, finite_or_null
from halfstar.models.fitting import DEFAULT_PENALTY
from halfstar.operators.joins import lookup, anti_join
from halfstar.sources.sinks import reconcile_row_counts, write_table, write_tables
from halfstar.workspace import intermediate_tables, materialize, materialize_all


def normalize_title(title: Column | str) -> Column:
    """Trim and collapse spaces and lowercase ASCII letters; return null if the title has no year.

    Without a trailing year in parentheses, identical titles may refer to different movies.
    """
    collapsed = regexp_replace(trim(title), " +", " ")
    normalized = translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)
    return when(trim(title).rlike(r"\([0-9]{4}\)\z"), normalized)


def find_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` in a duplicate group with ``canonical_id`` (min) and ``n_ids``."""
    titles = materialize(
        movies.select("movie_id", normalize_title("title").alias("name")).dropna()
    )
    title_groups = titles.groupBy("name").agg(
        F.min("movie_id").alias("canonical_id"), count("*").alias("n_ids")
    )
    duplicate_groups = materialize(title_groups.filter(col("n_ids") > 1))
    return (
        lookup(titles, duplicate_groups, ["name"], count="n_ids").dropna().drop("name")
    )


def apply_canonical_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each ``movie_id`` with its canonical id, leaving unmapped ids unchanged."""
    joined = lookup(df, id_map.select("movie_id", "canonical_id"), ["movie_id"])
    canonical_id = coalesce("canonical_id", "movie_id")
    return joined.withColumn("movie_id", canonical_id).select(*df.columns)


def _build_id_mapping(
    movies: DataFrame, ratings: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return every movie id with its ``canonical_id``, ``n_ids`` and rating count ``n``."""
    occurrences = ratings.select("movie_id", lit(1).alias("n"))
    occurrences = occurrences.union(movies.select("movie_id", lit(0)))
    counts = occurrences.groupBy("movie_id").agg(F.sum("n").alias("n"))
    return counts.join(duplicates, "movie_id", "left").select(
        "movie_id",
        coalesce("canonical_id", "movie_id").alias("canonical_id"),
        coalesce("n_ids", lit(1)).alias("n_ids"),
        "n",
    )


def _aggregate_movie_totals(ratings: DataFrame) -> DataFrame:
    rating = finite_or_null("rating")
    return ratings.groupBy(col("movie_id").alias("canonical_id")).agg(
        count("*").alias("n_merged"),
        count(rating).alias("n_rated"),
        F.sum(rating).alias("total"),
    )


@intermediate_tables()
def merge_films(
    movies: DataFrame, ratings: DataFrame, output: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Merge duplicate movies, write the tables and return the report. The merge is idempotent.

    ``n_merged`` and the regularized ``effect`` are computed from the written ratings. The job fails
    unless each movie's rating count equals the total across its ids before the merge.
    """
    duplicates = materialize(find_duplicate_ids(movies))
    non_canonical = duplicates.filter(col("movie_id") != col("canonical_id"))
    tables = {
        "movies": anti_join(movies, non_canonical.select("movie_id")),
        "ratings": apply_canonical_ids(ratings, non_canonical),
    }
    merged = write_tables(tables, output)["ratings"]
    id_map, movie_totals = materialize_all(
        [
            _build_id_mapping(movies, ratings, duplicates),
            _aggregate_movie_totals(merged),
        ]
    )
    write_table(id_map.select("movie_id", "canonical_id"), f"{output}/id_map")

    before = id_map.select("canonical_id", "n")
    after = movie_totals.selectExpr("canonical_id", "-n_merged")
    count_diffs = before.union(after).groupBy("canonical_id").agg(F.sum("n").alias("n"))
    reconcile_row_counts(
        "Films that lost or gained ratings",
        0,
        count_diffs.filter(col("n") != 0).count(),
    )

    global_mean = double(
        movie_totals.agg(try_divide(F.sum("total"), F.sum("n_rated"))).first()[0]
    )
    effect = (col("total") - col("n_rated") * global_mean) / (col("n_rated") + penalty)
    report = lookup(id_map, movie_totals, ["canonical_id"]).select(
        *id_map.columns,
        zeroifnull("n_merged").alias("n_merged"),
        effect.alias("effect"),
    )
    return write_table(report, f"{output}/report")
