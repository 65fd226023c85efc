"""Data quality checks for ratings that would distort means, joins or year effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from halfstar.functions.catalogue import release_year
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import is_finite, sum_or_zero
from halfstar.functions.stars import RATING_SCALE


def _unpivot_checks(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], None, "check_name", "n")


def _count_row_violations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count row-level violations, pre-aggregating by movie and year before the catalogue join."""
    has_rating = is_finite("rating")
    has_timestamp = coalesce(col("ts") > 0, lit(False))
    rating_checks = {
        "total": F.count("*"),
        "no_rating": count_if(~has_rating),
        "off_scale": count_if(has_rating & ~col("rating").isin(RATING_SCALE)),
        "no_time": count_if(~has_timestamp),
    }
    catalogue_checks = {
        "unlisted_movie": col("listed").isNull(),
        "no_release_year": col("listed") & col("year_release").isNull(),
        "before_release": col("year_eval") < col("year_release"),
    }
    catalogue = movies.select(
        "movie_id",
        release_year("title").alias("year_release"),
        lit(True).alias("listed"),
    )
    return (
        ratings.groupBy(
            "movie_id", when(has_timestamp, utc_year("ts")).alias("year_eval")
        )
        .agg(*[count.alias(name) for name, count in rating_checks.items()])
        .join(catalogue, "movie_id", "left")
        .withColumns(
            {
                name: when(condition, col("total"))
                for name, condition in catalogue_checks.items()
            }
        )
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in (*rating_checks, *catalogue_checks)
            ]
        )
    )


def _count_duplicates(ratings: DataFrame) -> DataFrame:
    """Count exact duplicates and duplicate (user, movie) pairs, excluding first occurrences."""
    return (
        ratings.groupBy("user_id", "movie_id", "rating", "ts")
        .count()
        .groupBy("user_id", "movie_id")
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_distinct"))
        .agg(
            sum_or_zero(col("n") - col("n_distinct")).alias("exact_repeat"),
            sum_or_zero(col("n") - 1).alias("repeated_pair"),
        )
    )


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``check_name``. A row may fail several checks."""
    return _unpivot_checks(_count_row_violations(ratings, movies)).unionByName(
        _unpivot_checks(_count_duplicates(ratings))
    )
