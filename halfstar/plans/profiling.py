"""Data profiling of the ratings history. Unrated rows are included unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import report
from halfstar.operators import histogram, profile, sketches, trends
from halfstar.operators.features import TRAINING_COLUMNS, enrich
from halfstar.operators.split import union_splits
from halfstar.plans.inputs import read_catalogue, read_train
from halfstar.sources.sinks import write_table
from halfstar.sources.tables import read_table
from halfstar.workspace import intermediate_tables, resolve_output_folder

HEAVY_SHARE = 0.005
PERCENTS = (1, 25, 50, 75, 99)


def _counts(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return profile.compute_rating_value_counts(
        ratings, read_catalogue(spark, data_dir), dimensions
    )


def _counts_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = union_splits(
        *(read_table(spark, data_dir, name) for name in ("ratings", "probe_ratings"))
    )
    movies = read_catalogue(spark, data_dir)
    return profile.compute_rating_value_counts(
        ratings, movies, TRAINING_COLUMNS, by=["dataset"]
    )


@intermediate_tables()
def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the profile report: summaries, distinct counts, five histograms and six top-N lists."""
    report_tables = report.write_report(
        _counts_by_dataset(spark, data_dir), resolve_output_folder(spark, output)
    )
    return report.flatten_report(report_tables)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact quartiles, mean and missing count for history and probe rows."""
    return report.summarize_split(_counts_by_dataset(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genre combinations, movies, users, release years and rating years exactly."""
    counts = _counts(spark, data_dir, *report.DISTINCT_COUNTS)
    return profile.count_distinct(counts, report.DISTINCT_COUNTS)


def movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, distinct user count and mean rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.movie_activity(ratings, read_catalogue(spark, data_dir))


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and period of activity."""
    return profile.user_activity(read_table(spark, data_dir, "ratings"))


def _activity_histograms(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return histogram.compute_activity_histograms(
        _counts(spark, data_dir, *keys), report.ACTIVITY_MEASURES
    )


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of the number of ratings per movie and per user."""
    return _activity_histograms(spark, data_dir, *report.ACTIVITY_MEASURES)


def hist_movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of the number of ratings per movie."""
    return _activity_histograms(spark, data_dir, "movie_id")


def hist_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of the number of ratings per user."""
    return _activity_histograms(spark, data_dir, "user_id")


def _value_histograms(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return histogram.compute_value_histograms(
        _counts(spark, data_dir, *columns), columns
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of ratings by value, release year and rating year."""
    return _value_histograms(spark, data_dir, *report.BINNED_COLUMNS)


def hist_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating values."""
    return _value_histograms(spark, data_dir, "rating")


def hist_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings by movie release year."""
    return _value_histograms(spark, data_dir, "year_release")


def hist_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings by the year they were submitted."""
    return _value_histograms(spark, data_dir, "year_eval")


def top_five_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each of the six training columns."""
    return profile.get_top_values(_counts(spark, data_dir, *TRAINING_COLUMNS))


def _top_five_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return profile.get_top_column_values(
        ratings, read_catalogue(spark, data_dir), column
    )


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies."""
    return _top_five_values(spark, data_dir, "movie_id")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active users."""
    return _top_five_values(spark, data_dir, "user_id")


def top_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent rating values."""
    return _top_five_values(spark, data_dir, "rating")


def top_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five release years, ranked by rating count rather than movie count."""
    return _top_five_values(spark, data_dir, "year_release")


def top_rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five years in which the most ratings were submitted."""
    return _top_five_values(spark, data_dir, "year_eval")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated genre combinations."""
    return _top_five_values(spark, data_dir, "genres")


def release_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rated rows by release year and rating year to show rating drift as movies age."""
    return trends.build_year_cube(
        read_train(spark, data_dir), read_catalogue(spark, data_dir)
    )


def long_tail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the rows are in the most active deciles of movies and users."""
    return trends.compute_long_tail_shares(read_table(spark, data_dir, "ratings"))


def single_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly audience size and mean rating per individual genre, using rated rows only."""
    return trends.compute_genre_trends(
        read_train(spark, data_dir), read_catalogue(spark, data_dir)
    )


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up approximate distinct users and movies by genres and year from persisted sketches."""
    enriched_df = enrich(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )
    path = f"{resolve_output_folder(spark, output)}/audience_sketches"
    return sketches.rollup_distinct_counts(
        write_table(sketches.audience_sketches(enriched_df), path)
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's quartiles and tail percentiles in one scan without a shuffle."""
    ratings = read_table(spark, data_dir, "ratings")
    return sketches.estimate_percentiles(ratings, ratings.columns, PERCENTS)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies and users that each account for at least 0.5% of the rows."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), HEAVY_SHARE
    )
