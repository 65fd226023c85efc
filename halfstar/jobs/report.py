"""Exploratory data analysis of a train/validation split, written as tables to review before fitting."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from halfstar.operators.histogram import (
    compute_activity_histograms,
    compute_value_histograms,
)
from halfstar.operators.profile import (
    SUMMARY_STATISTICS,
    count_distinct,
    summarize,
    get_top_values,
)
from halfstar.operators.split import TRAIN, VALIDATION, side
from halfstar.session import run_concurrently
from halfstar.sources.sinks import write_table, write_tables

NUMERIC_COLUMNS = ("user_id", "movie_id", "rating", "year_release", "year_eval")
BINNED_COLUMNS = ("rating", "year_release", "year_eval")
ACTIVITY_MEASURES = {"movie_id": "movie_activity", "user_id": "user_activity"}
DISTINCT_COUNTS = {
    "genres": "n_genres",
    "movie_id": "n_movies",
    "user_id": "n_users",
    "year_release": "n_release_years",
    "year_eval": "n_rating_years",
}


def summarize_split(value_counts: DataFrame) -> DataFrame:
    """Compute per-column summary statistics for both splits from value counts by ``dataset``."""
    return summarize(
        value_counts, [TRAIN, VALIDATION], NUMERIC_COLUMNS, text=["genres"]
    )


def write_report(value_counts: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write and return the four report tables, computed from value counts by ``dataset``.

    Only the summary uses the validation data, to show that it resembles the training data.
    """
    train_counts = side(value_counts, TRAIN)
    activity = compute_activity_histograms(train_counts, ACTIVITY_MEASURES)
    tables = {
        "distinct": count_distinct(train_counts, DISTINCT_COUNTS),
        "histogram": activity.unionByName(
            compute_value_histograms(train_counts, BINNED_COLUMNS)
        ),
        "top": get_top_values(train_counts),
    }
    summary, train_tables = run_concurrently(
        value_counts.sparkSession,
        lambda: write_table(summarize_split(value_counts), f"{output}/summary"),
        lambda: write_tables(tables, output),
    )
    return {"summary": summary, **train_tables}


def flatten_report(report: dict[str, DataFrame]) -> DataFrame:
    """Flatten the report to long format: ``section``, ``subject``, ``item`` and ``figure``."""
    summary_subject = concat_ws(".", "dataset", "column_name").alias("subject")
    distinct_counts = report["distinct"].unpivot([], None, "name", "n")
    sections = {
        "summary": report["summary"].unpivot(
            summary_subject, SUMMARY_STATISTICS, "item", "figure"
        ),
        "distinct": distinct_counts.select("name", lit("n"), "n"),
        "histogram": report["histogram"].select("measure", "bin", "n"),
        "top": report["top"].select("dimension", "place", "n"),
    }
    section_dfs = [
        df.toDF("subject", "item", "figure").select(
            lit(section).alias("section"),
            "subject",
            col("item").cast("string"),
            col("figure").cast("double"),
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs)
