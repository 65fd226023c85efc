"""Ingestion jobs. Invalid input is written to ``quarantine/`` instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.numeric import is_finite
from halfstar.operators.features import with_rating_year
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import get_latest_per_key
from halfstar.operators.quality import run_quality_checks
from halfstar.sources.archives import get_unreadable_archives
from halfstar.sources.lines import (
    TEXT_ORDER_COLUMNS,
    classify_rating_lines,
    get_valid_rows,
    parse_movies,
    get_rejected_lines,
    status_count_aggregates,
)
from halfstar.sources.sinks import write_table, write_tables
from halfstar.workspace import intermediate_tables, materialize


def get_latest_movies(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Parse movie lines and return the latest record for each ``movie_id`` by ``order_by``."""
    movies = parse_movies(lines).dropna(subset="movie_id")
    latest = get_latest_per_key(movies, ["movie_id"], order_by)
    return materialize(latest.select("movie_id", "title", "genres"))


def quarantine_archives(blocks: DataFrame, output: str) -> DataFrame:
    """Record unreadable archives in the quarantine and return ``blocks`` unchanged."""
    write_table(get_unreadable_archives(blocks), f"{output}/quarantine/archives")
    return blocks


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Quarantine and return malformed rating lines, and write per-file ``line_counts``."""
    classified = classify_rating_lines(lines)
    tables = {
        "quarantine/rating_lines": get_rejected_lines(classified),
        "line_counts": classified.groupBy("file_name").agg(*status_count_aggregates()),
    }
    return write_tables(tables, output)["quarantine/rating_lines"]


@intermediate_tables()
def load_delivery(
    rating_lines: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Join valid rating lines to their movies and write ``ratings``, partitioned by rating year.

    The lines may come from the input tables or :func:`~halfstar.sources.lines.read_text_lines`.
    """
    classified = materialize(classify_rating_lines(rating_lines))
    write_table(get_rejected_lines(classified), f"{output}/quarantine/rating_lines")
    order_by = [
        column for column in TEXT_ORDER_COLUMNS if column in movie_lines.columns
    ]
    catalogue = get_latest_movies(movie_lines, order_by)
    joined = lookup(
        get_valid_rows(classified).drop("file_name"), catalogue, ["movie_id"]
    )
    return write_table(
        with_rating_year(joined), f"{output}/ratings", partition_by="year_eval"
    )


def validate_history(ratings: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Write and return data quality counts (``faults``); quarantine null or non-finite ratings."""
    tables = {
        "faults": run_quality_checks(ratings, movies),
        "quarantine/unrated": ratings.filter(~is_finite("rating")),
    }
    return write_tables(tables, output)["faults"]
