"""Parsers for headerless, ``::``-delimited rating and catalogue lines.

They take any batch or streaming DataFrame with a ``line`` column and pass its other columns
through. Spark's CSV reader is unsuitable: it treats quotes specially and drops extra fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    substr,
    substring_index,
    when,
)

from halfstar.functions.fields import as_decimal, as_integer, trim_field
from halfstar.sources.folders import to_absolute_path, uri_to_path

SEPARATOR = "::"
NULL_TOKEN = "NA"
TEXT_ORDER_COLUMNS = ("file_name", "line_id")
RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")
LINE_STATUSES = ("good", "blank", "rejected")

# Matches nearly every rating line: four unpadded numbers, none of which can overflow.
_FAST_PATH_PATTERN = SEPARATOR.join(
    [r"\A[0-9]{1,18}+", "[0-9]{1,18}+", r"[0-9](?:\.[0-9]++)?+", r"[0-9]{1,18}+\z"]
)


def read_text_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read lines from a text file, or recursively from a folder's files that match ``pattern``.

    ``file_name`` is the path relative to the folder. ``line_id`` is unique and increases within
    each file split, but is not consecutive.
    """
    prefix = f"{to_absolute_path(spark, path).rstrip('/')}/"
    file_path = uri_to_path(col("_metadata.file_path"))
    relative_path = when(
        file_path.startswith(prefix), substr(file_path, lit(len(prefix) + 1))
    )
    return spark.read.text(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        monotonically_increasing_id().alias("line_id"),
        relative_path.otherwise(col("_metadata.file_name")).alias("file_name"),
        col("value").alias("line"),
    )


def _first_validation_error() -> Column:
    """Return the name of the first check that a parsed line fails, or null if it is valid."""
    return (
        when(size("_fields") != len(RATING_FIELDS), "field_count")
        .when(col("user_id").isNull(), "user_id")
        .when(col("movie_id").isNull(), "movie_id")
        .when(col("rating").isNull() & (col("_rating") != NULL_TOKEN), "rating")
        .when(col("ts").isNull() & (col("_ts") != NULL_TOKEN), "ts")
    )


def _extract_fast_path_field(index: int) -> Column:
    """Extract a field from a fast-path line, which needs no regex split or trimming."""
    return substring_index(substring_index("line", SEPARATOR, index + 1), SEPARATOR, -1)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed fields, a ``status`` from ``LINE_STATUSES`` and a rejection ``reason``.

    A valid line has exactly four fields, with ``NA`` allowed for the rating and the timestamp. Only
    rejected lines keep their raw text. Fast-path lines are validated with a single regex match;
    only the others are trimmed and validated field by field.
    """
    is_fast_path = col("_is_usual")
    raw_fields = {
        f"_{name}": trim_field(get("_fields", i))
        for i, name in enumerate(RATING_FIELDS)
    }
    typed_fields = {}
    for i, name in enumerate(RATING_FIELDS):
        data_type, parse = (
            ("double", as_decimal) if name == "rating" else ("bigint", as_integer)
        )
        fast_path_value = when(
            is_fast_path, _extract_fast_path_field(i).try_cast(data_type)
        )
        typed_fields[name] = fast_path_value.otherwise(parse(col(f"_{name}")))
    fields = split("line", SEPARATOR, len(RATING_FIELDS) + 1)
    status = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("user_id").isNotNull(), "good")
        .otherwise("blank")
    )
    return (
        lines.withColumn("_is_usual", col("line").rlike(_FAST_PATH_PATTERN))
        .withColumn("_fields", when(~is_fast_path, fields))
        .withColumns(raw_fields)
        .withColumns(typed_fields)
        .withColumn(
            "reason",
            when(~is_fast_path & (trim_field("line") != ""), _first_validation_error()),
        )
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        # The generator blocks predicate pushdown, which would reparse the line for each filter.
        .withColumn("status", explode(array(status)))
        .select(*lines.columns, *RATING_FIELDS, "reason", "status")
    )


def get_valid_rows(classified_df: DataFrame) -> DataFrame:
    """Return the typed rows parsed from valid lines."""
    return classified_df.filter(col("status") == "good").drop(
        "line", "status", "reason"
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, with the rejection ``reason`` for each."""
    return classified_df.filter(col("status") == "rejected").drop(
        "status", *RATING_FIELDS
    )


def status_count_aggregates() -> list[Column]:
    """Return the ``n_good``, ``n_blank`` and ``n_rejected`` aggregates for classified lines."""
    return [
        count_if(col("status") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    ]


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``user_id``, ``movie_id``, ``rating`` and ``ts``; drop the rest."""
    return get_valid_rows(classify_rating_lines(lines))


def _parse_movie_id() -> Column:
    return as_integer(trim_field(substring_index("line", SEPARATOR, 1)))


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse each non-null line into ``movie_id``, ``title`` and ``genres``.

    Lines are split on the first two separators only, so any others stay in ``genres``. Missing
    fields become empty strings, and an unparseable ID becomes null.
    """
    fields = split("line", SEPARATOR, 3)
    typed_fields = {
        "movie_id": _parse_movie_id(),
        "title": coalesce(get(fields, 1), lit("")),
        "genres": coalesce(get(fields, 2), lit("")),
    }
    return lines.filter(col("line").isNotNull()).withColumns(typed_fields).drop("line")


def get_rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank catalogue lines whose movie ID cannot be parsed."""
    return lines.filter((trim_field("line") != "") & _parse_movie_id().isNull())
