"""Column expressions for parsing movie titles and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    substring,
    when,
)


def release_year(title: Column | str) -> Column:
    """Parse the title's fifth-last to second-last characters as an integer, or return null.

    Parsing is intentionally positional: ``Name (1995)`` returns 1995, while the same title with a
    trailing space returns null and a bare ``1984`` returns 198.
    """
    year_text = substring(title, -5, 4)
    return when(year_text.rlike(r"\A *[+-]?[0-9]+ *\z"), year_text.try_cast("int"))


def single_genres(genres: Column | str) -> Column:
    """Split on ``|`` into distinct, trimmed, non-empty genres; null gives an empty array."""
    tokens = regexp_extract_all(genres, lit(r"[^| ](?:[^|]*[^| ])?"), 0)
    return coalesce(array_distinct(tokens), array().cast("array<string>"))
