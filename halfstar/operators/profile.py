"""Summary statistics, distinct counts and most frequent values.

All are derived from one table of *value counts*, so a full profile scans each ratings column once
and aggregates it before the shuffle. That table has one row per ``dimension`` (a column name) and
value, with the row count ``n``. The value is stored in ``int_value``, ``rating_value`` or
``text_value`` depending on its type, and null is counted like any other value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from halfstar.functions.numeric import finite_or_null
from halfstar.operators.features import build_movie_features, with_rating_year
from halfstar.operators.ordering import get_top_k_per_group
from halfstar.operators.quantiles import QUARTILES, compute_exact_quantiles
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize

VALUE_COLUMNS = {
    "int_value": "bigint",
    "rating_value": "double",
    "text_value": "string",
}
CATALOGUE_DIMENSIONS = ("genres", "year_release")
SUMMARY_STATISTICS = (
    "n",
    "n_missing",
    "minimum",
    "q1",
    "median",
    "mean",
    "q3",
    "maximum",
)


def _typed_value_columns(field: StructField) -> list[Column]:
    """Return the value columns, with ``field`` in the one matching its type and nulls elsewhere."""
    if isinstance(field.dataType, IntegralType):
        target_col = "int_value"
    elif isinstance(field.dataType, FractionalType):
        target_col = "rating_value"
    else:
        target_col = "text_value"
    return [
        (col(field.name) if name == target_col else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in VALUE_COLUMNS.items()
    ]


def compute_value_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute value counts for columns of a materialized table, grouped by the ``by`` columns."""
    row_count = (F.sum(weight) if weight else count("*")).alias("n")
    counts = [
        df.groupBy(*by, name)
        .agg(row_count)
        .select(
            *by,
            lit(name).alias("dimension"),
            *_typed_value_columns(df.schema[name]),
            "n"
        )
        for name in dimensions
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_rating_value_counts(
    ratings: DataFrame,
    movies: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute value counts for the enriched ratings without enriching individual rows.

    Genre and release year counts are derived from per-movie counts, so the catalogue is joined to
    one row per movie instead of to every rating.
    """
    catalogue_dims = [name for name in dimensions if name in CATALOGUE_DIMENSIONS]
    rating_dims = sorted(
        {"movie_id" if name in catalogue_dims else name for name in dimensions}
    )
    counts = materialize(
        compute_value_counts(with_rating_year(ratings), rating_dims, by)
    )
    if catalogue_dims:
        movie_counts = counts.filter(col("dimension") == "movie_id").select(
            *by, col("int_value").alias("movie_id"), "n"
        )
        movie_counts = movie_counts.join(
            build_movie_features(movies), "movie_id", "left"
        )
        counts = counts.unionByName(
            materialize(
                compute_value_counts(movie_counts, catalogue_dims, by, weight="n")
            )
        )
    return counts.filter(col("dimension").isin(*dimensions))


def numeric_value() -> Column:
    """Return the counted value as a DOUBLE, or null if it is missing, non-finite or text."""
    return finite_or_null(coalesce(col("int_value").cast("double"), "rating_value"))


def summarize(
    counts: DataFrame,
    datasets: Sequence[str],
    numeric: Sequence[str],
    text: Sequence[str],
) -> DataFrame:
    """Compute the ``SUMMARY_STATISTICS`` per ``dataset`` and ``column_name``.

    Only ``n`` is populated for text columns.
    """
    values = counts.select(
        "dataset",
        col("dimension").alias("column_name"),
        numeric_value().alias("value"),
        "n",
    )
    group_cols = ["dataset", "column_name"]
    has_value = col("value").isNotNull()
    totals = values.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum(when(~has_value, col("n"))).alias("n_missing"),
        (F.sum(col("value") * col("n")) / F.sum(when(has_value, col("n")))).alias(
            "mean"
        ),
    )
    all_groups = literal_table(
        counts.sparkSession,
        [(dataset, column) for dataset in datasets for column in (*numeric, *text)],
        "dataset STRING, column_name STRING",
    )
    return (
        all_groups.join(totals, group_cols, "left")
        .join(
            compute_exact_quantiles(values.filter(has_value), group_cols, QUARTILES),
            group_cols,
            "left",
        )
        .fillna(0, ["n", "n_missing"])
        .withColumn(
            "n_missing", when(col("column_name").isin(*numeric), col("n_missing"))
        )
        .select(*group_cols, *SUMMARY_STATISTICS)
    )


def count_distinct(counts: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return one row with each dimension's distinct count, named according to ``aliases``."""
    return counts.agg(
        *[
            count_if(col("dimension") == column).alias(alias)
            for column, alias in aliases.items()
        ]
    )


def get_top_values(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return each dimension's ``k`` most frequent values. Ties sort ascending, nulls last."""
    order_by = [desc("n"), *map(asc_nulls_last, VALUE_COLUMNS)]
    top_df = get_top_k_per_group(counts, ["dimension"], order_by, k)
    return top_df.select("dimension", "place", *VALUE_COLUMNS, "n")


def get_top_column_values(
    ratings: DataFrame, movies: DataFrame, column: str, k: int = 5
) -> DataFrame:
    """Like :func:`get_top_values` for one enriched ratings column, without materializing counts."""
    df = with_rating_year(ratings).withColumn("count", lit(1))
    if column in CATALOGUE_DIMENSIONS:
        df = (
            ratings.groupBy("movie_id")
            .count()
            .join(build_movie_features(movies), "movie_id", "left")
        )
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    value = col(column).cast("bigint").alias(column) if is_integer else column
    order_by = [desc("n"), asc_nulls_last(column)]
    top_df = (
        df.groupBy(value).agg(F.sum("count").alias("n")).orderBy(*order_by).limit(k)
    )
    ranked_df = get_top_k_per_group(
        top_df.withColumn("dimension", lit(column)), ["dimension"], order_by, k
    )
    return ranked_df.select("place", column, "n")


def movie_activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's title, row count, distinct user count and mean rating."""
    activity = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        avg(finite_or_null("rating")).alias("mean_rating"),
    )
    with_titles = activity.join(movies, "movie_id", "left")
    return with_titles.select("movie_id", "title", "n", "n_users", "mean_rating")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's row count, distinct movie count, mean rating and first/last timestamps."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        avg(finite_or_null("rating")).alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
