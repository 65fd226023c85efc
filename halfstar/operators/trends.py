"""Rating distributions by year, genre, popularity decile and train/validation split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from halfstar.functions.numeric import ceil_div, sum_or_zero, truncating_div
from halfstar.operators.features import (
    count_and_total,
    build_movie_features,
    explode_by_kind,
    with_rating_year,
    with_single_genres,
)
from halfstar.operators.profile import VALUE_COLUMNS
from halfstar.operators.skew import (
    aggregate_wide,
    choose_partition_count,
    build_hot_key_predicate,
)
from halfstar.operators.split import TRAIN
from halfstar.sources.tables import literal_table

_DECILES = 10


def cube_grain(
    cell_label: str, first_label: str, second_label: str, total_label: str
) -> Column:
    """Label each row's grouping level in a two-column cube, where null may also be a data value."""
    return lit([cell_label, first_label, second_label, total_label])[
        grouping_id().cast("int")
    ].alias("grain")


def build_year_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a cube of row count, distinct movies and mean rating by release and rating year."""
    per_movie = (
        with_rating_year(ratings)
        .groupBy("movie_id", "year_eval")
        .agg(*count_and_total())
    )
    return (
        per_movie.join(build_movie_features(movies), "movie_id", "left")
        .cube("year_release", "year_eval")
        .agg(
            cube_grain("cell", "release", "eval", "all"),
            F.sum("n").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
        .select("grain", "year_release", "year_eval", "n", "n_movies", "mean_rating")
    )


def compute_genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute row count, distinct users, mean rating and yearly share per single genre and year."""
    dated_df = with_rating_year(ratings.filter(col("ts").isNotNull()))

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("genre", explode("single_genres"))
        return exploded.groupBy("user_id", "genre", "year_eval").agg(*count_and_total())

    # These groups outnumber the ratings, so partition by user and bound the size of each task.
    is_hot = build_hot_key_predicate(dated_df, ["user_id"])
    num_partitions = choose_partition_count(dated_df)
    trends = (
        aggregate_wide(
            with_single_genres(dated_df, movies),
            ["user_id"],
            is_hot,
            aggregate_per_user,
            num_partitions,
        )
        .groupBy("genre", "year_eval")
        .agg(
            F.sum("n").alias("n"),
            count("user_id").alias("n_users"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    year_counts = dated_df.groupBy("year_eval").agg(count("*").alias("n_year"))
    shares = trends.join(year_counts, "year_eval").withColumn(
        "share", col("n") / col("n_year")
    )
    return shares.select(*trends.columns, "share")


def compute_long_tail_shares(ratings: DataFrame) -> DataFrame:
    """Compute the share of ratings per decile of movies and of users, most ratings first.

    Ids with equal counts are interchangeable, so only distinct counts are ranked. N rows have fewer
    than sqrt(2N) distinct counts, so a plain window is sufficient.
    """
    count_histogram = (
        explode_by_kind(ratings)
        .groupBy("kind", "id")
        .count()
        .groupBy("kind", "count")
        .agg(count("*").alias("length"))
    )
    kind_window = Window.partitionBy("kind")
    start = col("start")
    end = col("end")
    total_ids = col("ids")
    decile_index = col("tenth")
    spanned_deciles = sequence(
        truncating_div(start * _DECILES, total_ids),
        truncating_div((end - 1) * _DECILES, total_ids),
    )
    overlap = least(end, ceil_div((decile_index + 1) * total_ids, _DECILES)) - greatest(
        start, ceil_div(decile_index * total_ids, _DECILES)
    )
    cumulative_ratings = F.sum("n_ratings").over(kind_window.orderBy("decile"))
    return (
        count_histogram.withColumn(
            "end", F.sum("length").over(kind_window.orderBy(desc("count")))
        )
        .withColumns(
            {"start": end - col("length"), "ids": F.sum("length").over(kind_window)}
        )
        .withColumn("tenth", explode(spanned_deciles))
        .filter(overlap > 0)
        .groupBy("kind", (decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.sum(overlap).alias("n_ids"),
            F.sum(overlap * col("count")).alias("n_ratings"),
            F.min("count").alias("min_count"),
        )
        .withColumn(
            "cumulative_share",
            cumulative_ratings / F.sum("n_ratings").over(kind_window),
        )
    )


def compute_split_distances(
    value_counts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance between training and validation data per dimension.

    ``value_counts`` must be broken down by ``dataset``.
    """
    is_train = col("dataset") == TRAIN
    split_counts = value_counts.groupBy("dimension", *VALUE_COLUMNS).agg(
        sum_or_zero(when(is_train, col("n"))).alias("train"),
        sum_or_zero(when(~is_train, col("n"))).alias("probe"),
    )
    split_sizes = split_counts.groupBy("dimension").agg(
        F.sum("train").alias("n_train"), F.sum("probe").alias("n_probe")
    )
    abs_diff = F.abs(try_divide("train", "n_train") - try_divide("probe", "n_probe"))
    distances = (
        # Safe to broadcast: there is only one row per dimension.
        split_counts.join(broadcast(split_sizes), "dimension")
        .groupBy("dimension")
        .agg(
            count("*").alias("n_values"),
            count_if(col("train") == 0).alias("n_probe_only"),
            (F.sum(abs_diff) / 2).alias("distance"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
    dimensions_df = literal_table(
        value_counts.sparkSession, [[name] for name in dimensions], "dimension STRING"
    )
    return dimensions_df.join(distances, "dimension", "left").fillna(
        0, ["n_values", "n_probe_only"]
    )
