"""Approximate profiling with mergeable sketches, for when exact profiling is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from halfstar.functions.numeric import finite_or_null
from halfstar.operators.features import KIND_BY_ID_COLUMN, explode_by_kind
from halfstar.operators.trends import cube_grain

# HyperLogLog with 2**13 registers has a standard error of about 1.1%.
HLL_LOG_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def audience_sketches(df: DataFrame) -> DataFrame:
    """Return the row count and user and movie HLL sketches per genre combination and rating year."""
    return df.groupBy("genres", "year_eval").agg(
        count("*").alias("n"),
        hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("users"),
        hll_sketch_agg("movie_id", HLL_LOG_REGISTERS).alias("movies"),
    )


def rollup_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies for each cube cell, subtotal and the grand total.

    Rows for the same cell are merged, so sketches of new ratings can be appended incrementally.
    """
    return (
        sketches.cube("genres", "year_eval")
        .agg(
            cube_grain("cell", "genres", "year", "all"),
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("n_movies"),
        )
        .select("grain", "genres", "year_eval", "n", "n_users", "n_movies")
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` and the finite value count ``n`` per ``column_name`` and ``pct``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = []
    for name in columns:
        value = finite_or_null(col(name).cast("double"))
        estimates = percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        )
        summaries.append(struct(count(value).alias("n"), estimates).alias(name))
    return (
        df.agg(*summaries)
        .unpivot([], None, "column_name", "summary")
        .select(
            "column_name",
            "summary.*",
            posexplode(lit(list(percentiles))).alias("at", "pct"),
        )
        .select("column_name", "pct", "n", get("estimates", "at").alias("estimate"))
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return the movies and users that account for at least ``min_share`` of all rows.

    A frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) yields a small candidate set with
    no false negatives, and a second scan counts those exactly. Only candidate IDs are shuffled.
    """
    n_total = ratings.count()
    frequent_items = ratings.stat.freqItems(
        list(KIND_BY_ID_COLUMN), min_share / 2
    ).toDF(*KIND_BY_ID_COLUMN.values())
    candidates = frequent_items.unpivot([], None, "kind", "ids").select(
        "kind", explode("ids").alias("id")
    )
    return (
        # Safe to broadcast: there are at most 2 / min_share candidates of each kind.
        explode_by_kind(ratings)
        .join(broadcast(candidates), ["kind", "id"])
        .groupBy("kind", "id")
        .agg(count("*").alias("estimate"), lit(n_total).cast("bigint").alias("n_total"))
        .filter(col("estimate") / col("n_total") >= min_share)
    )
