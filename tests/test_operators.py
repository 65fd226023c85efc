"""Tests that skew-resistant operators match naive implementations and balance work across tasks."""

import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, rand, spark_partition_id, when

from halfstar.models.additive import AdditiveModel, Effect
from halfstar.operators import split as splitting
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import RepeatedLookup, lookup
from halfstar.operators.nearest import find_cosine_neighbours
from halfstar.operators.ordering import with_running_sums, with_position
from halfstar.operators.profile import get_top_values, compute_value_counts
from halfstar.operators.quantiles import QUARTILES, compute_exact_quantiles
from halfstar.operators.skew import (
    build_hot_key_predicate,
    compute_salt_counts,
    replicate_for_salts,
)
from halfstar.operators.split import (
    ensure_coverage,
    temporal_holdout,
    side,
    stratified_holdout,
)
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan, settings, table

CELL_SCHEMA = "user_id BIGINT, movie_id BIGINT, x DOUBLE"


@pytest.fixture
def lopsided(spark):
    """A skewed DataFrame of 30,000 rows, a third of which are duplicates with movie_id 0."""
    ids = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return materialize(spark.range(0, 30_000, 1, 64).select(ids.alias("movie_id")))


def test_detects_hot_keys_from_sample(spark, lopsided):
    assert build_hot_key_predicate(lopsided, ["movie_id"]) is None
    with settings(spark, {"spark.halfstar.hotKeyRows": "5000"}):
        assert_same_rows(
            lopsided.filter(build_hot_key_predicate(lopsided, ["movie_id"])).distinct(),
            [[0]],
        )


def test_lookup_distributes_hot_key_across_partitions(
    spark, lopsided, nothing_is_small
):
    movies = spark.range(30_000).select(
        col("id").alias("movie_id"), (-col("id")).alias("x")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(lopsided, movies, ["movie_id"]).withColumn(
            "task", spark_partition_id()
        )
        rows = joined.collect()
    assert len(rows) == 30_000 and all(row.x == -row.movie_id for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 4


def test_salt_count_is_proportional_to_key_frequency(spark, nothing_is_small):
    counts = [(1, 500), (2, 70), *[(movie, 10) for movie in range(3, 46)]]
    counts = literal_table(spark, counts, "movie_id BIGINT, n BIGINT")
    salted = replicate_for_salts(counts, compute_salt_counts(counts, ["movie_id"], "n"))
    replica_counts = Counter(row.movie_id for row in salted.collect())
    assert replica_counts == {1: 16, 2: 4, **dict.fromkeys(range(3, 46), 1)}


def _max_rows_per_task(spark, build_join):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = Counter(
            row[0] for row in build_join().select(spark_partition_id(), "*").collect()
        )
    assert rows_per_task.total() == 30_000
    return max(rows_per_task.values())


def test_lookup_distributes_null_ids_missing_from_key_counts(
    spark, lopsided, nothing_is_small
):
    users = lopsided.select(nullifzero("movie_id").alias("user_id"))
    uniform_counts = spark.range(30_000).select(
        col("id").alias("user_id"), lit(1).alias("n")
    )
    max_rows = _max_rows_per_task(
        spark, lambda: lookup(users, uniform_counts, ["user_id"], "n")
    )
    assert max_rows < 30_000 / 4


def test_salts_key_that_is_hot_only_at_scoring_time(spark, lopsided, nothing_is_small):
    movies = spark.range(30_000).selectExpr(
        "id AS movie_id", "1L AS n", "0.5D AS effect"
    )
    model = AdditiveModel(3.0, 30_000, 0.0, (Effect(("movie_id",), movies),))
    assert _max_rows_per_task(spark, lambda: model.transform(lopsided)) < 30_000 / 4


def test_aqe_skew_join_splits_unexpected_hot_key(spark, lopsided, nothing_is_small):
    uniform_counts = spark.range(30_000).select(
        col("id").alias("movie_id"), lit(1).alias("n")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(
            lopsided.withColumn("x", rand(0)), uniform_counts, ["movie_id"], count="n"
        )
        assert len(joined.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined)


def test_repeated_lookup_shuffles_only_lookup_table(spark, lopsided, nothing_is_small):
    repeated_lookup = RepeatedLookup(lopsided, "movie_id")
    joined = repeated_lookup.attach(
        spark.range(10).select(col("id").alias("movie_id"), "id")
    )
    assert len(joined.collect()) == 30_000
    final_plan = get_executed_plan(joined).rpartition("== Initial Plan ==")[0]
    repeated_lookup.close()
    assert final_plan.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("key, matched", [("year", 1), ("user_id", None)])
def test_lookup_is_null_safe_except_for_id_columns(spark, key, matched):
    df = literal_table(spark, [[None]], f"{key} BIGINT")
    assert lookup(df, df.withColumn("x", lit(1)), [key]).first().x == matched


def test_running_sums_carry_across_partitions(spark, nothing_is_small):
    rng = random.Random(0)
    groups = [rng.choice([None, 1, 1, rng.randrange(40)]) for _ in range(500)]
    rows = [(group, index, rng.randrange(9)) for index, group in enumerate(groups)]
    totals = Counter()
    running_sums = Counter()
    expected = []
    for group, _, value in rows:
        totals[group] += value
    for group, index, value in rows:
        expected.append((group, index, value, running_sums[group], totals[group]))
        running_sums[group] += value
    df = literal_table(spark, rng.sample(rows, len(rows)), "g INT, at INT, v INT")
    assert_same_rows(with_running_sums(df, ["g"], ["at"], ["v"]), expected)


def test_positions_are_consecutive_with_many_duplicate_rows(lopsided):
    numbered_rows = sorted(with_position(lopsided, [], ["movie_id"]).collect())
    assert [row.position for row in numbered_rows] == list(range(30_000))
    assert {row.group_size for row in numbered_rows} == {30_000}


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4], [7], [5] * 9 + [6], list(range(0, 900, 7)) * 2]
)
def test_quantiles_use_linear_interpolation(spark, nothing_is_small, values):
    rows = [("g", float(value), n) for value, n in Counter(values).items()]
    counts = literal_table(spark, rows, "g STRING, value DOUBLE, n BIGINT")
    expected = np.quantile(values, list(QUARTILES.values()))
    assert compute_exact_quantiles(counts, ["g"], QUARTILES).first()[
        1:
    ] == pytest.approx(expected)


def test_histogram_assigns_half_stars_to_right_closed_bins(spark):
    rows = [("stars", half_stars / 2, 1) for half_stars in range(1, 11)]
    rows += [("constant", 7.0, 3), ("constant", None, 1), ("nothing", float("nan"), 1)]
    bins = histogram(
        literal_table(spark, rows, "measure STRING, value DOUBLE, n BIGINT")
    ).collect()
    star_bins = sorted((row.bin, row.n) for row in bins if row.measure == "stars")
    assert star_bins == [
        (i, int(i in (0, 3, 7, 10, 13, 16, 20, 23, 26, 29))) for i in range(30)
    ]
    assert [tuple(row) for row in bins if row.measure != "stars"] == [
        ("constant", 0, 7.0, 7.0, 3)
    ]


def test_top_values_break_ties_numerically_with_nulls_last(spark):
    df = literal_table(spark, [[key] for key in (None, 100, 20, 3, 10, 9)], "key INT")
    top_values = (
        get_top_values(compute_value_counts(df, ["key"])).orderBy("place").collect()
    )
    assert [row.int_value for row in top_values] == [3, 9, 10, 20, 100]


def test_stratum_holdout_size_rounds_up_even_with_duplicates(spark):
    ratings = table(spark, "ratings", [(1, 1, 3.0, 0)] * 11)
    holdout_counts = stratified_holdout(ratings).groupBy("stratum", "held").count()
    assert_same_rows(holdout_counts, [(0, True, 2), (0, False, 9)])


def test_float_holdout_fraction_is_treated_as_exact_decimal(spark):
    ratings = table(spark, "ratings", [(1, 1, 3.0, ts) for ts in range(100)])
    assert stratified_holdout(ratings, share=0.07).filter("held").count() == 7
    assert side(temporal_holdout(ratings, share=0.07), "validation").agg(
        F.min("ts")
    ).first() == (93,)


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    rows = [(user, user % 7, 1.0 + user % 4, user) for user in range(200)] + [
        (1, 1, 1e30, None)
    ]
    ratings = table(spark, "ratings", rows)

    def collect_holdout(df, **options):
        return sorted(
            map(str, stratified_holdout(df, **options).filter("held").collect())
        )

    assert (
        collect_holdout(ratings.repartition(7, "ts"))
        == collect_holdout(ratings)
        != collect_holdout(ratings, seed=2)
    )
    assert len(collect_holdout(ratings, share=Fraction(1, 2))) == 101


def reference_stratified_holdout(rows, fraction):
    boundaries = np.unique(
        np.quantile([row[2] for row in rows], list(QUARTILES.values()))
    )[1:-1]
    strata = defaultdict(list)
    for row in rows:
        row_hash = hashlib.md5(
            b"1|%d|%d|%d|%d" % (*row[:2], 2 * row[2], row[3])
        ).hexdigest()
        strata[np.searchsorted(boundaries, row[2])].append((row_hash, row))
    return [
        row
        for stratum in strata.values()
        for _, row in sorted(stratum)[: ceil(len(stratum) * fraction)]
    ]


@pytest.mark.parametrize(
    "share, n_copies, counts_all",
    [(0, 0, [True]), (0.25, 0, [False]), (0.25, 2000, [False, True])],
)
def test_holdout_counts_all_buckets_only_without_usable_estimate(
    spark, monkeypatch, share, n_copies, counts_all
):
    rows = [(user, user % 7, 1.0 + user % 5, user) for user in range(4000)]
    rows += [(2, 2, 5.0, 2)] * n_copies
    counted_dfs = []
    bucket_sizes = splitting._bucket_sizes
    monkeypatch.setattr(
        splitting,
        "_bucket_sizes",
        lambda df: counted_dfs.append(df) or bucket_sizes(df),
    )
    monkeypatch.setattr(splitting, "_MOST_SPARE", 1)
    tagged = stratified_holdout(
        materialize(table(spark, "ratings", rows)), share
    ).collect()
    assert sorted(row[:4] for row in tagged) == sorted(rows)
    assert sorted(row[:4] for row in tagged if row.held) == sorted(
        reference_stratified_holdout(rows, share)
    )
    assert [df.count() == len(rows) for df in counted_dfs] == counts_all


def test_coverage_is_checked_per_key_in_single_pass(spark):
    rows = [
        (1, 1, False),
        (2, 2, False),
        (1, 2, True),
        (3, 1, True),
        (3, 2, True),
        (1, 3, True),
    ]
    tagged = literal_table(spark, rows, "user_id BIGINT, movie_id BIGINT, held BOOLEAN")
    split = ensure_coverage(tagged).collect()
    assert [row[:2] for row in split if row.dataset == "validation"] == [(1, 2)]
    assert sorted(row[:2] for row in split if row.moved_back) == [
        (1, 3),
        (3, 1),
        (3, 2),
    ]


def test_cosine_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3))
    vectors[200:] = vectors[0] * np.arange(1, 101)[:, None]
    rows = [*enumerate(vectors.tolist()), (300, [0.0, 0.0, 0.0])]
    df = literal_table(spark, rows, "key BIGINT, v ARRAY<DOUBLE>")

    unit_vectors = np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 9)
    expected = []
    for key, query in enumerate(unit_vectors):
        ranked = sorted(
            (-sum(query * unit_vectors[other]), other)
            for other in range(300)
            if other != key
        )
        expected += [
            (key, i + 1, other, -neg_cosine)
            for i, (neg_cosine, other) in enumerate(ranked[:4])
        ]
    assert_same_rows(
        find_cosine_neighbours(df, "key", "v", 3, k=4, cell_size=8), expected
    )
    assert_same_rows(
        find_cosine_neighbours(df.toDF("id", "v"), "id", "v", 3, k=4), expected
    )
