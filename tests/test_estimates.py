"""Test that approximate queries stay within their error bounds of the exact results."""

import random
from collections import defaultdict
from itertools import combinations
from math import ceil

import numpy as np
import pytest

from halfstar.models.bootstrap import compute_bootstrap_means, compute_rmse_interval
from halfstar.operators.similar_users import (
    MAX_FALSE_NEGATIVE_RATE,
    choose_lsh_parameters,
    false_negative_probability,
    find_similar_users,
)
from halfstar.operators.sketches import rollup_distinct_counts
from halfstar.plans.diagnostics import bootstrap_rmse_interval
from halfstar.plans.inputs_sql import BASELINE_CTES, build_query
from halfstar.plans.profiling import approx_audience_rollup, approx_column_quartiles
from halfstar.sources.tables import literal_table
from tests.support import connect_duckdb


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact_query = build_query(
        """SELECT ['cell', 'genres', 'year', 'all'][grouping(genres, year_eval) + 1], genres,
                  year_eval, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
           FROM history GROUP BY CUBE (genres, year_eval) HAVING count(*) > 0"""
    )
    expected = {
        row[:3]: row[3:] for row in connect_duckdb(any_dir).sql(exact_query).fetchall()
    }
    estimates = approx_audience_rollup(spark, any_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        n, *distinct_counts = expected[row[:3]]
        assert row.n == n
        assert [row.n_users, row.n_movies] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_stored_sketches_merge_without_source_ratings(spark, awkward_dir, tmp_path):
    original = (
        approx_audience_rollup(spark, awkward_dir, str(tmp_path))
        .filter("grain = 'all'")
        .first()
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/audience_sketches")
    merged = (
        rollup_distinct_counts(sketches_df.union(sketches_df))
        .filter("grain = 'all'")
        .first()
    )
    assert (merged.n, merged.n_users, merged.n_movies) == (
        2 * original.n,
        original.n_users,
        original.n_movies,
    )


def test_approx_percentiles_are_within_rank_error(spark, any_dir):
    estimates = approx_column_quartiles(spark, any_dir).collect()
    assert len(estimates) == 20
    ratings_pdf = (
        connect_duckdb(any_dir).sql("SELECT COLUMNS(*)::DOUBLE FROM ratings").df()
    )
    for column, percentile, n, estimate in estimates:
        values = ratings_pdf[column][np.isfinite(ratings_pdf[column])].to_numpy()
        assert n == len(values)
        if n:
            assert estimate in values
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1
        else:
            assert estimate is None


def test_bootstrap_preserves_sample_size_across_blocks(spark):
    values_df = literal_table(
        spark, [(i, float(i)) for i in range(100)], "id BIGINT, value DOUBLE"
    )
    resamples = compute_bootstrap_means(values_df, block_rows=3).collect()
    assert [row.n for row in resamples] == [100] * 500
    assert np.std([row.mean for row in resamples]) == pytest.approx(
        np.std(range(100)) / 10, 0.1
    )


def test_rmse_interval_matches_exact_bootstrap_on_small_sample(spark):
    rows = [(error, 0.0, float(error)) for error in range(4)]
    scored_df = literal_table(
        spark, rows, "id BIGINT, rating DOUBLE, prediction DOUBLE"
    )
    assert compute_rmse_interval(scored_df, "id", 20_000).first()[2:] == pytest.approx(
        [0.5**0.5, 7**0.5]
    )


def test_bootstrap_interval_is_close_to_normal_approximation(spark, any_dir):
    exact_query = build_query(
        BASELINE_CTES,
        """SELECT count(*), sqrt(avg(e)), stddev_samp(e) / (2 * sqrt(avg(e) * count(*)))
           FROM (SELECT (prediction - rating) ^ 2 AS e FROM base_probe_2 WHERE n_1 + n_2 > 0)""",
    )
    [(n, rmse, std_error)] = connect_duckdb(any_dir).sql(exact_query).fetchall()
    [interval] = bootstrap_rmse_interval(spark, any_dir).collect()
    assert interval[:2] == pytest.approx((n, rmse))
    if n:
        normal_interval = (rmse - 1.96 * std_error, rmse + 1.96 * std_error)
        assert interval[2:] == pytest.approx(normal_interval, abs=0.75 * std_error)
    else:
        assert interval[2:] == (None, None)
    assert tuple(bootstrap_rmse_interval(spark, any_dir).first()) == pytest.approx(
        tuple(interval)
    )


def assert_finds_matching_users(actual, edges):
    user_movies = defaultdict(set)
    for user, movie in edges:
        user_movies[user].add(movie)
    active_users = sorted(user for user in user_movies if len(user_movies[user]) >= 20)
    overlaps = [
        (a, b, len(user_movies[a] & user_movies[b]))
        for a, b in combinations(active_users, 2)
    ]
    scored_pairs = [
        (a, b, n, n / (len(user_movies[a]) + len(user_movies[b]) - n))
        for a, b, n in overlaps
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.6}
    actual = list(map(tuple, actual.collect()))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= ceil(0.05 * len(expected))


def test_lsh_band_size_grows_with_user_count_within_false_negative_bound():
    lsh_params = [choose_lsh_parameters(n_sets, 0.6) for n_sets in (0, 10**7, 10**10)]
    assert [hashes_per_band for hashes_per_band, _ in lsh_params] == [4, 6, 8]
    assert all(
        false_negative_probability(0.6, *params) <= MAX_FALSE_NEGATIVE_RATE
        for params in lsh_params
    )


def test_similar_users_handles_duplicate_sets_and_near_threshold_pairs(
    spark, nothing_is_small
):
    rng = random.Random(0)
    movie_sets = [list(range(20))] * 30 + [list(range(2, 22))] * 3 + [list(range(19))]
    for _ in range(300):
        movies = rng.sample(range(-(2**40), 2**40), 26)
        movie_sets += [movies[:20], movies[5:25], movies[6:]]
    edges = [
        (2**62 - user, movie)
        for user, movies in enumerate(movie_sets)
        for movie in movies
    ]
    edges_df = literal_table(spark, edges, "user_id BIGINT, movie_id BIGINT")
    assert_finds_matching_users(find_similar_users(edges_df, 20, 0.6), edges)
