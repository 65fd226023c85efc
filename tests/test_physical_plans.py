"""Tests that the queries' physical plans scale to large datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.plans import diagnostics, modelling, profiling, splitting
from halfstar.plans.registry import QUERIES
from tests.support import (
    assert_matches_statement,
    get_executed_plan,
    settings,
    write_tables,
)

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of every table written during the test, including intermediates."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def written_rows(monkeypatch):
    """Record the row count of every table written during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(
            writer._spark.read.schema(writer._df.schema).parquet(path).count()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_queries_avoid_cross_joins_row_udfs_and_single_partition_sorts(
    spark, small_dir, written_plans
):
    def get_final_plan(query):
        return get_executed_plan(query(spark.newSession(), small_dir))

    with ThreadPoolExecutor(6) as pool:
        final_plans = list(pool.map(get_final_plan, QUERIES.values()))
    assert (
        list(filter(UNSCALABLE_PLAN_PATTERN.search, written_plans + final_plans)) == []
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(modelling.global_mean(spark, small_dir))
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,-Infinity)" in plan
    assert "ReadSchema: struct<rating:double>" in plan


def test_unbounded_tables_are_not_broadcast_without_size_check(
    spark, small_dir, written_plans, request
):
    request.getfixturevalue("nothing_is_small")
    plans = [
        get_executed_plan(modelling.predict_ratings(spark, small_dir)),
        *written_plans,
    ]
    assert not any("Broadcast" in plan for plan in plans)


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(profiling.top_five_lists(spark, small_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_coverage_split_does_not_shuffle_ratings(spark, small_dir):
    assert "hashpartitioning" not in get_executed_plan(
        splitting.coverage_split(spark, small_dir)
    )


def test_penalty_grid_scans_ratings_twice(spark, small_dir, written_plans):
    modelling.lambda_sweep(spark, small_dir)
    ratings_scan_pattern = re.compile(r"ReadSchema: struct<[^>]*rating:double")
    assert len(list(filter(ratings_scan_pattern.search, written_plans))) == 2


def test_penalty_grid_shuffles_ratings_once(spark, medium_dir, written_plans):
    # The per-movie tables fit under this broadcast threshold; the per-user sums exceed it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}):
        modelling.lambda_sweep(spark, medium_dir)
    assert "".join(written_plans).count("Exchange hashpartitioning(user_id") == 1


def test_coverage_split_materializes_little_more_than_holdout(
    spark, small_dir, written_rows
):
    n = splitting.coverage_split(spark, small_dir).count()
    assert max(written_rows) < 0.11 * n


def test_millisecond_timestamps_do_not_cause_movie_year_fanout(
    spark, tmp_path, written_rows
):
    ratings = [(movie, movie, 3.0, 10**9) for movie in range(300)]
    ratings += [(1000 + i, 0, 3.0, 10**12 + i * 10**8) for i in range(100)]
    result = diagnostics.yearly_backtest(spark, write_tables(tmp_path, ratings=ratings))
    assert result.count() == 100 and max(written_rows) <= len(ratings)


@pytest.mark.parametrize("n_movies", [1, 1000])
def test_user_with_many_outlier_years_does_not_cause_fanout(
    spark, tmp_path, written_rows, n_movies
):
    ratings = [(7, i % n_movies, i % 9 / 2, 10**9 + i * 10**8) for i in range(1000)]
    ratings += [(i % 40, i % 25, i % 7 / 2, 10**9 + i % 6 * 10**8) for i in range(200)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    result = diagnostics.yearly_backtest(spark, data_dir)
    assert_matches_statement(result, "yearly_backtest", data_dir)
    assert max(written_rows) <= len(ratings)
