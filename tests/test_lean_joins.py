"""Test that models shuffle only the required rows and columns of tables too large to broadcast."""

import re

import pytest

from halfstar.operators.split import flag_known_ids
from halfstar.plans.registry import QUERIES
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    get_executed_plan,
    settings,
    table,
    write_tables,
)
from tests.test_long_tails import MOVIES, PROBE, RATINGS, LOW_BROADCAST_THRESHOLD_CONF


@pytest.fixture
def run(spark, tmp_path):
    """Yield a query runner that uses a low broadcast threshold and checks against reference SQL."""
    data_dir = write_tables(
        tmp_path, ratings=RATINGS, movies=MOVIES, probe_ratings=PROBE
    )

    def run_and_verify(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_statement(result_df, name, data_dir)
        return result_df

    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        yield run_and_verify


def test_rmse_is_computed_from_stored_predictions(run, written_tables):
    run("write_results")
    (plan,) = [plan for plan, rows in written_tables if "rmse" in rows.column_names]
    assert "Join" not in plan


def test_flag_known_ids_does_not_shuffle_probe(spark):
    train = [(i * 7919, i * 104729, 3.0, 0) for i in range(3000)] + [
        (None, None, 3.0, 0)
    ]
    pairs = [(0, 0), (0, 0), (1, 0), (0, 1), (None, 0), (0, None)]
    probe_df = table(
        spark, "probe_ratings", [(i, *pair, 3.0, 0) for i, pair in enumerate(pairs)]
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        flagged_df = flag_known_ids(probe_df, table(spark, "ratings", train))
        assert "hashpartitioning" not in get_executed_plan(flagged_df)
        expected = [(i, user == 0, movie == 0) for i, (user, movie) in enumerate(pairs)]
        assert_same_rows(
            flagged_df.select("probe_id", "user_known", "movie_known"), expected
        )


def test_hot_movie_features_are_not_shuffled(run, written_tables):
    run("model_genre_user_release_eval")
    rating_writes = [
        (len(rows), plan)
        for plan, rows in written_tables
        if "rating" in rows.column_names
    ]
    _, plan = max(rating_writes)
    assert plan.count("LeftAnti") == 2


def get_written_columns(written_tables):
    return {name for _, rows in written_tables for name in rows.column_names}


def test_predict_ratings_does_not_materialize_genres(run, written_tables):
    run("predict_ratings")
    assert "genres" not in get_written_columns(written_tables)


def test_model_evaluation_does_not_materialize_unused_columns(run, written_tables):
    run("model_movie_user_release")
    assert get_written_columns(written_tables).isdisjoint(
        {"genres", "year_eval", "probe_id"}
    )


def test_hot_movie_effects_are_not_shuffled(run, written_tables):
    plan = get_executed_plan(run("attach_effects").select("*"))
    assert re.search(r"LeftAnti.*\n(.*(Project|Filter).*\n)*.*FileScan.*total#", plan)
    assert not any(
        {"probe_id", "rating"} <= set(rows.column_names) for _, rows in written_tables
    )


def test_genre_model_fit_does_not_materialize_movie_ids(run, written_tables):
    run("model_genre_user_release")
    largest_table = max(
        (rows for _, rows in written_tables if "rating" in rows.column_names), key=len
    )
    assert sorted(largest_table.column_names) == [
        "genres",
        "rating",
        "user_id",
        "year_release",
    ]
