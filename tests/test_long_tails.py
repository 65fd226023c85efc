"""Test joins on a catalogue too large to broadcast, with ratings skewed to a few hot movies."""

import pytest

from halfstar.operators.joins import lookup, lookup_counted, select_hot_rows
from halfstar.plans.registry import QUERIES
from halfstar.workspace import materialize
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    settings,
    table,
    write_tables,
)

LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "6k",
    "spark.sql.shuffle.partitions": "2",
}
# Movies 0 to 6 are hot keys with two thirds of the ratings. One of them and some long-tail movies
# are missing from the catalogue.
RATINGS = [
    (i % 101, i % 7 if i % 3 else 7 + i // 3, i * i % 9 / 2 + 1, 10**9 + i % 5 * 10**7)
    for i in range(9000)
]
MOVIES = [
    (i, f"Film {i} ({1990 + i % 4})", ["Drama", "War", None][i % 3])
    for i in range(1, 2900)
]
PROBE = [
    (i, i % 110, i % 9 if i % 2 else i * 16, 3.5, 10**9 + i % 3 * 10**7)
    for i in range(200)
]


def test_skew_aware_lookup_matches_plain_lookup(spark):
    edge_case_rows = [(1, None, 3.0, 0), (1, -1, 3.0, 0), RATINGS[1]]
    ratings_df = table(spark, "ratings", RATINGS + edge_case_rows)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        counts_df = materialize(
            table(spark, "ratings", RATINGS).groupBy("movie_id").count()
        )
        assert sorted(
            row[0] for row in select_hot_rows(counts_df, "count").collect()
        ) == list(range(7))
        expected = lookup(ratings_df, counts_df, ["movie_id"]).collect()
        assert_same_rows(
            lookup_counted(ratings_df, counts_df, ["movie_id"], "count"), expected
        )


@pytest.mark.parametrize(
    "name",
    [
        "rmse",
        "model_time_drift",
        "write_results",
        "model_movie_user_release_eval",
        "model_genre_user_release_eval",
        "predict_ratings",
        "model_movie_user_release",
        "attach_effects",
        "model_genre_user_release",
    ],
)
def test_hot_movie_ratings_are_not_materialized(spark, tmp_path, written_tables, name):
    data_dir = write_tables(
        tmp_path, ratings=RATINGS, movies=MOVIES, probe_ratings=PROBE
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)
    assert max(len(rows) for _, rows in written_tables) < len(RATINGS) / 2
