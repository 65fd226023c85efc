"""Test that merging a feed with too many keys to broadcast shuffles little of the target table."""

import re

from halfstar.operators.bloom import split_by_bloom_filter
from halfstar.plans.modelling import retrain_and_promote
from tests.support import assert_matches_statement, settings, write_tables


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(20_000).selectExpr(
        "id AS user_id", "nullif(id % 50, 1) AS movie_id"
    )
    keys_df = df.filter("user_id % 10 = 0").selectExpr(
        "int(user_id) AS user_id", "movie_id"
    )
    candidate_ids, unmatched_ids = (
        [row.user_id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(user_id % 10 for user_id in unmatched_ids) and len(candidate_ids) < 2_500


def test_retraining_shuffles_history_by_key_only_once(spark, tmp_path, written_tables):
    ratings = [(i % 997, i % 11, i * i % 9 / 2 + 1, 10**9 + i) for i in range(12_000)]
    feed = [
        (i, i * 7 % 1499, i % 13, i % 7 / 2 or None, 10**9 + 5 * i, i * 37 % 100)
        for i in range(3000)
    ]
    movies = [(i, f"Film ({1990 + i % 3})", "Drama") for i in range(12)]
    data_dir = write_tables(tmp_path, ratings=ratings, rating_feed=feed, movies=movies)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, conf):
        result_df = retrain_and_promote(spark, data_dir)
    assert_matches_statement(result_df, "retrain_and_promote", data_dir)

    large_writes = [(plan, rows) for plan, rows in written_tables if len(rows) > 10_000]
    (snapshot_plan,) = (
        plan for plan, rows in large_writes if "key_slot" in rows.column_names
    )
    (merge_plan,) = (
        plan for plan, rows in large_writes if "key_slot" not in rows.column_names
    )
    assert snapshot_plan.count("Exchange") == 1
    assert re.search(r"BroadcastHashJoin .*LeftAnti.*bit_get", merge_plan)
