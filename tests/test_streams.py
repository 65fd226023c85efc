"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, count, lit

from halfstar.functions.metrics import rmse
from halfstar.plans.inputs import read_train
from halfstar.plans.registry import QUERIES
from halfstar.sources.batches import UpsertTable
from halfstar.sources.tables import literal_table, stream_table
from halfstar.streaming.factors import OnlineFactorStream
from halfstar.streaming.ingest import RatingFileStream, SessionStream
from halfstar.streaming.job import StreamJob
from tests import awkward_tables
from tests.support import (
    build_arrow_table,
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    statement_of,
    table,
)

STREAMING_TABLES = ("rating_feed", "score_requests", "rating_lines")
STREAM_QUERIES_WITH_SQL = [
    name for name in QUERIES if name.startswith("stream_") and statement_of(name)
]


def append_table_file(data_dir, name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def crash_after_writing():
    """Make a job fail after writing its tables but before Spark commits the batch to the checkpoint."""
    with pytest.MonkeyPatch.context() as patch:
        for job_cls in StreamJob.__subclasses__():

            def write_and_crash(
                self, batch, batch_id, original_write=job_cls.write_batch
            ):
                original_write(self, batch, batch_id)
                raise RuntimeError("made up for the test")

            patch.setattr(job_cls, "write_batch", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            yield


@pytest.mark.parametrize("name", STREAM_QUERIES_WITH_SQL)
def test_incremental_runs_match_batch_result_after_crash(
    spark, tmp_path, monkeypatch, name
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/output"
    monkeypatch.setattr("halfstar.sources.batches.COMPACT_EVERY", 2)
    for run_index in range(3):
        for table_name, rows in awkward_tables.build_tables().items():
            if table_name in STREAMING_TABLES or run_index == 0:
                append_table_file(
                    data_dir,
                    table_name,
                    rows[run_index::3] if table_name in STREAMING_TABLES else rows,
                )
        if run_index == 1:
            with crash_after_writing():
                QUERIES[name](spark, data_dir, output_dir)
        else:
            assert_matches_statement(
                QUERIES[name](spark, data_dir, output_dir), name, data_dir
            )


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = SessionStream(spark, f"{tmp_path}/output")

    def process_events(*timestamps):
        append_table_file(
            tmp_path, "rating_feed", [(ts, 1, 7, 4.0, ts, 0) for ts in timestamps]
        )
        return job.catch_up(stream_table(spark, str(tmp_path), "rating_feed"))

    initial_sessions = [
        (1, -1800, -1800, 1, 1, 4.0),
        (1, 1800, 1800, 1, 1, 4.0),
        (1, 3601, 3601, 1, 1, 4.0),
    ]
    assert_same_rows(process_events(-1800, 1800, 3601), initial_sessions)
    assert_same_rows(
        process_events(0, 1800), [(1, -1800, 1800, 3, 1, 4.0), initial_sessions[2]]
    )


def test_joins_requests_to_events_across_batches_within_one_day(spark, tmp_path):
    def process_batch(requests, events):
        append_table_file(tmp_path, "score_requests", requests)
        append_table_file(tmp_path, "rating_feed", [(*event, 0) for event in events])
        return QUERIES["stream_request_outcomes"](
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    early_events = [(20, 2, 7, 2.0, 86_399), (30, 3, 7, 3.0, 86_400)]
    assert_same_rows(
        process_batch([(1, 1, 7, -1)], early_events), [(1, None, None, None)]
    )
    assert_same_rows(
        process_batch(
            [(2, 2, 7, -1), (3, 3, 7, -1), (4, None, 7, -1)], [(10, 1, 7, 1.0, 86_399)]
        ),
        [
            (1, 10, 1.0, 86_400),
            (2, 20, 2.0, 86_400),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )


@pytest.mark.parametrize("name", ["stream_rating_sessions", "stream_request_outcomes"])
def test_small_late_batch_reads_only_adjacent_day_partitions(spark, tmp_path, name):
    def noon_timestamp(day):
        return day * 86_400 + 43_200

    for unused_table in ("ratings", "movies", "probe_ratings"):
        append_table_file(tmp_path, unused_table, [])
    append_table_file(
        tmp_path,
        "score_requests",
        [(day, 1, 7, noon_timestamp(day) - 90) for day in range(9)],
    )
    append_table_file(
        tmp_path,
        "rating_feed",
        [(day, 1, 7, 4.0, noon_timestamp(day), 0) for day in range(9)],
    )
    QUERIES[name](spark, str(tmp_path), f"{tmp_path}/output")

    # Corrupt the other day partitions while the late batch runs, so it fails unless they are pruned.
    file_backups = {
        path: path.read_bytes() for path in tmp_path.rglob("day_slot=[!345]/*.parquet")
    }
    for path, content in file_backups.items():
        path.write_bytes(bytes(len(content)))
    append_table_file(
        tmp_path, "rating_feed", [(99, 1, 7, 1.0, noon_timestamp(4) - 60, 0)]
    )
    result = QUERIES[name](spark, str(tmp_path), f"{tmp_path}/output")
    for path, content in file_backups.items():
        path.write_bytes(content)
    assert len(file_backups) >= 6
    assert_matches_statement(result, name, tmp_path)


@pytest.mark.parametrize("cut", [2, 3])
def test_superseded_large_rating_does_not_affect_mean(spark, tmp_path, cut):
    events = [(1, 1, 7, 1e18, 1, 0), (2, 2, 7, 4.0, 1, 0), (3, 1, 7, 3.0, 2, 0)]
    for batch in filter(None, (events[:cut], events[cut:])):
        append_table_file(tmp_path, "rating_feed", batch)
        result = QUERIES["stream_current_ratings"](
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_same_rows(result, [(7, 2, 0, 3.5)])


def test_ingests_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    job = RatingFileStream(spark, f"{tmp_path}/output")
    lines = [
        (1, "a", "1::2::3::4"),
        (2, "a", "1,2"),
        (3, "b", "5::6::NA::7"),
        (4, "b", ""),
    ]
    for batch in (lines[:2], lines[2:]):
        append_table_file(tmp_path, "rating_lines", batch)
        job.catch_up(stream_table(spark, str(tmp_path), "rating_lines"))
    assert_same_rows(
        job.ratings.read(), [(1, "a", 1, 2, 3.0, 4), (3, "b", 5, 6, None, 7)]
    )
    assert_same_rows(job.quarantine.read(), [(2, "a", "1,2", "field_count")])


def test_upsert_table_can_be_read_as_of_any_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.batches.COMPACT_EVERY", 2)
    schema = "key INT, x INT"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    batches = [[(1, 0), (1, 1), (None, 0)], [(2, 1)], [(None, 2)], [(1, 3)]]
    for batch_id, rows in enumerate(batches):
        upsert_table.write(literal_table(spark, rows, schema), batch_id)
    for uncommitted_dir in (
        "changes/batch_id=4",
        "snapshots/batch_id=4",
        "snapshots/batch_id=6",
    ):
        literal_table(spark, [(1, 4)], schema).write.parquet(
            f"{tmp_path}/{uncommitted_dir}"
        )

    assert_same_rows(upsert_table.read(before=0), [])
    assert_same_rows(upsert_table.read(before=2), batches[0] + batches[1])
    assert_same_rows(upsert_table.read(before=3), [(1, 0), (1, 1), (2, 1), (None, 2)])
    assert_same_rows(upsert_table.read(), [(1, 3), (2, 1), (None, 2)])


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_feed"):
        stream_table(spark, str(tmp_path), "rating_feed")


def test_job_leaves_spark_conf_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    QUERIES["stream_enrich_ratings"](spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_online_factors_improve_predictions_on_held_out_ratings(
    spark, medium_dir, tmp_path
):
    query = "SELECT DISTINCT * REPLACE (0 AS logged_at) FROM rating_feed WHERE isfinite(rating)"
    events = sorted(connect_duckdb(medium_dir).sql(query).fetchall())
    random.Random(0).shuffle(events)
    held_out_df = table(spark, "rating_feed", events[::3])
    append_table_file(tmp_path, "rating_feed", events[1::3])
    append_table_file(tmp_path, "rating_feed", events[2::3])
    job = OnlineFactorStream(spark, f"{tmp_path}/output", read_train(spark, medium_dir))

    def evaluate_model():
        model = job.model()
        metrics = [count("prediction"), rmse(coalesce("prediction", lit(model.mu)))]
        return model.predict(held_out_df).agg(*metrics).first()

    prediction_count_before, rmse_before = evaluate_model()
    job.catch_up(stream_table(spark, str(tmp_path), "rating_feed", bytes_per_batch=1))
    prediction_count_after, rmse_after = evaluate_model()
    assert prediction_count_after > prediction_count_before
    assert rmse_after < 0.95 * rmse_before


@pytest.mark.parametrize("with_history", [True, False])
def test_online_factors_count_events_exactly_once_after_crash(
    spark, tmp_path, with_history
):
    rows_by_table = awkward_tables.build_tables()
    append_table_file(
        tmp_path, "ratings", rows_by_table["ratings"] if with_history else []
    )
    append_table_file(tmp_path, "rating_feed", rows_by_table["rating_feed"][:300])
    with crash_after_writing():
        QUERIES["stream_online_factors"](spark, str(tmp_path), f"{tmp_path}/output")
    append_table_file(tmp_path, "rating_feed", rows_by_table["rating_feed"][200:])
    result = QUERIES["stream_online_factors"](
        spark, str(tmp_path), f"{tmp_path}/output"
    )

    expected = connect_duckdb(tmp_path).sql("""SELECT 'user', user_id, count(*)
           FROM (SELECT user_id, rating FROM ratings
                 UNION ALL SELECT user_id, rating FROM (SELECT DISTINCT * FROM rating_feed))
           WHERE isfinite(rating) GROUP BY user_id""")
    user_counts_df = result.dropna().filter("kind = 'user'").select("kind", "id", "n")
    assert_same_rows(user_counts_df, expected.fetchall())
