"""Tests that a batch reads, writes and compacts only the buckets containing its keys."""

import random

import pytest
from halfstar.sources import folders
from halfstar.sources.batches import KEY_BUCKETS_CONF, UpsertTable
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows, settings, table

SCHEMA = "key BIGINT, x INT"


def create_hash_bucketed_table(spark, table_dir):
    return UpsertTable(spark, str(table_dir), SCHEMA, ["key"], hashed=["key"])


def list_bucket_dirs(batch_dir):
    return {path.name for path in batch_dir.glob("key_slot=*")}


def test_staggered_bucket_compaction_preserves_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.sources.batches.COMPACT_EVERY", 4)
    rng = random.Random(0)
    upsert_table = create_hash_bucketed_table(spark, tmp_path)
    states = [dict.fromkeys([None, *range(100)], -1)]
    upsert_table.initialize(literal_table(spark, list(states[0].items()), SCHEMA))
    for batch_id in range(6):
        changes = dict.fromkeys(rng.sample([None, *range(120)], 70), batch_id)
        upsert_table.write(
            literal_table(spark, list(changes.items()), SCHEMA), batch_id
        )
        states.append(states[-1] | changes)
        assert len(list_bucket_dirs(tmp_path / f"snapshots/batch_id={batch_id}")) == (
            2 if batch_id else 0
        )
    for before_batch_id in (0, 3, 6):
        assert_same_rows(
            upsert_table.read(before_batch_id), states[before_batch_id].items()
        )

    single_key_df = upsert_table.read(among=literal_table(spark, [[5]], "key INT"))
    assert_same_rows(single_key_df, [(5, states[-1][5])])
    assert len({path.split("/")[-2] for path in single_key_df.inputFiles()}) == 1
    assert len(single_key_df.inputFiles()) <= 4


def test_batch_that_fails_after_compaction_is_not_committed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.sources.batches.COMPACT_EVERY", 1)
    upsert_table = create_hash_bucketed_table(spark, tmp_path)
    upsert_table.write(literal_table(spark, [(1, 0), (2, 0)], SCHEMA), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "write_note", lambda *_: 1 / 0)
        upsert_table.write(literal_table(spark, [(1, 1), (2, 1)], SCHEMA), 1)
    assert_same_rows(upsert_table.read(), [(1, 0), (2, 0)])
    upsert_table.write(
        literal_table(spark, [(2, 2)], SCHEMA), upsert_table.next_batch_id()
    )
    assert_same_rows(upsert_table.read(), [(1, 0), (2, 2)])


def test_existing_table_keeps_bucket_count_when_config_changes(spark, tmp_path):
    df = literal_table(spark, [(key, 1) for key in range(40)], SCHEMA)
    with settings(spark, {KEY_BUCKETS_CONF: "3"}):
        create_hash_bucketed_table(spark, tmp_path).write(df, 0)
    create_hash_bucketed_table(spark, tmp_path).add(df, 1)
    assert len(list_bucket_dirs(tmp_path / "changes/batch_id=1")) == 3
    assert_same_rows(
        create_hash_bucketed_table(spark, tmp_path).read(),
        [(key, 2) for key in range(40)],
    )
