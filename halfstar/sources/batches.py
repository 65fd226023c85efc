"""Parquet tables written incrementally, in numbered batches, by a stream or a recurring merge.

Each batch has its own folder, which is overwritten on replay, so writes are idempotent across
restarts. Upsert tables are also partitioned into buckets (``day_slot`` or ``key_slot`` on disk), by
day or by key hash. A batch reads, writes and compacts only the buckets that it touches, regardless
of table size.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from halfstar.operators.bloom import split_by_bloom_filter
from halfstar.operators.joins import (
    get_broadcast_threshold,
    is_broadcastable,
    semi_join,
    anti_join,
)
from halfstar.operators.ordering import get_latest_per_key
from halfstar.operators.skew import build_hot_key_predicate
from halfstar.session import get_shuffle_partitions
from halfstar.sources import folders
from halfstar.sources.tables import ID_COLUMNS, literal_table
from halfstar.workspace import materialize

COMPACT_EVERY = 16
# Days are bucketed modulo this value, so outlier timestamps can't create unbounded partitions.
NUM_DAY_BUCKETS = 512
# Session config key for the bucket count of a new hash-partitioned table. Fixed at creation.
KEY_BUCKETS_CONF = "spark.halfstar.keySlots"

_BEFORE_FIRST_BATCH = -1
_BATCH_ID_COLUMN = "batch_id"
_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_MARKER = "_LAYOUT"


def _list_committed_batches(
    spark: SparkSession, path: str, before: float = inf
) -> list[int]:
    """Return the sorted batch IDs under ``path``, up to the last committed batch."""
    name_parts = (name.partition("=") for name in folders.list_directory(spark, path))
    batch_ids = sorted(
        int(id_)
        for name, _, id_ in name_parts
        if name == _BATCH_ID_COLUMN and int(id_) < before
    )
    while batch_ids and not folders.exists(
        spark, f"{path}/{_BATCH_ID_COLUMN}={batch_ids[-1]}/{_COMMIT_MARKER}"
    ):
        batch_ids.pop()
    return batch_ids


def _read(
    spark: SparkSession, path: str, subfolders: Iterable[str], schema: str
) -> DataFrame:
    """Read the given subfolders of ``path``, including the ``batch_id`` partition column."""
    schema = f"{schema}, {_BATCH_ID_COLUMN} BIGINT"
    if not (paths := [f"{path}/{subfolder}" for subfolder in subfolders]):
        return literal_table(spark, [], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df.select(*StructType.fromDDL(schema).names)


def _should_prefilter(keys: DataFrame) -> bool:
    """Return whether the keys are IDs whose join would shuffle despite broadcasts being enabled."""
    only_id_columns = set(keys.columns) <= set(ID_COLUMNS)
    return (
        only_id_columns
        and get_broadcast_threshold(keys.sparkSession) > 0
        and not is_broadcastable(keys)
    )


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        subfolders = (f"{_BATCH_ID_COLUMN}={id_}" for id_ in batch_ids)
        return _read(self._spark, self._path, subfolders, self._schema).drop(
            _BATCH_ID_COLUMN
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit one batch, and return its rows read back from storage."""
        folder = f"{self._path}/{_BATCH_ID_COLUMN}={batch_id}"
        df.to(StructType.fromDDL(self._schema)).write.mode("overwrite").parquet(folder)
        folders.write_note(self._spark, f"{folder}/{_COMMIT_MARKER}")
        return self._read_batches([batch_id])

    def read(self, before: float = inf) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self._read_batches(
            _list_committed_batches(self._spark, self._path, before)
        )


class _BucketState(NamedTuple):
    """A bucket's snapshot batch ID, the IDs of later change batches, and its total write count."""

    snapshot: int | None = None
    changes: Sequence[int] = ()
    n_writes: int = 0


class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same ``keys``.

    Rows are bucketed by ``day``, which must not change for a given key, or by a hash of ``hashed``,
    a subset of the keys. Each bucket consists of a snapshot plus later changes, and is compacted
    into a new snapshot after every ``COMPACT_EVERY`` writes to it. Compaction is staggered so that
    no batch rewrites all buckets. Each batch commits a layout manifest along with its rows, listing
    the folders that make up each bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: Column | None = None,
        hashed: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._day = day
        self._hashed = hashed
        self._slot_name = "key_slot" if day is None else "day_slot"

    def initialize(self, df: DataFrame, version_cols: Sequence[str] = ()) -> None:
        """Write the initial snapshot that precedes the first batch. Tables otherwise start empty.

        With ``version_cols``, duplicate keys are allowed and the highest version of each is kept.
        """
        num_buckets, _ = self._layout(_BEFORE_FIRST_BATCH)
        written_bucket_ids = self._store(
            df, _SNAPSHOTS, _BEFORE_FIRST_BATCH, num_buckets, version_cols
        )
        buckets = dict.fromkeys(
            written_bucket_ids, _BucketState(snapshot=_BEFORE_FIRST_BATCH)
        )
        self._commit(_SNAPSHOTS, _BEFORE_FIRST_BATCH, num_buckets, buckets)

    def is_initialized(self) -> bool:
        """Return whether an initial snapshot or any batch has been committed."""
        return self._last_commit(inf) is not None

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, for writers that don't supply their own."""
        committed_ids = _list_committed_batches(self._spark, f"{self._path}/{_CHANGES}")
        return max(committed_ids, default=_BEFORE_FIRST_BATCH) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch of changes and return them read back from storage."""
        (num_buckets, buckets), to_compact = self._layout(batch_id), {}
        for bucket_id in self._store(df, _CHANGES, batch_id, num_buckets):
            snapshot, changes, n_writes = buckets.get(bucket_id, _BucketState())
            buckets[bucket_id] = _BucketState(
                snapshot, [*changes, batch_id], n_writes + 1
            )
            if changes and (n_writes + bucket_id) % COMPACT_EVERY == 0:
                to_compact[bucket_id] = buckets[bucket_id]
        if to_compact:
            self._store(self._combine(to_compact), _SNAPSHOTS, batch_id, num_buckets)
            buckets |= {
                bucket_id: _BucketState(batch_id, (), state.n_writes)
                for bucket_id, state in to_compact.items()
            }
        self._commit(_CHANGES, batch_id, num_buckets, buckets)
        subfolders = [f"{_BATCH_ID_COLUMN}={batch_id}"]
        return _read(
            self._spark, f"{self._path}/{_CHANGES}", subfolders, self._schema
        ).drop(_BATCH_ID_COLUMN)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add the increments to each key's existing values, column by column, as one batch."""
        sum_exprs = [
            F.sum(name).alias(name) for name in increments_df.drop(*self.keys).columns
        ]
        increments_df = materialize(increments_df.groupBy(*self.keys).agg(*sum_exprs))
        existing_df = self.read(before=batch_id, among=increments_df.select(*self.keys))
        self.write(
            existing_df.unionByName(increments_df).groupBy(*self.keys).agg(*sum_exprs),
            batch_id,
        )

    def read(self, before: float = inf, among: DataFrame | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID.

        If ``among`` is given, only matching rows are returned and other buckets are pruned. It must
        contain at least the bucketing columns.
        """
        num_buckets, buckets = self._layout(before)
        if among is not None and len(buckets) > 1:
            bucket_id_rows = (
                among.select(self._slot_number(num_buckets)).distinct().collect()
            )
            buckets = {
                bucket_id: buckets[bucket_id]
                for (bucket_id,) in bucket_id_rows
                if bucket_id in buckets
            }
        return self._combine(buckets, among)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self._path}/{kind}/{_BATCH_ID_COLUMN}={batch_id}"

    def _last_commit(self, before: float) -> str | None:
        for kind in (_CHANGES, _SNAPSHOTS):
            if committed_ids := _list_committed_batches(
                self._spark, f"{self._path}/{kind}", before
            ):
                return self._folder(kind, committed_ids[-1])
        return None

    def _layout(self, before: float) -> tuple[int, dict[int, _BucketState]]:
        """Return the bucket count and the state of each non-empty bucket before the given batch."""
        if folder := self._last_commit(before):
            num_buckets, buckets = json.loads(
                folders.read_marker_file(self._spark, f"{folder}/{_LAYOUT_MARKER}")
            )
            return num_buckets, {
                int(bucket_id): _BucketState(*state)
                for bucket_id, state in buckets.items()
            }
        if self._hashed:
            return (
                int(
                    self._spark.conf.get(KEY_BUCKETS_CONF, None)
                    or get_shuffle_partitions(self._spark)
                ),
                {},
            )
        return 1 if self._day is None else NUM_DAY_BUCKETS, {}

    def _commit(
        self,
        kind: str,
        batch_id: int,
        num_buckets: int,
        buckets: dict[int, _BucketState],
    ) -> None:
        folder = self._folder(kind, batch_id)
        folders.write_note(
            self._spark,
            f"{folder}/{_LAYOUT_MARKER}",
            json.dumps([num_buckets, buckets]),
        )
        folders.write_note(self._spark, f"{folder}/{_COMMIT_MARKER}")

    def _slot_number(self, num_buckets: int) -> Column:
        table_schema = StructType.fromDDL(self._schema)
        # Hash values depend on the input types, so always cast to the table's schema first.
        hash_cols = [
            col(name).cast(table_schema[name].dataType) for name in self._hashed
        ]
        bucket_key = (
            xxhash64(lit(0), *hash_cols) if self._day is None else zeroifnull(self._day)
        )
        return pmod(bucket_key, lit(num_buckets)).cast("int").alias(self._slot_name)

    def _slotted(
        self, df: DataFrame, num_buckets: int, version_cols: Sequence[str]
    ) -> DataFrame:
        """Add the bucket column and repartition by it.

        With ``version_cols``, also deduplicate to the latest row per key.
        """
        df = df.to(StructType.fromDDL(self._schema))
        bucket_col = self._slot_number(num_buckets)
        if version_cols:
            is_evenly_bucketed = list(
                self._hashed
            ) == self.keys and num_buckets >= get_shuffle_partitions(self._spark)
            if is_evenly_bucketed and build_hot_key_predicate(df, self.keys) is None:
                # A key's rows share a bucket, so one shuffle covers deduplication and the write.
                bucketed_df = df.select("*", bucket_col).repartitionById(
                    num_buckets, self._slot_name
                )
                return get_latest_per_key(
                    bucketed_df, [self._slot_name, *self.keys], version_cols
                )
            df = get_latest_per_key(df, self.keys, version_cols)
        bucketed_df = df.select("*", bucket_col)
        return (
            bucketed_df.hint("rebalance", self._slot_name)
            if num_buckets > 1
            else bucketed_df
        )

    def _store(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int,
        num_buckets: int,
        version_cols: Sequence[str] = (),
    ) -> list[int]:
        """Write a batch's folder and return the IDs of the buckets that received rows."""
        bucketed_df = self._slotted(df, num_buckets, version_cols)
        writer = bucketed_df.write.partitionBy(self._slot_name).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(kind, batch_id)
        )
        names = folders.list_directory(self._spark, self._folder(kind, batch_id))
        return [
            int(name.split("=")[1])
            for name in names
            if name.startswith(self._slot_name)
        ]

    def _read_slots(
        self, kind: str, partitions: Iterable[tuple[int, int]]
    ) -> DataFrame:
        subfolders = (
            f"{_BATCH_ID_COLUMN}={batch_id}/{self._slot_name}={bucket_id}"
            for batch_id, bucket_id in partitions
        )
        return _read(self._spark, f"{self._path}/{kind}", subfolders, self._schema)

    def _combine(
        self, buckets: dict[int, _BucketState], among: DataFrame | None = None
    ) -> DataFrame:
        """Merge the snapshots of the given buckets with their later changes."""
        snapshot_partitions = [
            (state.snapshot, bucket_id)
            for bucket_id, state in buckets.items()
            if state.snapshot is not None
        ]
        change_partitions = [
            (batch_id, bucket_id)
            for bucket_id, state in buckets.items()
            for batch_id in state.changes
        ]
        snapshot_df, changes_df = self._read_slots(
            _SNAPSHOTS, snapshot_partitions
        ), self._read_slots(_CHANGES, change_partitions)
        changed_keys_df = changes_df.select(*self.keys)
        unchanged_dfs = []
        if among is not None and buckets:
            if snapshot_partitions and _should_prefilter(among):
                snapshot_df, _ = split_by_bloom_filter(snapshot_df, among)
            snapshot_df, changes_df = (
                semi_join(df, among.distinct()) for df in (snapshot_df, changes_df)
            )
        if snapshot_partitions and change_partitions:
            if among is None and _should_prefilter(changed_keys_df):
                snapshot_df, *unchanged_dfs = split_by_bloom_filter(
                    snapshot_df, changed_keys_df
                )
            snapshot_df = anti_join(snapshot_df, changed_keys_df.distinct())
        if any(len(state.changes) > 1 for state in buckets.values()):
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc(_BATCH_ID_COLUMN))
            )
            changes_df = (
                changes_df.withColumn("_age", recency_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return reduce(
            DataFrame.unionByName, [*unchanged_dfs, snapshot_df, changes_df]
        ).drop(_BATCH_ID_COLUMN)
