"""Incremental token totals for a changing corpus, updated by signed deltas instead of recounts."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, struct

from halfstar.llm.scratch import scratch_space
from halfstar.llm.texts import BatchFunction, valid_text_bytes, with_computed_columns
from halfstar.llm.tokenizer import Encoder
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import get_latest_per_key
from halfstar.sources.batches import UpsertTable
from halfstar.workspace import materialize

# Larger than the default, because distinct words are looked up once per chunk.
_CHUNK_BYTES = 4 * 1024**2
_DOCUMENT_KEYS = ["doc_id", "tokenizer_version"]
_GROUP_KEYS = ["source", "lang", "tokenizer_version"]
_GROUP_SCHEMA = "source STRING, lang STRING, tokenizer_version STRING"


def with_token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count under the given tokenizer (0 for null text)."""

    def make_token_counter() -> BatchFunction:
        encoder = Encoder(tokenizer_json)
        return lambda texts: [np.diff(encoder.encode(texts)[1])]

    return with_computed_columns(
        docs, valid_text_bytes(), "n_tokens BIGINT", make_token_counter, _CHUNK_BYTES
    )


def build_ledger_changes(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Build a ledger change for each new or revised document and each version in ``tokenizers``.

    ``docs`` must have ``doc_id``, ``revision``, ``source``, ``lang`` and ``text`` columns.
    """
    docs = docs.select("doc_id", "revision", "source", "lang", "text")
    counts_by_version = [
        with_token_counts(docs, tokenizer_json).withColumn(
            "tokenizer_version", lit(version)
        )
        for version, tokenizer_json in tokenizers.items()
    ]
    return reduce(DataFrame.union, counts_by_version).drop("text")


def signed_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the net change in document and token counts per group: ``added`` minus ``removed``."""
    positive, negative = (
        df.select(*_GROUP_KEYS, lit(sign).alias("sign"), "n_tokens")
        for df, sign in ((added, 1), (removed, -1))
    )
    n_tokens = F.sum(col("sign") * col("n_tokens")).alias("n_tokens")
    return (
        positive.unionByName(negative)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("sign").alias("n_docs"), n_tokens)
    )


class TokenLedger:
    """Document and token totals by source, language and tokenizer version, stored under ``path``.

    The ledger stores each document's token count and revision, so a change needs neither the old
    text nor the old count. A batch reads only the hash buckets of its documents and writes only
    the changed rows. It becomes visible with the totals table's commit marker, which is written
    last. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = (
            f"doc_id BIGINT, {_GROUP_SCHEMA}, n_tokens BIGINT, revision BIGINT"
        )
        totals_schema = f"{_GROUP_SCHEMA}, n_docs BIGINT, n_tokens BIGINT"
        self._counts = UpsertTable(
            spark, f"{path}/counts", counts_schema, _DOCUMENT_KEYS, hashed=["doc_id"]
        )
        self._totals = UpsertTable(spark, f"{path}/totals", totals_schema, _GROUP_KEYS)

    def next_batch_id(self) -> int:
        """Return the id of the first uncommitted batch. Ids are sequential, starting at 0."""
        return self._totals.next_batch_id()

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch of changes idempotently. Can be used as a ``foreachBatch`` function.

        Each change is keyed by ``doc_id`` and ``tokenizer_version`` and carries the new ``source``,
        ``lang`` and ``n_tokens``. It upserts that count, or deletes it if ``n_tokens`` is null.
        Changes are deduplicated per key within a batch, keeping the highest ``revision`` and then
        the highest count. A change with a lower revision than the stored one (null sorts lowest)
        is stale and ignored, even after a delete; one with an equal revision is applied.
        Null is a valid source, language or version. Rows with a null ``doc_id`` are always added
        and can never be updated or deleted. Other columns are ignored, and a batch may be empty.

        Returns whether the batch was new. A batch that failed partway must be retried.
        """
        expected_id = self.next_batch_id()
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ValueError(
                f"Batch {batch_id} can't be committed before batch {expected_id}"
            )

        has_count = col("n_tokens").isNotNull()
        has_id = col("doc_id").isNotNull()
        with scratch_space(changes.sparkSession):
            changes = materialize(
                changes.select("doc_id", *_GROUP_KEYS, "n_tokens", "revision")
            )
            latest = get_latest_per_key(
                changes.filter(has_id), _DOCUMENT_KEYS, ["revision", "n_tokens"]
            )
            upserts = self._unless_stale(latest, batch_id)
            self._counts.write(upserts, batch_id)
            added = upserts.drop("stored").unionByName(changes.filter(~has_id))
            replaced = upserts.select("stored.*")
            deltas = signed_deltas(added.filter(has_count), replaced.filter(has_count))
            self._totals.add(deltas, batch_id)
        return True

    def _unless_stale(self, latest: DataFrame, batch_id: int) -> DataFrame:
        """Join each change to its ``stored`` row and drop changes with an older revision."""
        latest = materialize(
            latest.withColumn("revision", col("revision").cast("long"))
        )
        stored = self._counts.read(
            before=batch_id, among=latest.select(*_DOCUMENT_KEYS)
        )
        stored = stored.select(*_DOCUMENT_KEYS, struct("*").alias("stored"))
        is_fresh = struct("revision") >= struct("stored.revision")
        return materialize(lookup(latest, stored, _DOCUMENT_KEYS).filter(is_fresh))

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group, as of the last commit."""
        return self._totals.read().filter(col("n_docs") > 0)

    def rollups(self) -> DataFrame:
        """Return the totals and per-version subtotals over sources, languages and both.

        Subtotal rows are flagged by ``all_sources`` and ``all_langs``.
        """
        levels = [["source", "lang"], ["source"], ["lang"], []]
        return (
            self.totals()
            .groupingSets(
                [[*level, "tokenizer_version"] for level in levels], *_GROUP_KEYS
            )
            .agg(
                (grouping("source") == 1).alias("all_sources"),
                (grouping("lang") == 1).alias("all_langs"),
                F.sum("n_docs").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
