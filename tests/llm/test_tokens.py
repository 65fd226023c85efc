"""Test the per-word encoder against the tokenizer, and ledger totals against a full recount."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from halfstar.llm.queries import TOKENIZER_FILE
from halfstar.llm.token_totals import (
    TokenLedger,
    build_ledger_changes,
    with_token_counts,
)
from halfstar.llm.tokenizer import Encoder, read_tokenizer
from halfstar.sources.batches import UpsertTable
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows

CHANGE_SCHEMA = (
    "doc_id BIGINT, tokenizer_version STRING, source STRING, lang STRING, n_tokens BIGINT, "
    "revision INT"
)
FRAGMENTS = [*" \n\t.,!'<1aBé€  　\x1c\x85🙂", " ", "'s", "the", "<|endoftext|>"]
FRAGMENTS += [*"\u0301Σİ", " word", " Été"]


@cache
def encoders(name):
    return Encoder(read_tokenizer(name)), Tokenizer.from_str(read_tokenizer(name))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_encoder_ids_match_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_counts_tokens_in_edge_case_documents(spark):
    _, tokenizer = encoders(TOKENIZER_FILE)
    counts_df = with_token_counts(
        documents(spark, EDGE_CASE_DOCUMENTS), read_tokenizer(TOKENIZER_FILE)
    )
    expected = [
        (id_, len(tokenizer.encode(text or "")), "extra")
        for id_, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "`a.b`"), expected)


def test_totals_match_full_recount_after_every_batch(spark, tmp_path):
    rng = random.Random(1)
    ledger = TokenLedger(spark, str(tmp_path))
    latest_by_key = {}
    choices = (
        [None, *range(25)],
        ["v1", "v2", None],
        ["web", "web", "books", None],
        ["en", None],
    )
    for batch_id, size in enumerate([80, 0, 80]):
        batch = [
            (
                *map(rng.choice, choices),
                rng.choice([None, 0, rng.randrange(10**12)]),
                revision,
            )
            for revision in range(size)
        ]
        for doc_id, version, source, lang, n_tokens, revision in batch:
            key = (batch_id, revision, None) if doc_id is None else (doc_id, version)
            if key not in latest_by_key or revision >= latest_by_key[key][0]:
                latest_by_key[key] = revision, (source, lang, version), n_tokens
        duplicates = [change for change in batch[:20] if change[0] is not None]
        assert ledger.commit(
            documents(spark, batch + duplicates, CHANGE_SCHEMA), batch_id
        )

        doc_counts, token_counts = Counter(), Counter()
        for _, group, n_tokens in latest_by_key.values():
            if n_tokens is not None:
                doc_counts[group] += 1
                token_counts[group] += n_tokens
        assert_same_rows(
            ledger.totals(),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )

    grand_totals = ledger.rollups().filter("all_sources AND all_langs").collect()
    assert (
        len(grand_totals) == 3
        and sum(row.n_tokens for row in grand_totals) == token_counts.total()
    )


def test_commit_is_idempotent_across_replays_and_failures(spark, tmp_path, monkeypatch):
    first_batch = documents(
        spark,
        [(1, "v", "web", "en", 10, 0), (2, "v", "web", "en", 5, 0)],
        CHANGE_SCHEMA,
    )
    tied_batch = documents(
        spark,
        [(1, "v", "web", "en", 7, 1), (1, "v", "web", "en", None, 1)],
        CHANGE_SCHEMA,
    )
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(first_batch, 0) and not ledger.commit(first_batch, 0)

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(UpsertTable, "add", lambda *_: 1 / 0)
        ledger.commit(tied_batch, 1)
    assert_same_rows(ledger.totals(), [("web", "en", "v", 2, 15)])

    reopened = TokenLedger(spark, str(tmp_path))
    with pytest.raises(ValueError, match="before batch 1"):
        reopened.commit(first_batch, 2)
    assert reopened.commit(tied_batch, 1)
    assert_same_rows(reopened.totals(), [("web", "en", "v", 2, 12)])


def test_stale_revision_is_ignored_even_after_deletion(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    batches = [[(1, 50, 5), (2, None, 3), (3, 7, 1), (4, 1, 1)]]
    batches += [[(1, 20, 2), (2, 9, 2), (3, 9, None)], [(1, None, 4), (4, 100, 1)]]
    for batch_id, batch in enumerate(batches):
        changes = [(doc_id, "v", "web", "en", *rest) for doc_id, *rest in batch]
        ledger.commit(documents(spark, changes, CHANGE_SCHEMA), batch_id)
    assert_same_rows(ledger.totals(), [("web", "en", "v", 3, 157)])


def test_single_document_update_reads_one_bucket_for_both_tokenizers(spark, tmp_path):
    names = [TOKENIZER_FILE, "word_bpe_49k.json"]
    ledger = TokenLedger(spark, str(tmp_path))
    texts = {i: generate_text(i, 9) for i in range(60)}

    def commit(rows, revision):
        docs = documents(spark, rows).selectExpr("*", "'web' AS source", "'en' AS lang")
        docs = docs.withColumn("revision", lit(revision))
        tokenizers = {name: read_tokenizer(name) for name in names}
        ledger.commit(build_ledger_changes(docs, tokenizers), revision)

    commit(list(texts.items()), 0)
    files = list(tmp_path.glob("counts/**/*.parquet"))
    for file in files:
        if 7 not in pq.read_table(file)["doc_id"].to_pylist():
            file.write_bytes(b"made unreadable for this test")
    texts[7] = "Revised, and Shorter."
    commit([(7, texts[7])], 1)
    counts = {
        name: sum(len(encoders(name)[1].encode(t)) for t in texts.values())
        for name in names
    }
    assert len(files) == 8
    assert_same_rows(
        ledger.totals(), [("web", "en", name, 60, n) for name, n in counts.items()]
    )
