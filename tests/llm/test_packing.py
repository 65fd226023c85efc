"""Test that sequence packing matches naive first-fit decreasing and preserves every token."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from halfstar.llm.queries import TOKENIZER_FILE, packing_plan
from halfstar.llm.tokenizer import read_tokenizer
from halfstar.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


def reference_chunks(rows, tokenizer_json, capacity):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def get_packed_lengths(chunks):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for index, length in sorted(enumerate(lengths), key=lambda item: -item[1]):
        first_bin = next(
            bin_id for bin_id, load in enumerate(bin_loads) if load + length <= 20
        )
        expected[index] = [first_bin, bin_loads[first_bin]]
        bin_loads[first_bin] += length
    assert dict(enumerate(first_fit_decreasing(lengths, 20).tolist())) == expected


def test_edge_case_documents_round_trip_through_packing(spark, definition):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(150)],
    ]
    packed_df = materialize(
        pack_documents(documents(spark, rows), definition, 256, group_pieces=600)
    )
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_chunks(rows, definition, 256)
    )
    assert max(get_packed_lengths(chunks)) == 256
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 2

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256).collect()
    }
    assert {len(sequence.ids) for sequence in sequences.values()} == {4 * 256}
    assert all(
        sequences[c.sequence_id].ids[4 * c.offset :].startswith(c.ids) for c in chunks
    )

    reordered_df = documents(spark, rows[::-1]).coalesce(1)
    assert_same_rows(
        pack_documents(reordered_df, definition, 256, group_pieces=600), chunks
    )


def test_heavily_duplicated_rows_do_not_skew_groups(
    spark, definition, nothing_is_small
):
    rows = [(None, "again"), (7, "again")] * 300 + [
        (doc_id, "once") for doc_id in range(300)
    ]
    chunks = pack_documents(
        documents(spark, rows), definition, 16, group_pieces=50
    ).collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_chunks(rows, definition, 16)
    )
    assert max(get_packed_lengths(chunks)) == 16
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 100


def test_empty_input_returns_no_chunks(spark, definition):
    assert pack_documents(documents(spark, []), definition).collect() == []


def test_sample_documents_pack_with_little_padding(spark, medium_dir, definition):
    chunks = packing_plan(spark, medium_dir).collect()
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (*c[:3], zlib.crc32(c[4]), c[3])
        for c in reference_chunks(rows, definition, 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = get_packed_lengths(chunks)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
