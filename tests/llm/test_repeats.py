"""Test repeated-passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import anchors, repeats
from halfstar.llm.queries import repeated_passages
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.suffix_array import sort_suffixes
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.support import assert_same_rows


def reference_remove_repeats(rows, length):
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_repeat in zip(text, mask, strict=True) if not is_repeat
        )
        yield doc_id, retained, [match.span() for match in re.finditer(b"x+", mask)]


def assert_removes_repeats(spark, rows, length, **options):
    result = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [(row.doc_id, row.kept, list(map(tuple, row.removed))) for row in result]
    assert_same_rows(actual, reference_remove_repeats(rows, length))
    assert all(row.spans == row.text_key == "extra" for row in result)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff\0" * 5, b"a" * 20]), max_size=25
    ),
    st.integers(8, 80),
    st.integers(1, 50),
)
def test_suffixes_are_sorted_to_given_depth(chunks, depth, batch_size):
    data = b"".join(chunks)
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth, batch_size)
    assert sorted(order) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


def test_handles_edge_case_documents_and_repeats_at_length_threshold(spark):
    passage = generate_text(1, 40, "ta ko mi ne")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, passage),
        (2, f"#{passage[:49]}#{passage[60:110]}#"),
        (3, passage[-30:]),
        (4, generate_text(4, 30) * 2),
        (5, passage[-30:] + generate_text(4, 30)[:30]),
        (1000, "a" * 49 + "b" + "a" * 5000),
        (2**62 + 1, EDGE_CASE_DOCUMENTS[-1][1][-70:]),
    ]
    assert_removes_repeats(spark, rows, 50)


@pytest.mark.parametrize("length", [8, 21, 50])
def test_skewed_anchors_and_small_partitions_do_not_change_results(
    spark, length, nothing_is_small
):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, length))) for _ in range(12)]
    rows = [
        (rng.randrange(150), "".join(rng.choices(phrases, k=i % 9))) for i in range(200)
    ]
    assert_removes_repeats(spark, rows, length, part_bytes=1000, crowded_fragments=3)


@pytest.fixture
def rows_per_anchor(monkeypatch):
    """Record the number of fragments each anchor sends to its partition."""
    original_sort, counts = repeats._sort_in_parts, []

    def sort_and_count(fragments, *options):
        counts.extend(n for _, n in fragments.groupBy("anchor").count().collect())
        return original_sort(fragments, *options)

    monkeypatch.setattr(repeats, "_sort_in_parts", sort_and_count)
    return counts


def test_heavily_duplicated_rows_do_not_skew_partitions(spark, rows_per_anchor):
    passage = generate_text(1, 20)
    rows = [(1, passage), (2, f"Quote: {passage}")] * 100 + [
        (3, passage[5:70]),
        (4, generate_text(4, 20)),
    ]
    assert_removes_repeats(spark, rows, 50, crowded_fragments=1)
    assert 0 < max(rows_per_anchor) <= 16


def test_hot_anchor_is_split_when_it_exceeds_partition_size(spark, rows_per_anchor):
    line = "This line stands in every single document."
    rows = [
        (i, f"{generate_text(i, 6)} {line} {generate_text(-i - 1, 6)[::-1]}")
        for i in range(1500)
    ]
    assert_removes_repeats(spark, rows, 50)
    assert 0 < max(rows_per_anchor) < 350


def test_finds_all_repeats_when_anchors_bypass_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(anchors, "CHUNK_BYTES", 1)
    monkeypatch.setattr(anchors, "_ANCHORS_PER_BUCKET", 2)
    monkeypatch.setattr(anchors, "_MAX_COMMON_ANCHORS", 50)
    rows = [
        (i, f"{generate_text(i, 10)} {generate_text(100 + i // 2, 15)}")
        for i in range(40)
    ]
    assert_removes_repeats(spark, rows, 50)


def test_preserves_utf8_character_boundaries(spark):
    rows = [(1, "é0123456789é"), (2, "©0123456789ã")]
    result = remove_repeats(documents(spark, rows), 12, whole_characters=True)
    assert {row.kept.decode() for row in result.collect()} == {rows[0][1], "©ã"}


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_removes_repeats(spark, [], 50)
    assert_removes_repeats(spark, [(1, None), (2, ""), (3, "short")], 50)


def test_matches_reference_on_sample_documents(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, retained, spans in reference_remove_repeats(rows, 50)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)
