"""Test that synchronizing sets find the same runs as a brute-force search over all periods."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.periodic_runs import collapse_runs
from halfstar.llm.queries import periodic_run_report
from halfstar.llm.synchronizing_sets import find_runs, synchronizing_positions
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan

# Generates sequences of nested repeats, where the last period may be truncated.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 3), max_size=12),
    lambda inner: st.builds(
        lambda parts, repeats, tail_length: (
            sum(parts, []) * repeats + sum(parts, [])[:tail_length]
        )[:1500],
        st.lists(inner, max_size=3),
        st.integers(1, 6),
        st.integers(0, 40),
    ),
    max_leaves=8,
)


def reference_runs(symbols, min_length=0):
    symbols, period_by_span = np.asarray(symbols), {}
    for period in range(1, len(symbols) // 4 + 1):
        match_mask = (symbols[:-period] == symbols[period:]).tobytes() + b"\0"
        end = 0
        while (start := match_mask.find(b"\1" * (3 * period), end)) >= 0:
            end = match_mask.index(b"\0", start)
            period_by_span.setdefault((start, end - start + period), period)
    runs = [
        (*span, period)
        for span, period in period_by_span.items()
        if span[1] >= min_length
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(doc_id, words):
    word_ids = {}
    runs = reference_runs(
        [word_ids.setdefault(word, len(word_ids)) for word in words], 6
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    ]
    return doc_id, len(runs), *top_run_stats, *digests


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(NESTED_REPEATS_STRATEGY, min_size=1, max_size=4))
def test_finds_nested_and_overlapping_runs_in_multiple_sequences(sequences):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    expected = [
        [offset + start, length, period]
        for offset, sequence in zip(offsets, sequences, strict=False)
        for start, length, period in reference_runs(sequence)
    ]
    assert (
        find_runs(np.array(sum(sequences, []), np.int32), offsets).T.tolist()
        == expected
    )


@pytest.mark.parametrize("period", [8, 9, 16, 17, 31, 32, 33, 256, 257, 5000])
def test_four_repeats_form_a_run_even_for_near_constant_patterns(period):
    for pattern in (
        np.arange(period),
        np.arange(period) == 0,
        np.arange(period) == period - 1,
    ):
        symbols = np.tile(pattern, 8).astype(np.int32)[:-1]
        runs = find_runs(symbols, np.array([0, 4 * period, len(symbols)]))
        assert runs[:, runs[2] > 1].T.tolist() == [[0, 4 * period, period]]


def test_synchronizing_positions_are_sparse_and_skip_highly_periodic_regions():
    window_hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    positions = synchronizing_positions(
        window_hashes, 64, np.array([[10_000], [10_063], [3]])
    )
    assert (
        200 < len(positions) < 450
        and np.diff(positions).max() <= 64
        and positions[-1] < 10_000
    )


def test_collapses_run_to_first_period(spark):
    rows = [
        (1, "So:  ha ha\tha ha ha ha\nend"),
        (2, "ha ha ha ha ha"),
        (3, "a b a b a b a b a c"),
    ]
    collapsed_df = collapse_runs(
        documents(spark, rows).withColumnRenamed("kept", "runs").coalesce(1)
    )
    results = {
        row.doc_id: (row.runs, row.collapsed, row.start)
        for row in collapsed_df.collect()
    }
    assert results == {
        1: ([(1, 6, 1)], "So: ha end", "extra"),
        2: ([], "ha ha ha ha ha", "extra"),
        3: ([(0, 9, 2)], "a b c", "extra"),
    }
    custom_thresholds_df = collapse_runs(
        documents(spark, rows), min_words=5, min_repeats=5
    )
    assert_same_rows(
        custom_thresholds_df.select("collapsed"), [["So: ha end"], ["ha"], [rows[2][1]]]
    )
    assert "Exchange" not in get_executed_plan(
        collapse_runs(spark.range(9).selectExpr("'' AS text"))
    )


def test_edge_case_documents_and_tie_breaking(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a b " * 6 + "c " * 6),
        (2, f"{generate_text(2, 3000)} " * 5 + "é " * 9),
    ]
    expected = [reference_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert_same_rows(periodic_run_report(documents(spark, rows)), expected)
    assert periodic_run_report(documents(spark, [])).collect() == []
