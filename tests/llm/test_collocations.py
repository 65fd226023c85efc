"""Test that quotient filters keep exact counts and collocations match a naive reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.collocations import (
    rank_collocations,
    cohesion_score,
    find_collocations,
)
from halfstar.llm.queries import top_collocations
from halfstar.llm.queries_sql import TOP_COLLOCATIONS
from halfstar.llm.quotient_filter import KeyCounts, FilterLayout, count_keys, merge
from tests.llm.support import EDGE_CASE_DOCUMENTS, assert_matches_sql, documents
from tests.support import assert_same_rows

TEXT_SCHEMA = "lang STRING, text STRING"


def reference_collocations(rows, max_words, min_count):
    counts, total_words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            total_words[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), n in frequent.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 2 * n >= counts[lang, words[start:end]]
    }
    for lang, words in frequent.keys() - subsumed:
        n = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            (10**6 * n * n // (left * right), k, left, right)
            for k, left, right in splits
        )
        yield lang, " ".join(words), n, total_words[lang], *weakest_split


@settings(deadline=None, database=None)
@given(st.integers(2, 5), st.integers(1, 40), st.integers(0, 32), st.data())
def test_merged_filters_preserve_ngram_counts(ngram_size, id_bits, range_bits, data):
    layout = FilterLayout(ngram_size, id_bits, range_bits)
    ngram_strategy = st.tuples(
        *[st.sampled_from([0, 1, 2**id_bits // 3, 2**id_bits - 1])] * ngram_size
    )
    shards = data.draw(
        st.lists(
            st.lists(ngram_strategy, min_size=1, max_size=60), min_size=1, max_size=4
        )
    )
    filters = [
        encoded
        for ngrams in shards
        for encoded in layout.encode(
            count_keys(layout.keys(np.array(ngrams, np.uint64).T))
        )
    ]
    keys, counts = merge(layout.decode(*encoded) for encoded in filters)
    actual = zip(
        map(tuple, layout.ngrams(keys).T.tolist()), counts.tolist(), strict=True
    )
    assert sorted(actual) == sorted(Counter(sum(shards, [])).items())


def test_filters_are_balanced_and_compact_and_support_large_counts():
    layout, n = FilterLayout(3, 20, 4), 2**18
    constant_ids = np.ones(n, np.uint64)
    sequential_ids = np.arange(n, dtype=np.uint64)
    keys, counts = count_keys(layout.keys([constant_ids, constant_ids, sequential_ids]))
    counts[0] = 2**62
    filters = dict(layout.encode(KeyCounts(keys, counts)))
    assert len(filters) == 16 and max(map(len, filters.values())) < 7 * n / 16
    assert layout.decode(0, filters[0]).counts[:2].tolist() == [2**62, 1]


def test_multilevel_merge_of_many_shards_matches_reference(spark, nothing_is_small):
    rng = random.Random(0)
    words = ["a", "a", "A", "b", "É", "é", "c d", "e\tf g h", ".", "x,", "\v"]
    rows = [
        (
            rng.choice(["en", "en", "de", None, "und"]),
            " ".join(rng.choices(words, k=i % 40)),
        )
        for i in range(150)
    ]
    result_df = find_collocations(
        documents(spark, rows, TEXT_SCHEMA), 4, 3, shard_bytes=300, merge_bits=2
    )
    assert_same_rows(result_df, reference_collocations(rows, 4, 3))


def test_edge_case_documents_and_tie_breaking(spark):
    rows = [(None, text) for _, text in EDGE_CASE_DOCUMENTS] * 2 + [
        ("", "z y! é a; z a\nb c d")
    ] * 4
    result_df = find_collocations(documents(spark, rows, TEXT_SCHEMA), min_count=4)
    assert_same_rows(result_df, reference_collocations(rows, 3, 4))
    tied_df = (
        rank_collocations(result_df, 3)
        .filter("lang = ''")
        .select("rank", "phrase", "cut")
    )
    assert_same_rows(tied_df, [(1, "b c d", 1), (2, "z y", 1), (3, "é a", 1)])


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        rank_collocations(
            find_collocations(documents(spark, rows, TEXT_SCHEMA)), 5
        ).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**15, 10**15, 10**15 + 1), (10**15, 10**15, 10**15), (3, 2**62, 2**62)]
    df = documents(spark, rows, "a BIGINT, l BIGINT, r BIGINT")
    assert_same_rows(
        df.select(cohesion_score(df.a, df.l, df.r)), [[999_999], [10**6], [0]]
    )


def test_sample_documents_match_sql_reference(spark, medium_dir):
    assert_matches_sql(
        top_collocations(spark, medium_dir), TOP_COLLOCATIONS, medium_dir
    )
