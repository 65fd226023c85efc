"""Tests that frequent itemset mining matches brute-force enumeration of each user's subsets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from halfstar.operators import itemsets
from halfstar.operators.itemsets import mine_frequent_itemsets
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows


def build_likes_df(spark, baskets):
    rows = [(user, movie) for user, movies in enumerate(baskets) for movie in movies]
    return literal_table(spark, rows, "user_id BIGINT, movie_id BIGINT")


@pytest.mark.parametrize("block_items, max_size", [(3, 4), (128, 3)])
def test_deferring_or_splitting_large_baskets_preserves_itemsets(
    spark, request, block_items, max_size
):
    if block_items == 3:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    baskets = [
        {0, *rng.choices(range(-3, 14), k=rng.choice([1, 2, 3, 20]))} for _ in range(50)
    ]
    support_counts = Counter(
        subset
        for movies in baskets
        for size in range(1, max_size + 1)
        for subset in combinations(sorted(movies), size)
    )
    actual = mine_frequent_itemsets(
        build_likes_df(spark, baskets), 6, max_size, block_items
    )
    assert_same_rows(
        actual, [(list(subset), n) for subset, n in support_counts.items() if n >= 6]
    )


def test_oversized_basket_counts_toward_support_without_emitting_suffixes(
    spark, monkeypatch
):
    emitted_user_ids = set()
    original_tails = itemsets._tails

    def record_emitted_users(baskets_df, deferred):
        emitted_user_ids.update(
            row.user_id
            for row in original_tails(baskets_df, deferred).select("user_id").collect()
        )
        return original_tails(baskets_df, deferred)

    monkeypatch.setattr(itemsets, "_tails", record_emitted_users)
    baskets = [
        range(3000),
        *([first, first + 1] for first in range(0, 3000, 2) for _ in range(3)),
    ]
    pairs = mine_frequent_itemsets(build_likes_df(spark, baskets), 4, 2).filter(
        "size(movies) = 2"
    )
    assert_same_rows(pairs, [([first, first + 1], 4) for first in range(0, 3000, 2)])
    assert emitted_user_ids and 0 not in emitted_user_ids
