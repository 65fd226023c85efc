"""Frequent itemset mining over liked movies, level by level as in Eclat (Zaki, 2000).

Movies are indexed as *items* in ascending order of support, and an itemset is only extended with
higher items, so the most popular movies generate few candidates. A frequent itemset is stored as a
``prefix`` and a last ``item``, and its *fans* are the users who support it. A user's *item list*
under a prefix holds the items that complete a frequent itemset which the user supports.

Support counting avoids shuffling a table of pairs. The list suffixes (*tails*) are shuffled as
bounded-length arrays to the itemset they may extend, and infrequent extensions are pruned there.
Very long lists, such as those of shared accounts, skip this shuffle: each itemset *defers* the fans
with the longest lists, too few to make an extension frequent on their own, and only checks their
lists for the candidate extensions generated by its other fans.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from halfstar.functions.numeric import ceil_div
from halfstar.operators.joins import lookup, semi_join, anti_join
from halfstar.operators.ordering import get_top_k_per_group, with_position
from halfstar.operators.skew import aggregate_wide, build_hot_key_predicate
from halfstar.workspace import materialize

# Item lists longer than this are split into blocks of about this size, and may be deferred.
BLOCK_ITEMS = 128

_SET = ["prefix", "item"]
_LIST = ["prefix", "user_id"]
_EXTENSION = [*_SET, "next"]


def _add_block_count(fans: DataFrame, items_per_block: int) -> DataFrame:
    """Add ``blocks``, the number of blocks in each row's item list."""
    num_blocks = ceil_div(count("*"), items_per_block).alias("blocks")
    long_lists = materialize(
        fans.groupBy(*_LIST).agg(num_blocks).filter(col("blocks") > 1)
    )
    return materialize(lookup(fans, long_lists, _LIST).fillna({"blocks": 1}))


def _tails(fans: DataFrame, deferred: DataFrame) -> DataFrame:
    """Return the ``tail`` of higher items for each itemset, non-deferred fan and block."""
    block_id = pmod(xxhash64("item"), "blocks").alias("block")
    item_lists = fans.groupBy(*_LIST, block_id).agg(collect_list("item").alias("items"))
    tail = F.filter("items", lambda x: x > col("item")).alias("tail")
    return (
        anti_join(fans, deferred)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .join(item_lists, [*_LIST, "block"])
        .filter(array_max("items") > col("item"))
        .select(*_SET, "user_id", tail)
    )


def _explode_extensions(tails: DataFrame) -> DataFrame:
    return tails.select(*_SET, explode("tail").alias("next"), "user_id")


def _count(extensions: DataFrame) -> DataFrame:
    return extensions.groupBy(*_EXTENSION).agg(count("*").alias("n_users"))


def _extensions_to_itemsets(extensions: DataFrame, value_col: str) -> DataFrame:
    prefix = array_append("prefix", col("item"))
    return extensions.select(
        prefix.alias("prefix"), col("next").alias("item"), value_col
    )


def _prune_tails(
    tails: DataFrame,
    itemsets: DataFrame,
    frequent_extensions: DataFrame,
    max_extensions: int,
) -> DataFrame:
    """Keep the tails of itemsets that have frequent extensions.

    If an itemset has at most ``max_extensions`` of them, its tails are also filtered to those items.
    """
    frequent_items = when(count("*") <= max_extensions, collect_list("next")).alias(
        "known"
    )
    extendable_itemsets = materialize(
        frequent_extensions.groupBy(*_SET).agg(frequent_items).join(itemsets, _SET)
    )
    return (
        lookup(tails, extendable_itemsets, _SET, "n_users")
        .dropna(subset="n_users")
        .withColumn("tail", coalesce(array_intersect("known", "tail"), "tail"))
    )


def _mine_next_level(
    itemsets: DataFrame, fans: DataFrame, min_support: int, items_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent itemsets of the next size and their fans. The fans are not materialized."""
    fans = _add_block_count(fans, items_per_block)
    max_deferred = min_support // 2
    long_list_fans = fans.filter(col("blocks") > 1)
    longest_list_fans = get_top_k_per_group(
        long_list_fans, _SET, [desc("blocks"), "user_id"], max_deferred
    )
    deferred = materialize(longest_list_fans.select(*_SET, "user_id"))
    tails = _tails(fans, deferred)
    is_hot = build_hot_key_predicate(itemsets, _SET, "n_users")

    candidates = aggregate_wide(
        tails, _SET, is_hot, lambda df: _count(_explode_extensions(df))
    )
    candidates = materialize(
        candidates.filter(col("n_users") >= min_support - max_deferred)
    )
    deferred_users = materialize(
        deferred.groupBy(*_SET).agg(collect_list("user_id").alias("users"))
    )
    deferred_candidates = (
        lookup(candidates, deferred_users, _SET)
        .filter(col("n_users") + array_size("users") >= min_support)
        .select(*_EXTENSION, explode("users").alias("user_id"))
    )
    long_list_items = long_list_fans.select(*_LIST, col("item").alias("next"))
    deferred_matches = materialize(semi_join(deferred_candidates, long_list_items))

    support_counts = candidates.union(_count(deferred_matches)).groupBy(*_EXTENSION)
    support_counts = support_counts.agg(F.sum("n_users").alias("n_users"))
    frequent_extensions = materialize(
        support_counts.filter(col("n_users") >= min_support)
    )
    user_extensions = _explode_extensions(
        _prune_tails(tails, itemsets, frequent_extensions, items_per_block)
    ).union(deferred_matches)
    next_fans = lookup(
        user_extensions, frequent_extensions, _EXTENSION, "n_users"
    ).dropna(subset="n_users")
    return _extensions_to_itemsets(
        frequent_extensions, "n_users"
    ), _extensions_to_itemsets(next_fans, "user_id")


def _decode_itemsets(itemsets: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Convert itemsets of the given ``size`` to ``movies``, an ascending array of movie ids."""
    item_cols = [*(col("prefix")[i] for i in range(size - 1)), col("item")]
    decoded = flattened = itemsets.withColumns(
        {f"item_{i}": item for i, item in enumerate(item_cols)}
    )
    for i in range(size):
        id_mapping = items.select("item", "movie_id").toDF(f"item_{i}", f"movie_{i}")
        decoded = lookup(decoded, id_mapping, [f"item_{i}"], like=flattened)
    movies = sort_array(array(*[f"movie_{i}" for i in range(size)]))
    return decoded.select(movies.alias("movies"), "n_users")


def mine_frequent_itemsets(
    likes: DataFrame,
    min_support: int,
    max_size: int,
    items_per_block: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find every set of up to ``max_size`` movies liked by at least ``min_support`` users.

    Returns ``movies`` and the support count ``n_users``. ``likes`` must be a materialized table of
    distinct ``user_id`` and ``movie_id`` pairs, all of which count towards support.
    ``items_per_block`` only tunes performance and does not affect the result.
    """
    support_counts = likes.groupBy("movie_id").agg(count("*").alias("n_users"))
    ranked = with_position(
        support_counts.filter(col("n_users") >= min_support),
        [],
        ["n_users", "movie_id"],
    )
    prefix = array().cast("array<bigint>").alias("prefix")
    item = col("position").alias("item")
    itemsets = items = materialize(ranked.select("movie_id", prefix, item, "n_users"))
    fans = (
        lookup(likes, items, ["movie_id"], "n_users").dropna().select(*_SET, "user_id")
    )

    levels = [items.select(array("movie_id").alias("movies"), "n_users")]
    for size in range(2, max_size + 1):
        if itemsets.isEmpty():
            break
        itemsets, fans = _mine_next_level(
            itemsets, materialize(fans), min_support, items_per_block
        )
        levels.append(_decode_itemsets(itemsets, items, size))
    return materialize(reduce(DataFrame.union, levels))
