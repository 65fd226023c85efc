"""Pre-shuffle row filtering with a split-block Bloom filter (Putze et al., 2007).

The filter is a table with one row per block of eight 64-bit words, and a key sets one bit in each
word of its block. Its size is capped, so it can be broadcast regardless of the number of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from halfstar.workspace import materialize

FILTER_BYTES = 64 * 1024**2

_WORD_COLUMNS = [f"_word_{word_index}" for word_index in range(8)]
# Size of one block in a broadcast table.
_BLOCK_BYTES = 96
_KEYS_PER_BLOCK = 12
_MAX_KEYS_PER_BLOCK = 48


def may_match(
    df: DataFrame, keys: DataFrame, key: str, max_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Keep the rows whose ``key`` may be in the materialized ``keys``, without shuffling ``df``.

    There are no false negatives. The false positive rate is a few per million at eight bytes of
    filter per key, and about 1% at two. More keys than that only raise the false positive rate.
    """
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK, max_bytes // _BLOCK_BYTES) + 1
    return df.join(*_filter(keys, xxhash64(key), num_blocks), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``keys`` and rows that cannot.

    Rows are matched on all columns of ``keys``. The filter is small, so its false positive rate is
    about 1%.
    """
    num_blocks = (
        min(keys.count() // _MAX_KEYS_PER_BLOCK, FILTER_BYTES // _BLOCK_BYTES) + 1
    )
    typed_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys.columns]
    bloom_filter, conditions = _filter(
        keys, xxhash64(*typed_keys), num_blocks, move_keys=True
    )
    return df.join(bloom_filter, conditions, "left_semi"), df.join(
        bloom_filter, conditions, "left_anti"
    )


def _filter(
    keys: DataFrame, key_hash: Column, num_blocks: int, move_keys: bool = False
) -> tuple[DataFrame, list[Column]]:
    """Build the Bloom filter table and the join conditions that test membership.

    ``move_keys`` repartitions by block before aggregating, which is cheaper if keys rarely repeat.
    """
    block_id = pmod(xxhash64(key_hash), lit(num_blocks))
    bit_positions = {
        word: shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
        for word_index, word in enumerate(_WORD_COLUMNS)
    }
    one = lit(1).cast("long")
    words = [
        bit_or(call_function("shiftleft", one, bit_positions[word])).alias(word)
        for word in _WORD_COLUMNS
    ]
    keys = keys.withColumn("_block", block_id)
    keys = keys.repartition("_block") if move_keys else keys
    bloom_filter = materialize(keys.groupBy("_block").agg(*words))
    conditions = [
        block_id == col("_block"),
        *(bit_get(word, bit_positions[word]) == 1 for word in _WORD_COLUMNS),
    ]
    return broadcast(bloom_filter), conditions
