"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and deletion variants.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs in at most one bit. Exact segment matching needs twice as many segments, so these
are twice as long and far more selective. Segment values one bit apart share the variant that has a
wildcard for that bit, so an equi-join on variants finds them. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from halfstar.functions.numeric import ceil_div
from halfstar.llm.arrays import ragged_indices, lengths_to_offsets, slices_by_size
from halfstar.llm.components import stars, with_components
from halfstar.llm.scratch import stored_result
from halfstar.llm.texts import TEXT_KEY, text_bytes, text_key, with_computed_columns
from halfstar.operators.joins import lookup, anti_join
from halfstar.operators.ordering import get_top_k_per_group
from halfstar.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_SIZE = 512

_SHINGLES_PER_BATCH = 65_535
_COMPARISONS_PER_BATCH = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash, the bitwise strict majority of the shingles' XXH64 hashes, as an int64.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, num_shingles)
        shingles = zip(
            *(words[start + i : end + i] for i in range(shingle_size)), strict=True
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64, end - start).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the :func:`fingerprint` of each ``text``. Null text is treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()])
        ]

    return with_computed_columns(
        docs, text_bytes(), "fingerprint BIGINT", lambda: compute_fingerprints
    )


def _segment_masks(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    boundaries = [64 * segment // num_segments for segment in range(num_segments + 1)]
    masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Bucket fingerprints by segment ``mask`` and ``value``, split into ``n_cells`` bounded cells."""
    masks = array(*[lit(mask).cast("long") for mask in _segment_masks(max_distance)])
    segments = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    n_cells = ceil_div(count("*"), cell_size).alias("n_cells")
    hot_buckets = materialize(
        segments.groupBy("mask", "value").agg(n_cells).filter("n_cells > 1")
    )
    cell = pmod(xxhash64("fingerprint"), col("n_cells")).alias("cell")
    return materialize(
        lookup(segments, hot_buckets, ["mask", "value"])
        .fillna({"n_cells": 1})
        .groupBy("mask", "value", "n_cells", cell)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_one_bit_neighbors(buckets: DataFrame) -> DataFrame:
    """Find pairs of segment values, ``value`` and ``other``, that differ in exactly one bit.

    Each variant matches at most two values, so the join has no hot keys.
    """
    bits = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(64)])
    value = col("value")
    wildcard = col("wildcard")
    variants = buckets.withColumn("wildcard", explode(bits)).filter(
        "(mask & wildcard) != 0"
    )
    signature = [
        "mask",
        "wildcard",
        value.bitwiseAND(bitwise_not(wildcard)).alias("value"),
    ]
    is_bit_set = value.bitwiseAND(wildcard) != 0
    zero_variants = variants.filter(~is_bit_set).select(*signature, "n_cells")
    one_variants = variants.filter(is_bit_set).select(
        *signature, col("n_cells").alias("other_cells")
    )
    # Force a sort-merge join: Spark's size estimate ignores explode and would broadcast all variants.
    return zero_variants.join(
        one_variants.hint("merge"), ["mask", "wildcard", "value"]
    ).select(
        "mask",
        "value",
        "n_cells",
        value.bitwiseOR(wildcard).alias("other"),
        "other_cells",
    )


def _verify_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Compare each tile's ``members`` with its ``others``, emitting a spanning forest of matches."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, others = (column.flatten().to_numpy() for column in batch.columns)
            member_counts, other_counts = (
                column.value_lengths().to_numpy() for column in batch.columns
            )
            member_offsets = lengths_to_offsets(member_counts)
            other_offsets = lengths_to_offsets(other_counts)
            pair_counts = member_counts.astype(np.int64) * other_counts
            for chunk in slices_by_size(pair_counts, _COMPARISONS_PER_BATCH):
                tile, pair_index = ragged_indices(pair_counts[chunk])
                tile += chunk.start
                row, column = np.divmod(pair_index, other_counts[tile])
                a = members[member_offsets[tile] + row]
                b = others[other_offsets[tile] + column]
                is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                nodes, roots = stars(a[is_match], b[is_match])
                yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)

    return tiles.select("members", "others").mapInArrow(
        compare_batches, "a BIGINT, b BIGINT"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Build edges ``a``, ``b`` between the distinct ``fingerprint`` values.

    The edges give the same connected components as linking all pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"Expected a distance from 0 to 63 bits, not {max_distance}")
    cells = _assign_cells(fingerprints, max_distance, cell_size)
    buckets = cells.select("mask", "value", "n_cells").distinct()
    shared_buckets = (
        cells.filter("size(members) > 1 OR n_cells > 1")
        .select(*buckets.columns)
        .distinct()
    )
    # Avoid a hash join: the cells hold every fingerprint and are far larger in memory than on disk.
    cells = cells.drop("n_cells").hint("merge")
    tiles = (
        _find_one_bit_neighbors(buckets)
        .union(shared_buckets.select("*", "value", "n_cells"))
        .withColumn("cell", explode(sequence(lit(0), col("n_cells") - 1)))
        .join(cells, ["mask", "value", "cell"])
        .withColumn("other_cell", explode(sequence(lit(0), col("other_cells") - 1)))
        .filter((col("value") != col("other")) | (col("cell") <= col("other_cell")))
        .join(
            cells.toDF("mask", "other", "other_cell", "others"),
            ["mask", "other", "other_cell"],
        )
    )
    return _verify_tiles(tiles, max_distance)


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id reachable in hops of at most ``max_distance`` bits, or null
    if all reachable ids are null. Fingerprints are deduplicated first, so exact duplicates add no
    search cost. Null texts and texts with no words are duplicates of each other, and long texts are
    not truncated. Duplicate rows are preserved, columns other than ``doc_id`` and ``text`` are
    ignored, and empty input gives empty output.
    """
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprinted = materialize(
        fingerprinted.select("doc_id", text_key(), "fingerprint")
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_fingerprint_edges(distinct, max_distance)
    components = with_components(
        distinct.withColumnRenamed("fingerprint", "node"), edges
    )
    components = components.select(col("node").alias("fingerprint"), "component_id")
    return lookup(fingerprinted, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, with all its columns.

    Distinct texts that share that id are all kept, as are those in a group with only null ids.
    """
    key_cols = ["doc_id", TEXT_KEY]
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    keyed_docs = docs.select("doc_id", text_key(), struct("*").alias("row"))
    deduplicated = anti_join(
        keyed_docs,
        materialize(groups.filter(~is_canonical).select(*key_cols).distinct()),
    )
    if (
        not groups.filter(is_canonical)
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        deduplicated = get_top_k_per_group(
            deduplicated, key_cols, [xxhash64(to_json("row"))], 1
        )
    return deduplicated.select("row.*")
