"""Exact substring deduplication: remove passages seen in an earlier document (Lee et al., 2022).

A *window* is a substring of ``min_bytes`` bytes. Identical windows are adjacent in a suffix array,
but a single array over the whole corpus would be many times the corpus size. The array is therefore
built in independent partitions, and only for suffixes that can have a match:

1. :mod:`~halfstar.llm.anchors` splits the texts into *segments* of windows with the same *anchor*,
   and filters out segments whose anchor is unique.
2. The bytes of the remaining segments, their *fragments*, are hash-partitioned by anchor. To handle
   skew, a hot anchor whose fragments exceed the average partition size is partitioned by individual
   window instead.
3. Each partition's suffixes are sorted by bucket-pointer refinement, and every run of identical
   windows is removed from all documents except the earliest.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.anchors import (
    AnchoredSegments,
    find_anchored_segments,
    hash_strings,
    find_shared_segments,
)
from halfstar.llm.arrays import (
    sliding_uint64,
    ragged_indices,
    flatten,
    is_singleton_run,
    lengths_to_offsets,
    mark_run_starts,
    slices_by_size,
    to_binary_array,
)
from halfstar.llm.scratch import stored_result
from halfstar.llm.suffix_array import group_equal_windows
from halfstar.llm.texts import (
    CHUNK_BYTES,
    TEXT_KEY,
    iter_chunk_slices,
    unused_column_name,
    text_bytes,
    text_key,
    with_struct_fields,
)
from halfstar.operators.joins import lookup, semi_join, anti_join
from halfstar.operators.skew import pieces
from halfstar.workspace import materialize

MIN_BYTES = 50
PART_BYTES = 1024**2
CROWDED_FRAGMENTS = 16_384

# Fragments are shuffled in this many rounds, so each round's disk space is freed for the next.
_PORTIONS = 3
_SETTLED = -1
# Anchors with fewer bytes than this are not worth splitting, regardless of partition size.
_MIN_CROWDED_BYTES = 16_384
_SPAN_COLUMNS = ["doc_id", TEXT_KEY, "start", "length"]
_SPAN_SCHEMA = ", ".join(f"{name} BIGINT" for name in _SPAN_COLUMNS)
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor BIGINT, fragment BINARY"
_RESULT_SCHEMA = "kept BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def _has_earlier_duplicate(fragments: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the fragments that also occur in this array with a smaller document id."""
    codes = fragments.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(fragments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _extract_fragments(
    sources: pa.RecordBatch, segments: AnchoredSegments
) -> pa.RecordBatch:
    """Extract the segments of each source's ``text``, located at offset ``start`` in its document.

    Among identical fragments, only the earliest document's needs sorting. The others are full
    duplicates and get a null ``fragment``, so a common passage is emitted only once per chunk.
    """
    data, offsets = flatten(sources["text"])
    segment_idx, positions = ragged_indices(segments.length)
    segment_starts = offsets[segments.text] + segments.start
    fragments = to_binary_array(
        data[segment_starts[segment_idx] + positions],
        lengths_to_offsets(segments.length),
    )
    doc_ids, keys, base_offsets = (
        sources[name].to_numpy()[segments.text] for name in _SPAN_COLUMNS[:3]
    )
    fragments = pc.if_else(_has_earlier_duplicate(fragments, doc_ids), None, fragments)
    spans = [doc_ids, keys, base_offsets + segments.start, segments.length]
    names = [*_SPAN_COLUMNS, "anchor", "fragment"]
    return pa.record_batch([*spans, segments.anchor.view(np.int64), fragments], names)


def _partition_fragments(fragments: DataFrame) -> DataFrame:
    """Materialize fragments by their anchor's ``portion``, using ``_SETTLED`` for known duplicates."""
    is_unresolved = col("fragment").isNotNull()
    portion = when(is_unresolved, pmod("anchor", lit(_PORTIONS))).otherwise(_SETTLED)
    return materialize(fragments.withColumn("portion", portion), by=["portion"])


def _build_candidate_fragments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Build the fragments of all segments that may contain a duplicate window."""

    def extract_shared_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (batch[chunk] for chunk in iter_chunk_slices(batch["text"])):
                segments = find_anchored_segments(docs["text"], min_bytes)
                text_idx, _ = ragged_indices(docs["starts"].value_lengths().to_numpy())
                shared_keys = text_idx << 32 | docs["starts"].flatten().to_numpy()
                segment_keys = segments.text << 32 | segments.start
                is_shared = np.isin(segment_keys, shared_keys, assume_unique=True)
                yield _extract_fragments(
                    docs, AnchoredSegments(*(field[is_shared] for field in segments))
                )

    docs = lookup(texts, find_shared_segments(texts, min_bytes), ["doc_id"])
    docs = docs.where(col("starts").isNotNull()).withColumn("start", lit(0))
    return _partition_fragments(
        docs.mapInArrow(extract_shared_fragments, _FRAGMENT_SCHEMA)
    )


def _explode_windows(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Explode fragments into individual windows, using each window's hash as its anchor."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.rename_columns({"fragment": "text"})
            n_windows = sources["length"].to_numpy() - min_bytes + 1
            for chunk in slices_by_size(n_windows * min_bytes, CHUNK_BYTES):
                data, offsets = flatten(sources["text"][chunk])
                text_idx, starts = ragged_indices(n_windows[chunk])
                anchors = hash_strings(
                    sliding_uint64(data), offsets[text_idx] + starts, min_bytes
                )
                windows = AnchoredSegments(
                    text_idx, starts, np.full(len(text_idx), min_bytes), anchors
                )
                yield _extract_fragments(sources[chunk], windows)

    return fragments.mapInArrow(explode_batches, _FRAGMENT_SCHEMA)


def _resolve_hot_windows(windows: DataFrame, limit: int) -> DataFrame:
    """Resolve windows with more than ``limit`` copies, which would otherwise skew one partition.

    Copies in the earliest document are dropped. The rest are duplicates and get a null ``fragment``.
    """
    windows = materialize(windows.distinct())
    key_cols = ["anchor", "fragment"]
    window_counts = windows.groupBy(*key_cols).agg(
        F.min("doc_id").alias("first_id"), count("fragment").alias("n")
    )
    first_id = col("first_id")
    return (
        lookup(windows, materialize(window_counts.where(col("n") > limit)), key_cols)
        .where(~first_id.eqNullSafe(col("doc_id")))
        .withColumn("fragment", when(first_id.isNull(), col("fragment")))
        .select(*windows.columns)
    )


def _find_repeats_in_partition(part: pa.Table, min_bytes: int) -> pa.Table:
    """Find the spans in a partition covered by windows that also occur under a smaller ``doc_id``."""
    is_unresolved = part["fragment"].is_valid()
    repeats, part = [part.filter(pc.invert(is_unresolved))], part.filter(is_unresolved)
    is_duplicate = _has_earlier_duplicate(
        part["fragment"].combine_chunks(), part["doc_id"].to_numpy()
    )
    repeats.append(part.filter(is_duplicate))
    part = part.filter(~is_duplicate).sort_by("anchor")
    part = part.filter(~is_singleton_run(mark_run_starts(part["anchor"].to_numpy())))

    data, offsets = flatten(part["fragment"].combine_chunks())
    doc_ids, keys, base_offsets, lengths = (
        part[name].to_numpy() for name in _SPAN_COLUMNS
    )
    row_idx, positions = ragged_indices(lengths)
    windows, is_group_start = group_equal_windows(
        data, positions <= lengths[row_idx] - min_bytes, min_bytes
    )
    window_doc_ids = doc_ids[row_idx[windows]]
    min_doc_ids = np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    duplicate_windows = np.sort(windows[window_doc_ids > min_doc_ids])
    is_span_start = mark_run_starts(
        duplicate_windows - np.arange(len(duplicate_windows))
    )
    first = duplicate_windows[is_span_start]
    last = duplicate_windows[np.roll(is_span_start, -1)]
    rows = row_idx[first]
    spans = [
        doc_ids[rows],
        keys[rows],
        base_offsets[rows] + first - offsets[rows],
        last - first + min_bytes,
    ]
    repeats.append(pa.table(spans, _SPAN_COLUMNS))
    return pa.concat_tables(table.select(_SPAN_COLUMNS) for table in repeats)


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    """Collect each text's possibly overlapping ``spans``, packed as ``start * 2**32 + length``."""
    packed = collect_set(shiftleft("start", 32) + col("length")).alias("spans")
    return spans.groupBy("doc_id", TEXT_KEY).agg(packed)


def _sort_in_parts(fragments: DataFrame, parts: int, min_bytes: int) -> DataFrame:
    return (
        fragments.withColumn("part", pmod(F.hash("anchor"), lit(parts)))
        .withColumn("anchor", shiftrightunsigned("anchor", 40))
        .groupBy("part")
        .applyInArrow(
            lambda part: _find_repeats_in_partition(part, min_bytes), _SPAN_SCHEMA
        )
    )


def _split_hot_anchors(
    fragments: DataFrame, min_bytes: int, max_bytes: int, limit: int
) -> DataFrame:
    """Split anchors exceeding ``max_bytes`` bytes or ``limit`` fragments into individual windows."""
    n = count("*").alias("n")
    n_bytes = F.sum("length").alias("n_bytes")
    unresolved = fragments.where(col("portion") != _SETTLED)
    is_hot = (col("n_bytes") > max_bytes) | (col("n") > limit)
    anchor_sizes = unresolved.groupBy("anchor").agg(n, n_bytes)
    hot_anchors = materialize(anchor_sizes.where(is_hot).select("anchor"))
    if hot_anchors.isEmpty():
        return fragments
    windows = _explode_windows(semi_join(unresolved, hot_anchors), min_bytes)
    windows = _partition_fragments(
        _resolve_hot_windows(windows, min(limit, max_bytes // min_bytes))
    )
    resolved = fragments.where(col("portion") == _SETTLED)
    return anti_join(unresolved, hot_anchors).union(resolved).unionByName(windows)


@stored_result
def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, part_bytes: int, limit: int
) -> DataFrame:
    """Find all repeated spans, in the format returned by :func:`_collect_spans_per_text`."""
    fragments = _build_candidate_fragments(texts, min_bytes)
    n_bytes = fragments.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(n_bytes // (part_bytes * _PORTIONS), pieces(texts.sparkSession))
    max_anchor_bytes = max(n_bytes // (n_partitions * _PORTIONS), _MIN_CROWDED_BYTES)
    fragments = _split_hot_anchors(fragments, min_bytes, max_anchor_bytes, limit)

    span_dfs = [_collect_spans_per_text(fragments.where(col("portion") == _SETTLED))]
    for portion_id in range(_PORTIONS):
        portion = fragments.where(col("portion") == portion_id).drop("portion")
        span_dfs.append(
            materialize(
                _collect_spans_per_text(
                    _sort_in_parts(portion, n_partitions, min_bytes)
                )
            )
        )
    all_spans = F.flatten(collect_list("spans")).alias("spans")
    return (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy("doc_id", TEXT_KEY)
        .agg(all_spans)
    )


def _remove_spans(
    text: bytes, spans: np.ndarray, whole_characters: bool
) -> tuple[bytes, list]:
    """Remove spans from a text and return the remaining bytes and the merged ranges removed."""
    starts, lengths = np.divmod(np.sort(spans), 1 << 32)
    max_ends = np.maximum.accumulate(starts + lengths)
    is_range_start = np.append(True, starts[1:] > max_ends[:-1])
    starts = starts[is_range_start]
    ends = max_ends[np.append(is_range_start[1:], True)]
    if whole_characters:
        char_boundaries = np.flatnonzero(
            np.frombuffer(b"\0" + text[1:] + b"\0", np.uint8) >> 6 != 0b10
        )
        starts = char_boundaries[np.searchsorted(char_boundaries, starts)]
        ends = np.maximum(
            char_boundaries[np.searchsorted(char_boundaries, ends, "right") - 1], starts
        )
    starts, ends = starts.tolist(), ends.tolist()
    gaps = zip([0, *ends], [*starts, len(text)], strict=True)
    return b"".join(text[start:end] for start, end in gaps), list(
        zip(starts, ends, strict=True)
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    part_bytes: int = PART_BYTES,
    crowded_fragments: int = CROWDED_FRAGMENTS,
) -> DataFrame:
    """Deduplicate ``text``, adding the UTF-8 bytes ``kept`` and the byte ranges ``removed``.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller ``doc_id``. Ranges are half-open, ``[start, end)``. With
    ``whole_characters``, characters that would be only partially removed are kept. ``part_bytes``
    and ``crowded_fragments`` tune task sizes and don't affect the result.

    A null text is treated as empty, and long texts are searched in full. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Every
    input row is returned, so empty input gives empty output. Existing ``kept`` and ``removed``
    columns are overwritten.
    """
    if min_bytes < 8:
        raise ValueError(f"Expected repeats of at least 8 bytes, not {min_bytes}")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_numpy(zero_copy_only=False), strict=True)
        results = [
            (t, []) if s is None else _remove_spans(t, s, whole_characters)
            for t, s in rows
        ]
        return pa.array(results, arrow_type)

    key_cols = [col("doc_id").cast("long"), text_key()]
    texts = docs.select(*key_cols, text_bytes().alias("text")).dropna(subset="doc_id")
    spans = _find_repeated_spans(texts, min_bytes, part_bytes, crowded_fragments)
    joined = lookup(
        docs.select(*key_cols, struct("*").alias("row")), spans, ["doc_id", TEXT_KEY]
    )
    spans_col = unused_column_name(docs)
    joined = joined.select("row.*", col("spans").alias(spans_col))
    result_struct = remove_spans_udf.asNondeterministic()(text_bytes(), spans_col)
    return with_struct_fields(joined, result_struct, result_schema.names).drop(
        spans_col
    )
