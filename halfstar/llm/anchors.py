"""Prune the parts of a corpus that can't contain duplicate substrings, without shuffling text.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is its q-gram with the
lowest hash, so equal windows have equal anchors. Consecutive windows with the same anchor form a
*segment*. A segment whose anchor is unique shares no window with any other segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, octet_length

from halfstar.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    flatten,
    is_singleton_run,
    mark_run_starts,
    mix64,
    to_binary_array,
)
from halfstar.llm.texts import CHUNK_BYTES, iter_chunk_slices
from halfstar.operators.skew import pieces
from halfstar.workspace import materialize

_MAX_STRETCH = 1024
_ANCHORS_PER_BUCKET = 500_000
_MAX_COMMON_ANCHORS = 250_000
# Expected sample count of an anchor that is just frequent enough to fill a bucket.
_SAMPLE_HITS = 100
_SIGHTING = np.dtype([("anchor", "<u4"), ("start", "<i4"), ("doc_id", "<i8")])


class AnchoredSegments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, byte length and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def hash_strings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash ``length`` bytes (at least 8) from each start, given :func:`sliding_uint64` words."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _count_anchor_positions(min_bytes: int) -> int:
    """Count the anchor positions in a window. An anchor is half a window, and at least 8 bytes."""
    return min_bytes - max(min_bytes // 2, 8) + 1


def find_anchored_segments(texts: pa.Array, min_bytes: int) -> AnchoredSegments:
    """Split each text, independently of the others, into segments that cover every window once."""
    data, offsets = flatten(texts)
    words = sliding_uint64(data)
    n_positions = _count_anchor_positions(min_bytes)
    # Sliding minimum by doubling. Each value packs a hash (high 32 bits) and its position (low 32).
    minimizers = words * HASH_MULTIPLIER >> np.uint64(32) << np.uint64(32)
    minimizers |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while step := min(width, n_positions - width):
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    is_boundary = np.append(mark_run_starts(minimizers), True)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    valid_idx = np.flatnonzero(boundaries[:-1] < window_ends[text_idx])
    text_idx = text_idx[valid_idx]
    starts = boundaries[valid_idx]
    ends = boundaries[valid_idx + 1]
    anchors = hash_strings(
        words, minimizers[starts].astype(np.uint32), min_bytes - n_positions + 1
    )

    # In periodic text the anchor changes position but not value, so those segments can be merged.
    is_first = mark_run_starts(anchors) | mark_run_starts(text_idx)
    is_first |= mark_run_starts(
        (starts - starts[is_first][np.cumsum(is_first) - 1]) // _MAX_STRETCH
    )
    text_idx = text_idx[is_first]
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    lengths = ends - starts + min_bytes - 1
    return AnchoredSegments(
        text_idx, starts - offsets[text_idx], lengths, anchors[is_first]
    )


def _find_hot_anchors(texts: DataFrame, min_bytes: int, n_bytes: int) -> np.ndarray:
    """Sample the corpus for the most frequent anchors that could each fill a bucket.

    A chunk emits an anchor to its bucket only once, so filling one takes at least
    ``_ANCHORS_PER_BUCKET`` chunks. The result only affects how occurrences are partitioned: false
    positives and false negatives never cause a duplicate to be missed.
    """
    if n_bytes // CHUNK_BYTES < _ANCHORS_PER_BUCKET:
        return np.empty(0, np.uint64)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                anchors = find_anchored_segments(batch["text"][chunk], min_bytes).anchor
                yield pa.record_batch({"anchor": anchors.view(np.int64)})

    fraction = min(1.0, _SAMPLE_HITS / _ANCHORS_PER_BUCKET)
    hot_anchors = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor BIGINT")
        .groupBy("anchor")
        .count()
        .filter(col("count") >= fraction * _ANCHORS_PER_BUCKET)
        .orderBy(desc("count"))
        .limit(_MAX_COMMON_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


def _pack_anchor_occurrences(
    docs: pa.RecordBatch, min_bytes: int, n_buckets: int, hot_anchors: np.ndarray
) -> pa.RecordBatch:
    """Pack the anchor occurrences in ``docs`` into one binary ``sightings`` value per ``bucket``.

    To avoid skew, an anchor that repeats in this batch is sent to its hash bucket only once, and a
    hot anchor not at all. Their occurrences go to a salted bucket instead, at least two per anchor,
    so they are still detected as duplicates.
    """
    segments = find_anchored_segments(docs["text"], min_bytes)
    order = np.argsort(segments.anchor)
    is_run_start = mark_run_starts(segments.anchor[order])
    distinct_idx = order[is_run_start]
    repeated_idx = order[~is_singleton_run(is_run_start)]
    is_hot = np.isin(segments.anchor[distinct_idx], hot_anchors, assume_unique=True)
    unsalted_idx = distinct_idx[~is_hot]
    output_idx = np.concatenate(
        [unsalted_idx, repeated_idx, distinct_idx[is_hot].repeat(2)]
    )
    bucket = segments.anchor[output_idx] >> np.uint64(32)
    bucket[len(unsalted_idx) :] += mix64(docs["doc_id"].to_numpy()[:1].view(np.uint64))
    bucket = (bucket % np.uint64(n_buckets)).view(np.int64)
    # Keep each bucket's occurrences in text order, which compresses well.
    bucket, output_idx = np.divmod(np.sort(bucket << 32 | output_idx), 1 << 32)

    occurrences = np.empty(len(output_idx), _SIGHTING)
    occurrences["anchor"] = segments.anchor[output_idx]
    occurrences["start"] = segments.start[output_idx]
    occurrences["doc_id"] = docs["doc_id"].to_numpy()[segments.text[output_idx]]
    bucket_starts = np.flatnonzero(mark_run_starts(bucket))
    packed = to_binary_array(occurrences, np.append(bucket_starts, len(output_idx)))
    return pa.record_batch({"bucket": bucket[bucket_starts], "sightings": packed})


def find_shared_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return, per ``doc_id``, a superset of the ``starts`` of segments with a duplicate anchor."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes // _count_anchor_positions(min_bytes)
    n_buckets = max(n_anchors // _ANCHORS_PER_BUCKET, pieces(texts.sparkSession))
    hot_anchors = _find_hot_anchors(texts, min_bytes, n_bytes)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _pack_anchor_occurrences(
                    batch[chunk], min_bytes, n_buckets, hot_anchors
                )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        occurrences = flatten(bucket["sightings"].combine_chunks())[0].view(_SIGHTING)
        order = np.argsort(occurrences["anchor"])
        duplicates = occurrences[
            order[~is_singleton_run(mark_run_starts(occurrences["anchor"][order]))]
        ]
        return pa.table({name: duplicates[name].copy() for name in ("doc_id", "start")})

    return materialize(
        texts.select("doc_id", "text")
        .mapInArrow(emit_occurrences, "bucket BIGINT, sightings BINARY")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "doc_id BIGINT, start INT")
        .groupBy("doc_id")
        .agg(collect_set("start").alias("starts"))
    )
