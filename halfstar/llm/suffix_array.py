"""Task-local suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from halfstar.llm.arrays import sliding_uint64, is_singleton_run, mark_run_starts

_PREFIX_BYTES = 7
_BATCH_SIZE = 16_384


def sort_suffixes(
    data: np.ndarray, depth: int, batch_size: int = _BATCH_SIZE
) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes.

    Suffixes are bucketed by their first ``_PREFIX_BYTES`` bytes, and each has a pointer to its
    bucket. A bucket with a known common prefix of ``d`` bytes is split by sorting on the pointers of
    the suffixes ``d`` bytes later, and its sub-buckets are refined in turn. Pointers are updated
    immediately, so a bucket that references refined buckets gains their full depth in one step.
    Buckets are processed in batches of about ``batch_size`` suffixes, with one vectorized sort per
    refinement step.
    """
    n = len(data)
    # The last byte holds the q-gram's length, so a short suffix sorts before its extensions.
    qgrams = sliding_uint64(data) >> np.uint64(8) << np.uint64(8)
    qgrams |= np.minimum(np.arange(n, 0, -1), _PREFIX_BYTES).view(np.uint64)
    suffix_array = np.argsort(qgrams)
    is_bucket_start = mark_run_starts(qgrams[suffix_array])
    # A bucket is identified by its first index in the suffix array. The empty suffix sorts first.
    bucket_pointers = np.full(n + 1, -1, np.int32)
    bucket_pointers[suffix_array] = np.maximum.accumulate(
        np.where(is_bucket_start, np.arange(n, dtype=np.int32), 0)
    )
    prefix_lengths = np.full(n + 1, _PREFIX_BYTES, np.int32)

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        """Split the buckets at ``indices`` once and return the indices that need more refinement."""
        suffixes = suffix_array[indices]
        bucket = bucket_pointers[suffixes]
        offset = prefix_lengths[bucket]
        next_bucket = bucket_pointers[suffixes + offset]
        keys = bucket.astype(np.int64) * (n + 1) + next_bucket
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        new_lengths = np.minimum(offset + prefix_lengths[next_bucket[order]], depth)
        is_split = mark_run_starts(keys[order])
        suffix_array[indices] = suffixes
        bucket_pointers[suffixes] = np.maximum.accumulate(
            np.where(is_split, indices, 0)
        )
        prefix_lengths[indices] = new_lengths
        return indices[~is_singleton_run(is_split) & (new_lengths < depth)]

    unsorted = np.flatnonzero(~is_singleton_run(is_bucket_start))
    bucket_starts = np.flatnonzero(is_bucket_start[unsorted])
    for indices in np.split(
        unsorted, bucket_starts[mark_run_starts(bucket_starts // batch_size)]
    ):
        while len(indices):
            indices = refine_buckets(indices)
    return suffix_array


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical windows of ``length`` bytes that begin at the offsets marked by ``is_start``.

    Returns the offsets in suffix order and a mask marking the first offset of each group.
    """
    suffix_array = sort_suffixes(data, length)
    starts = suffix_array[is_start[suffix_array]]
    windows = np.ndarray(max(len(data) - length + 1, 0), f"S{length}", data, strides=1)
    return starts, mark_run_starts(windows[starts])
