"""NumPy and Arrow idioms that the operators use inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each element that differs from the one before, and the first."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def is_singleton_run(starts: np.ndarray) -> np.ndarray:
    """Given :func:`run_starts`, marks the runs of a single element."""
    return starts & np.roll(starts, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of pieces laid end to end: the number of its piece and its place in it."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Marks the places below ``n`` that lie in any of these spans, which may overlap."""
    order = np.argsort(starts)
    reach = np.maximum.accumulate(ends[order])
    opens = np.maximum(starts[order], np.append(0, reach[:-1]))
    edges = np.minimum(np.column_stack([opens, reach]).ravel(), n)
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=n)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to less than ``limit`` plus their last element."""
    cuts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and their :func:`offsets_of`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array with the bytes of the elements of ``data`` between consecutive offsets."""
    buffers = [
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return values.cast(pa.binary())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the next eight bytes as a big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
