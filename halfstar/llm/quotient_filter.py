"""Counting quotient filters (Pandey et al., 2017) for exact, compact counts of word-id n-grams.

An n-gram's ids are packed into a *key*, and an invertible hash distributes the keys uniformly. The
leading bits of a key identify its *range*, with one filter per range. The next bits, the
*quotient*, are recorded only in a bit vector. All remaining bits are stored as the *remainder*, so
there are no collisions and every n-gram can be recovered. A filter is built once from sorted keys,
so it needs no empty slots. It also decodes in key order, so merging filters is a sorted merge.

Serialized layout of a filter::

    header      the number of slots and the counter width
    occupieds   one bit per quotient: set if any key has that quotient
    runends     one bit per slot: set if it is the last slot of its quotient
    repeated    one bit per slot: set if it has a counter; keys with a count of 1 need none
    remainders  one per slot
    counters    one per repeated slot
"""

import io
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import HASH_MULTIPLIER, mark_run_starts, mix64

_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
# Ensures that keys have enough bits to address all ranges, even with a small vocabulary.
_MIN_HEAD_BITS = 32
_HEADER = "<IB"


class KeyCounts(NamedTuple):
    """Distinct ``keys`` in ascending order, one per column, and their ``counts``.

    The first row of ``keys``, the *head*, packs as many ids as fit into 64 bits. Each remaining id
    is stored in its own *tail* row.
    """

    keys: np.ndarray
    counts: np.ndarray


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.any([mark_run_starts(row) for row in keys], axis=0))


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Count the occurrences of each distinct key."""
    keys = np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys[::-1])]
    run_starts = _first_occurrence_indices(keys)
    return KeyCounts(
        keys.take(run_starts, axis=1), np.diff(run_starts, append=keys.shape[1])
    )


def merge(filters: Iterable[KeyCounts]) -> KeyCounts:
    """Sum the counts of one or more filters. The stable sort only has to merge presorted runs."""
    keys, counts = (
        np.concatenate(field, axis=-1) for field in zip(*filters, strict=True)
    )
    order = np.lexsort(keys[::-1])
    keys = keys.take(order, axis=1)
    run_starts = _first_occurrence_indices(keys)
    return KeyCounts(
        keys.take(run_starts, axis=1), np.add.reduceat(counts[order], run_starts)
    )


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64(2**bits - 1)


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)


def _pack_uints(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(bits)]
        .tobytes()
    )


def _unpack_uints(stream: io.BytesIO, n: int, bits: int) -> np.ndarray:
    width = _bits_to_bytes(bits)
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(stream.read(n * width), np.uint8).reshape(
        n, width
    )
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class FilterLayout:
    """Filter layout for n-grams of ``size`` ids, ``id_bits`` each, in ``2 ** range_bits`` ranges."""

    size: int
    id_bits: int
    range_bits: int

    @property
    def _head_ids(self) -> int:
        return min(self.size, 64 // self.id_bits)

    @property
    def _head_bits(self) -> int:
        return max(self._head_ids * self.id_bits, _MIN_HEAD_BITS)

    def _folded(self, heads: np.ndarray) -> np.ndarray:
        """XOR the upper half of the bits into the lower half. This is its own inverse."""
        return heads ^ heads >> np.uint64((self._head_bits + 1) // 2)

    def _masked(self, heads: np.ndarray, tails: Sequence[np.ndarray]) -> np.ndarray:
        """XOR a hash of the tail ids into the heads. This is its own inverse."""
        mask = np.zeros(1, np.uint64)
        for ids in tails:
            mask = mix64(mask + ids)
        return heads ^ _low_bits(mask, self._head_bits)

    def keys(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the keys of n-grams, given as one array of uint64 ids per position."""
        heads, tails = ngrams[0], ngrams[self._head_ids :]
        for ids in ngrams[1 : self._head_ids]:
            heads = heads << np.uint64(self.id_bits) | ids
        heads = self._masked(heads, tails)
        for _ in range(2):
            heads = self._folded(_low_bits(heads * HASH_MULTIPLIER, self._head_bits))
        return np.stack([heads, *tails])

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Recover n-grams from their keys. This is the inverse of :meth:`keys`."""
        heads, *tails = keys
        for _ in range(2):
            heads = _low_bits(
                self._folded(heads) * _INVERSE_MULTIPLIER, self._head_bits
            )
        heads = self._masked(heads, tails)
        shifts = np.arange(self._head_ids, dtype=np.uint64)[::-1] * np.uint64(
            self.id_bits
        )
        return np.stack(
            [*(_low_bits(heads >> shift, self.id_bits) for shift in shifts), *tails]
        )

    def _widths(self, n_slots: int) -> tuple[int, int]:
        """Return the quotient and remainder bit widths, sized for about one quotient per slot."""
        available_bits = self._head_bits - self.range_bits
        quotient_bits = min(n_slots.bit_length(), available_bits)
        return quotient_bits, available_bits - quotient_bits

    def encode(self, entries: KeyCounts) -> Iterator[tuple[int, bytes]]:
        """Yield the range id and serialized filter for each non-empty range."""
        range_ids = entries.keys[0] >> np.uint64(self._head_bits - self.range_bits)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(range_ids)), len(range_ids)]
        ):
            yield int(range_ids[start]), self._filter(
                *(field[..., start:end] for field in entries)
            )

    def _filter(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        heads, *tails = keys
        quotient_bits, remainder_bits = self._widths(len(counts))
        quotients = _low_bits(heads >> np.uint64(remainder_bits), quotient_bits)
        occupieds = np.zeros(2**quotient_bits, bool)
        occupieds[quotients] = True
        runends = np.append(quotients[:-1] != quotients[1:], True)
        repeated = counts > 1
        counter_bits = int(counts.max()).bit_length()
        fields = [
            struct.pack(_HEADER, len(counts), counter_bits),
            np.packbits(np.concatenate([occupieds, runends, repeated])).tobytes(),
            _pack_uints(_low_bits(heads, remainder_bits), remainder_bits),
            *(_pack_uints(ids, self.id_bits) for ids in tails),
            _pack_uints(counts[repeated], counter_bits),
        ]
        return b"".join(fields)

    def decode(self, range_id: int, payload: bytes) -> KeyCounts:
        """Deserialize the filter for the given range into its keys and counts."""
        stream = io.BytesIO(payload)
        n_slots, counter_bits = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        quotient_bits, remainder_bits = self._widths(n_slots)
        n_flags = 2**quotient_bits + 2 * n_slots
        flags = np.frombuffer(stream.read(_bits_to_bytes(n_flags)), np.uint8)
        flags = np.unpackbits(flags, count=n_flags).view(bool)
        occupieds, (runends, repeated) = flags[: -2 * n_slots], flags[
            -2 * n_slots :
        ].reshape(2, -1)

        # Rank and select: a slot after r run ends belongs to the r-th occupied quotient.
        quotients = np.flatnonzero(occupieds)[np.cumsum(runends) - runends].astype(
            np.uint64
        )
        heads = (np.uint64(range_id << quotient_bits) | quotients) << np.uint64(
            remainder_bits
        )
        heads |= _unpack_uints(stream, n_slots, remainder_bits)
        n_tails = self.size - self._head_ids
        tails = [_unpack_uints(stream, n_slots, self.id_bits) for _ in range(n_tails)]
        counts = np.ones(n_slots, np.int64)
        counts[repeated] = _unpack_uints(
            stream, np.count_nonzero(repeated), counter_bits
        )
        return KeyCounts(np.stack([heads, *tails]), counts)
