"""Find the runs in a sequence using string synchronizing sets (Kempa and Kociumaka, 2019).

A *run* is a maximal substring that repeats its smallest *period* at least ``MIN_REPEATS`` times. At
*scale* t, a *window* has t symbols and a *context* has 2t. A position is *synchronizing* if, among
the windows in its context that are not highly periodic, the first or the last has the minimum hash.
This depends only on the context, so a run with a period from t + 1 to 2t has such a position in its
first period, and the next one with an equal context is exactly one period later. About 2/t of the
positions are synchronizing, so the total sorted across all scales is less than the sequence length.

Highly periodic regions have no synchronizing positions. The smallest periods are therefore found by
direct comparison, and each scale derives its highly periodic regions from the runs already found.
Hashes only generate candidate periods; run boundaries are determined by comparing the symbols.
"""

import numpy as np

from halfstar.llm.arrays import (
    HASH_MULTIPLIER,
    span_coverage_mask,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
)

MIN_REPEATS = 4

_FIRST_SCALE = 8
_UNRANKED = np.iinfo(np.uint32).max


def _filter_by_min_repeats(
    starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return np.stack([starts, lengths, periods])[:, lengths >= MIN_REPEATS * periods]


def _find_short_period_runs(symbols: np.ndarray) -> np.ndarray:
    """Return runs with periods up to ``_FIRST_SCALE`` as three rows: start, length and period."""
    runs_by_period = []
    for period in range(1, _FIRST_SCALE + 1):
        matches = np.flatnonzero(symbols[:-period] == symbols[period:])
        run_starts = np.flatnonzero(mark_run_starts(matches - np.arange(len(matches))))
        lengths = np.diff(run_starts, append=len(matches)) + period
        runs_by_period.append(
            _filter_by_min_repeats(
                matches[run_starts], lengths, np.full(len(run_starts), period)
            )
        )
    runs = np.concatenate(runs_by_period, axis=1)
    # Deduplicate by start and length, since multiples of a period find the same run.
    return runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]


def synchronizing_positions(
    window_hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Compute the synchronizing set from the window hashes and the runs with smaller periods."""
    starts, lengths, _ = runs[:, (MIN_REPEATS * runs[2] <= scale) & (runs[1] >= scale)]
    ranks = (window_hashes >> np.uint64(33)).astype(np.uint32)
    ranks[span_coverage_mask(starts, starts + lengths - scale + 1, len(ranks))] = (
        _UNRANKED
    )
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _UNRANKED)
    )


def _find_run_candidates(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> np.ndarray:
    """Return each repetition's first pair of equal contexts as two rows: position and period."""
    positions = positions[np.argsort(context_hashes[positions], kind="stable")]
    gaps = np.diff(positions)
    is_pair = (
        ~mark_run_starts(context_hashes[positions])[1:]
        & (scale < gaps)
        & (gaps <= 2 * scale)
    )
    pairs = np.stack([positions[:-1][is_pair], gaps[is_pair]])
    starts, periods = pairs = pairs[:, np.lexsort(pairs)]
    return pairs[:, mark_run_starts(periods) | (np.diff(starts, prepend=0) > periods)]


def _periodic_match_lengths(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray, step: int
) -> np.ndarray:
    """Count the consecutive steps from each start where a symbol equals the one a period later."""
    lengths = np.zeros_like(starts)
    active = np.arange(len(starts))
    width = _FIRST_SCALE
    while len(active):
        indices = (starts + step * lengths)[active, None] + step * np.arange(width)
        shifted_indices = indices + periods[active, None]
        is_match = symbols.take(indices, mode="clip") == symbols.take(
            shifted_indices, mode="clip"
        )
        all_match = is_match.all(axis=1)
        lengths[active] += np.where(all_match, width, is_match.argmin(axis=1))
        active, width = active[all_match], 2 * width
    return lengths


def _find_runs_in_batch(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Find runs in sequences sorted by descending ``lengths`` and delimited by unique separators."""
    runs = _find_short_period_runs(symbols)
    ends = lengths_to_offsets(lengths + 1)
    window_hashes = mix64(symbols.astype(np.uint64) + HASH_MULTIPLIER)
    scale = 1
    # Trailing sequences are dropped once they are too short for the current scale's periods.
    while num_active := np.count_nonzero(
        lengths > MIN_REPEATS * max(scale, _FIRST_SCALE)
    ):
        window_hashes = window_hashes[: ends[num_active]]
        context_hashes = mix64(
            window_hashes[:-scale] * HASH_MULTIPLIER + window_hashes[scale:]
        )
        if scale >= _FIRST_SCALE:
            positions = synchronizing_positions(window_hashes, scale, runs)
            starts, periods = _find_run_candidates(positions, context_hashes, scale)
            starts = starts - _periodic_match_lengths(symbols, starts - 1, periods, -1)
            run_lengths = _periodic_match_lengths(symbols, starts, periods, 1) + periods
            runs = np.concatenate(
                [runs, _filter_by_min_repeats(starts, run_lengths, periods)], axis=1
            )
        window_hashes, scale = context_hashes, 2 * scale
    return runs


def find_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the runs in each sequence of non-negative ``symbols`` between consecutive ``offsets``.

    Returns three rows: start, length and period. Runs are sorted by start, then period.
    """
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths)
    packed_starts = lengths_to_offsets(lengths[length_order] + 1)[:-1] + 1
    shifts = np.empty_like(lengths)
    shifts[length_order] = packed_starts - offsets[length_order]
    packed = -1 - np.arange(len(symbols) + len(offsets), dtype=np.int32)
    packed[np.arange(len(symbols)) + np.repeat(shifts, lengths)] = symbols

    runs = _find_runs_in_batch(packed, lengths[length_order])
    runs[0] -= shifts[
        length_order[np.searchsorted(packed_starts, runs[0], "right") - 1]
    ]
    return runs[:, np.lexsort([runs[2], runs[0]])]
