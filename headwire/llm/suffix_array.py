"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one task's text.

Only the suffixes at cover positions are ranked up front. All others are sorted one bucket at a
time, by at most ``PERIOD`` bytes. For any two positions, some shift below ``PERIOD`` moves both
onto cover positions, so a single rank comparison breaks a tie of any length.
"""

from collections.abc import Iterator

import numpy as np

from headwire.llm.arrays import sliding_uint64_view

# Every remainder modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 32
DIFFERENCE_COVER = (1, 2, 3, 4, 8, 12, 20)
BUCKET_SUFFIXES = 1 << 16

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SHIFTED_IN_COVER = _IN_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_SHIFTS = (
    (_SHIFTED_IN_COVER[:, None] & _SHIFTED_IN_COVER[None, :]).argmax(axis=2).ravel()
)


def _common_shift(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _SHIFTS[(left & (PERIOD - 1)) * PERIOD + (right & (PERIOD - 1))]


class _PartialOrder:
    """Partially sorted suffixes with unresolved ties.

    ``opens`` marks the start of each run of equal suffixes, and ``tied`` holds the indices that
    belong to runs with more than one suffix.
    """

    def __init__(self, suffixes: np.ndarray, words: np.ndarray):
        """Sort ``suffixes`` by their first ``PERIOD`` bytes."""
        self.suffixes = suffixes
        self.opens = np.zeros(len(suffixes) + 1, bool)
        self.opens[[0, -1]] = True
        self.tied = np.arange(len(suffixes))
        for offset in range(0, PERIOD, 8):
            self.refine(words[self.suffixes[self.tied] + offset].astype(np.uint64))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run by ``keys``, which has one key per index in ``tied``."""
        tied = self.tied
        is_run_start = self.opens[self.tied]
        key_differs = ~is_run_start[1:] & (keys[1:] != keys[:-1])
        if key_differs.any():
            run_ids = np.cumsum(is_run_start)
            needs_sort = np.zeros(run_ids[-1] + 1, bool)
            needs_sort[run_ids[1:][key_differs]] = True
            to_sort = np.flatnonzero(needs_sort[run_ids])
            by_key = to_sort[np.argsort(keys[to_sort])]
            order = by_key[
                np.sort(run_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
            ]
            indices, keys = tied[to_sort], keys[order]
            self.suffixes[indices] = self.suffixes[tied[order]]
            self.opens[indices[1:]] |= keys[1:] != keys[:-1]
        self.tied = tied[~(self.opens[tied] & self.opens[tied + 1])]


class SuffixSorter:
    """Sorts suffixes of ``data`` by at least their first ``depth`` bytes (8 or more)."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self.words = sliding_uint64_view(data, PERIOD)
        # Ranks by the first ``probe_bytes`` bytes only, kept for comparing prefixes.
        self.probe_ranks, self.probe_bytes = None, 0

        sample = np.add.outer(np.arange(0, len(data), PERIOD), DIFFERENCE_COVER).ravel()
        order = _PartialOrder(sample[sample < len(data)], self.words)
        prefix_len = PERIOD
        # Ranks past the end are negative and decreasing, so a suffix sorts before its extensions.
        self.ranks = -np.arange(1, len(data) + PERIOD + 1, dtype=np.int32)
        while True:
            self.ranks[order.suffixes] = np.cumsum(order.opens[:-1], dtype=np.int32)
            if prefix_len >= depth:
                break
            if PERIOD < prefix_len <= depth - PERIOD < 2 * prefix_len:
                self.probe_ranks = self.ranks.copy()
                self.probe_bytes = prefix_len
            ends = order.suffixes[order.tied] + prefix_len
            order.refine(
                np.where(ends < len(data), self.ranks.take(ends, mode="clip"), -ends)
            )
            prefix_len *= 2

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in order, bucketed by their first two bytes."""
        prefixes = (self.words[suffixes] >> 48).astype(np.uint16)
        prefix_to_bucket = np.cumsum(np.bincount(prefixes)) // bucket_size
        bucket_ids = prefix_to_bucket.astype(np.int32)[prefixes]
        for bucket_id in np.unique(prefix_to_bucket):
            yield self._sorted(suffixes[bucket_ids == bucket_id])

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Radix sort by ``PERIOD`` bytes, then quicksort all ties at once by the cover's ranks."""
        order = _PartialOrder(suffixes, self.words)
        while len(tied := order.tied):
            positions = order.suffixes[tied]
            run_starts = np.flatnonzero(order.opens[tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(positions[run_starts + run_lengths // 2], run_lengths)
            shift = _common_shift(positions, pivots)
            signs = np.sign(self.ranks[positions + shift] - self.ranks[pivots + shift])
            # Suffixes equal to the pivot get unique keys, between the smaller and larger suffixes.
            order.refine(np.where(signs == 0, positions, signs.astype(np.int64) << 40))
        return order.suffixes

    def equal_neighbours(self, bucket: np.ndarray) -> np.ndarray:
        """Return the indices in a sorted bucket whose suffix shares ``depth`` bytes with the next.

        Each suffix must be at least ``depth`` bytes long. Both ends of the prefix are compared as
        bytes, and the middle by rank.
        """
        indices = np.arange(len(bucket) - 1)
        last_offset = self.depth - 8
        if self.probe_bytes:
            final_probe = self.depth - self.probe_bytes - PERIOD
            probes = [*range(0, final_probe, self.probe_bytes - PERIOD), final_probe]
            offsets = [
                *range(last_offset, last_offset - PERIOD, -8),
                *range(0, PERIOD, 8),
            ]
        else:
            probes = []
            offsets = [last_offset, *range(0, last_offset, 8)]
        left, right = bucket[:-1], bucket[1:]
        for offset in offsets:
            if not (
                is_equal := self.words[left + offset] == self.words[right + offset]
            ).all():
                indices = indices[is_equal]
                left = left[is_equal]
                right = right[is_equal]
        for offset in probes:
            shift = offset + _common_shift(left + offset, right + offset)
            is_equal = self.probe_ranks[left + shift] == self.probe_ranks[right + shift]
            indices = indices[is_equal]
            left = left[is_equal]
            right = right[is_equal]
        return indices


def mark_repeated_positions(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``data`` of the ``positions`` that start duplicate substrings.

    Substrings are ``length`` bytes long, and only those starting at ``positions`` are compared.
    """
    sorter = SuffixSorter(data, length)
    is_repeated = np.zeros(len(data), bool)
    for bucket in sorter.sorted_buckets(positions):
        indices = sorter.equal_neighbours(bucket)
        is_repeated[bucket[indices]] = is_repeated[bucket[indices + 1]] = True
    return is_repeated
