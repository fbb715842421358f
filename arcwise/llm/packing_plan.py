"""Bin packing on a length histogram using large-item matching and best-fit decreasing.

Items of equal length are interchangeable, as are identically filled bins. Both are processed in
bulk, so the size of a plan depends on the capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `per_bin` items of `length` to each of `bins` consecutive bins at `offset`."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (`gap`)."""

    gap: int
    first_bin: int
    bins: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack items, given as a count per length, into bins of size `capacity`.

    A bin holds at most two items longer than a third of its capacity, so those are paired first:
    the longest item with the longest one that still fits. The remaining items are placed by
    best-fit decreasing, each into the bin with the least remaining capacity that can hold it.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    packer = _Packer(capacity)
    packer.match_large(
        {size: count for size, count in histogram.items() if 3 * size > capacity}
    )
    for length in sorted(histogram, reverse=True):
        if 3 * length <= capacity:
            packer.fit_best(length, histogram[length])
    return packer.placements


class _Packer:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._bins_used = 0
        self._runs: list[_BinRange] = []

    def match_large(self, counts: dict[int, int]) -> None:
        while lengths := sorted(length for length, count in counts.items() if count):
            longest = lengths[-1] if counts[lengths[-1]] > 1 else lengths.pop()
            num_fitting = bisect_right(lengths, self._capacity - longest)
            bin_items = [longest, *lengths[:num_fitting][-1:]]
            bin_range = self._open(
                min(counts[length] // bin_items.count(length) for length in bin_items)
            )
            for length in bin_items:
                counts[length] -= bin_range.bins
                bin_range = self._put(bin_range, length, 1)
            self._offer(bin_range)

    def fit_best(self, length: int, count: int) -> None:
        while count:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                bin_range = self._runs.pop(best_fit_index)
            else:
                bin_range = self._open(max(count // (self._capacity // length), 1))
            # Once a bin receives an item, it stays the best fit until no more of this length fit.
            per_bin = min(bin_range.gap // length, count)
            num_bins = min(bin_range.bins, count // per_bin)
            self._offer(self._put(bin_range._replace(bins=num_bins), length, per_bin))
            self._offer(
                _BinRange(
                    bin_range.gap,
                    bin_range.first_bin + num_bins,
                    bin_range.bins - num_bins,
                )
            )
            count -= num_bins * per_bin

    def _open(self, num_bins: int) -> _BinRange:
        self._bins_used += num_bins
        return _BinRange(self._capacity, self._bins_used - num_bins, num_bins)

    def _put(self, bin_range: _BinRange, length: int, per_bin: int) -> _BinRange:
        offset = self._capacity - bin_range.gap
        self.placements.append(
            Placement(length, bin_range.first_bin, bin_range.bins, per_bin, offset)
        )
        return bin_range._replace(gap=bin_range.gap - length * per_bin)

    def _offer(self, bin_range: _BinRange) -> None:
        if bin_range.gap and bin_range.bins:
            insort(self._runs, bin_range)
