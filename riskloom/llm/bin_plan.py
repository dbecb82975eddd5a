"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so a packing is a list of patterns with a bin count for each. Running
time and result size depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice

Pattern = tuple[int, ...]


class _SizeMultiset:
    """A multiset of item sizes."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {size: count for size, count in counts.items() if count}
        self.sizes = sorted(self.counts)

    def _spare(self, size: int, excluded: Pattern) -> int:
        return self.counts[size] - excluded.count(size)

    def largest(self, limit: int, excluded: Pattern) -> int:
        """Return the largest item of at most ``limit``, ignoring the ``excluded`` items, or 0 if there is none."""
        indices = reversed(range(bisect_right(self.sizes, limit)))
        return next(
            (
                self.sizes[index]
                for index in indices
                if self._spare(self.sizes[index], excluded)
            ),
            0,
        )

    def smallest(self, count: int, excluded: Pattern) -> list[int]:
        """Return up to ``count`` of the smallest items, ignoring the ``excluded`` items."""
        return list(
            islice(
                (
                    size
                    for size in self.sizes
                    for _ in range(self._spare(size, excluded))
                ),
                count,
            )
        )

    def remove(self, pattern: Pattern) -> int:
        """Remove as many copies of the pattern as possible and return the number removed."""
        required = Counter(pattern)
        num_copies = min(self.counts[size] // count for size, count in required.items())
        for size, count in required.items():
            self.counts[size] -= num_copies * count
            if not self.counts[size]:
                del self.counts[size]
                self.sizes.remove(size)
        return num_copies


def _find_dominant_pattern(
    items: _SizeMultiset, size: int, capacity: int
) -> Pattern | None:
    """Find a bin of up to three items that dominates every other bin containing an item of ``size``, or return None.

    A bin dominates another if the other's items can be grouped so that each group fits in the space of one of
    its own items. Some optimal packing then contains the dominant bin.
    """
    free_space = capacity - size
    second = items.largest(free_space, (size,))
    if not second:
        return (size,)
    if second == free_space:
        return size, second
    smallest = items.smallest(3, (size,))
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # At most two more items fit. A pair is dominated if both fit in the space of `second`, or one in that of `third`.
    third = items.largest(free_space - second, (size, second))
    for smaller in items.sizes[
        bisect_right(items.sizes, third) : bisect_right(items.sizes, free_space // 2)
    ]:
        larger = items.largest(free_space - smaller, (size, smaller))
        if larger >= smaller and smaller + larger > second:
            return None
    return (size, second, third) if third else (size, second)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining item counts.

    Implements the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing
    problem", 1990). Removing items preserves dominance, so each pattern is fixed as many times as possible.
    """
    items = _SizeMultiset(counts)
    fixed_bins = Counter()
    changed = True
    while changed:
        changed = False
        for size in items.sizes[::-1]:
            while size in items.counts and (
                pattern := _find_dominant_pattern(items, size, capacity)
            ):
                fixed_bins[pattern] += items.remove(pattern)
                changed = True
    return fixed_bins, items.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Place each item, largest first, in the fullest bin that fits it. Identical bins are filled in bulk."""
    bins: list[tuple[int, Pattern, int]] = []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (size,))
            free_space, pattern, num_bins = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            # A bin that receives an item remains the best fit, so keep filling it while items fit.
            items_per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * size,
                    pattern + (size,) * items_per_bin,
                    num_filled,
                ),
            )
            if pattern and num_filled < num_bins:
                insort(bins, (free_space, pattern, num_bins - num_filled))
            remaining -= num_filled * items_per_bin
    pattern_counts = Counter()
    for _, pattern, num_bins in bins:
        pattern_counts[pattern] += num_bins
    return pattern_counts


def plan_bins(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Fix the dominant bins, then pack the remaining items with best-fit decreasing."""
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"every size must lie between 1 and {capacity}")
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)
