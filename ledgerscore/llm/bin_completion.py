"""Bin packing for a bounded group of lengths, using bin completion (Korf, 2002 and 2003).

Best-fit decreasing gives the initial incumbent. A branch-and-bound search then fills one bin at a time,
starting from the largest remaining length. It tries only undominated completions and prunes a branch as
soon as its waste rules out a better packing. The result is optimal if the search finishes within its
step budget. Otherwise it is the best packing found, which is never worse than best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import filterfalse

import numpy as np

PackedBin = Sequence[int]

# The step budget grows by STEPS_PER_BIN at each new maximum search depth, capped at MAX_SAVED_STEPS.
STEPS_PER_BIN = 300
MAX_SAVED_STEPS = 30_000


def best_fit(lengths: Sequence[int], capacity: int) -> list[PackedBin]:
    """Pack with best-fit decreasing: put each length, largest first, into the fullest bin it fits in."""
    bins = []
    bins_by_space = [[] for _ in range(capacity + 1)]
    space_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            packed_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, packed_bin = capacity, []
            bins.append(packed_bin)
        packed_bin.append(length)
        bins_by_space[free_space - length].append(packed_bin)
        space_mask |= 1 << (free_space - length)
    return bins


def complete_bins(lengths: Sequence[int], capacity: int) -> list[PackedBin]:
    """Pack `lengths`, each from 1 to `capacity`, into the fewest bins found within the step budget."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    remaining = _RemainingLengths(lengths, capacity)
    lower_bound = -(-(total + remaining.unavoidable_waste()) // capacity)
    packing = []
    branches = [remaining.fillings()]
    waste = 0
    max_depth = 0
    while branches and len(best) > lower_bound and remaining.steps_left > 0:
        if len(packing) == len(branches):
            waste -= capacity - sum(packing[-1])
            remaining.put_back(packing.pop())
        max_waste = (len(best) - 1) * capacity - total
        packed_bin = next(branches[-1], None)
        if packed_bin is None or waste + capacity - sum(packed_bin) > max_waste:
            branches.pop()
            continue
        remaining.take(packed_bin)
        packing.append(packed_bin)
        waste += capacity - sum(packed_bin)
        if len(packing) > max_depth:
            max_depth, remaining.steps_left = len(packing), min(
                remaining.steps_left + STEPS_PER_BIN, MAX_SAVED_STEPS
            )
        if not remaining.lengths:
            best = list(packing)
        elif waste + remaining.unavoidable_waste() <= max_waste:
            branches.append(remaining.fillings())
    return best


class _RemainingLengths:
    """A multiset of the lengths not yet packed. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.capacity = capacity
        self.steps_left = MAX_SAVED_STEPS
        self.counts = [0] * (capacity + 1)
        self.lengths: list[int] = []
        self._present = 0
        self.put_back(lengths)

    def take(self, packed_bin: PackedBin) -> None:
        for length in packed_bin:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self._present ^= 1 << length

    def put_back(self, packed_bin: PackedBin) -> None:
        for length in packed_bin:
            if not self.counts[length]:
                insort(self.lengths, length)
                self._present ^= 1 << length
            self.counts[length] += 1

    def unavoidable_waste(self) -> int:
        """Return a lower bound on the unfillable space in bins holding a length over half the capacity."""
        if not self.lengths or 2 * self.lengths[-1] <= self.capacity:
            return 0
        counts = np.array(self.counts)
        gap_sizes = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                gap_sizes * (counts[self.capacity - gap_sizes] - counts[gap_sizes])
            ).max()
        )

    def fillings(self) -> Iterator[PackedBin]:
        """Yield the undominated completions of a bin containing the largest length, fullest first.

        Ties favour fewer, more evenly sized items, which saves the short lengths for the last bins.
        The remaining lengths must be restored to their initial state each time the generator resumes.
        """
        largest = self.lengths[-1]
        untried_sums = subset_sums = self._sums_up_to(self.capacity - largest)
        while untried_sums:
            target = untried_sums.bit_length() - 1
            untried_sums ^= 1 << target
            for count in range(-(-target // largest), target // self.lengths[0] + 1):
                completions = self._completions(
                    (largest,), len(self.lengths), target, count, subset_sums
                )
                yield from filterfalse(self._dominated, completions)

    def _sums_up_to(self, free_space: int) -> int:
        subset_sums, full_mask = 1, (2 << free_space) - 1
        for length in self.lengths:
            if length > free_space or subset_sums >> length == full_mask >> length:
                break
            copies = min(self.counts[length], free_space // length)
            group_size = 1
            while copies:
                group_size = min(group_size, copies)
                subset_sums |= (subset_sums << (group_size * length)) & full_mask
                copies = copies - group_size
                group_size = 2 * group_size
        return subset_sums

    def _completions(
        self, partial_bin: tuple, stop: int, target: int, count: int, subset_sums: int
    ) -> Iterator[PackedBin]:
        """Yield extensions of `partial_bin` by `count` items from `self.lengths[:stop]` that sum to `target`."""
        self.steps_left -= 1
        if not count:
            yield partial_bin
            return
        max_length = target - (count - 1) * self.lengths[0]
        start = bisect_left(self.lengths, -(-target // count))
        for index in range(start, bisect_right(self.lengths, max_length, hi=stop)):
            self.steps_left -= 1
            if self.steps_left <= 0:
                return
            length = self.lengths[index]
            for copies in range(
                min(self.counts[length] - partial_bin.count(length), count), 0, -1
            ):
                next_target = target - copies * length
                next_count = count - copies
                if (
                    0 <= next_target <= self._largest_sum(index, next_count)
                    and (subset_sums >> next_target) & 1
                ):
                    yield from self._completions(
                        partial_bin + (length,) * copies,
                        index,
                        next_target,
                        next_count,
                        subset_sums,
                    )

    def _largest_sum(self, stop: int, count: int) -> int:
        total = 0
        while stop and count:
            stop -= 1
            copies = min(count, self.counts[self.lengths[stop]])
            total = total + copies * self.lengths[stop]
            count = count - copies
        return total

    def _dominated(self, packed_bin: PackedBin) -> bool:
        """Return whether an excluded length could be added to the bin or replace items whose sum is no larger."""
        excluded_lengths = self._present
        single_item_sums = 0
        multi_item_sums = 0
        for length in set(packed_bin):
            if packed_bin.count(length) == self.counts[length]:
                excluded_lengths ^= 1 << length
        for length in packed_bin[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        replacements = multi_item_sums
        for increase in range(1, self.capacity - sum(packed_bin) + 1):
            replacements |= (multi_item_sums | single_item_sums | 1) << increase
        return bool(replacements & excluded_lengths)
