"""Bin packing by bin completion (Korf, 2002): branch and bound that fills one bin at a time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack ``sizes`` into the fewest bins found within ``max_steps`` search steps.

    The result is optimal if the search finishes before the limit. Best-fit decreasing provides the
    initial incumbent, so the result is always a complete packing and never worse than that one.
    A branch is pruned once its wasted space rules out using fewer bins than the incumbent.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity, max_steps)
    branches, path, waste = [], [], 0
    while len(best) > min_bins and remaining.steps_left > 0:
        slack = (len(best) - 1) * capacity - total_size - waste
        if len(branches) == len(path):
            branches.append(remaining.fillings(slack))
        completion = next(branches[-1], None)
        if completion and capacity - sum(completion) <= slack:
            path.append(completion)
            waste += capacity - sum(completion)
            remaining.take(completion)
            if remaining.sizes:
                continue
            best = list(path)
        else:
            branches.pop()
        if not path:
            break
        waste -= capacity - sum(path[-1])
        remaining.put_back(path.pop())
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, into the fullest bin that can fit it."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(residuals, (size, 0))
        if best_fit_index == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit_index)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the number of bins.

    The bound covers the total size plus the unavoidable waste in bins that hold a large item.
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = fitting_total = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            fitting_total += small_sizes.pop()
        waste += max(residual - fitting_total, 0)
        fitting_total = max(fitting_total - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """Multiset of unpacked item sizes. Subset sums are integer bitsets where bit s marks sum s."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self._present = sum(1 << size for size in self.sizes)

    def take(self, completion: list[int]) -> None:
        for size in completion:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._present ^= 1 << size

    def put_back(self, completion: list[int]) -> None:
        for size in completion:
            if not self.counts[size]:
                insort(self.sizes, size)
                self._present ^= 1 << size
            self.counts[size] += 1

    def fillings(self, slack: int) -> Iterator[list[int]]:
        """Yield undominated completions of the largest item's bin, fullest first.

        Each completion wastes at most ``slack``.
        """
        largest = self.sizes[-1]
        residual = self.capacity - largest
        subset_sums = self._reach(residual)
        for waste in range(min(slack, residual) + 1):
            for completion in self._exact_fillings(
                largest, residual - waste, subset_sums
            ):
                if not self._dominated(completion, waste):
                    yield completion

    def _reach(self, max_sum: int) -> list[int]:
        """Return bitsets where entry i has the subset sums of the i smallest distinct sizes.

        Sums are limited to ``max_sum``. The list ends once larger sizes cannot add new sums.
        """
        subset_sums, mask = [1], (2 << max_sum) - 1
        for size in self.sizes:
            sums = subset_sums[-1]
            if sums >> size == mask >> size:
                break
            for _ in range(min(self.counts[size], max_sum // size)):
                sums |= sums << size & mask
            subset_sums.append(sums)
        self.steps_left -= len(subset_sums)
        return subset_sums

    def _exact_fillings(
        self, largest: int, target: int, subset_sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield ``largest`` plus each subset of other items summing to ``target``, larger first."""
        stack = [([largest], target, len(self.sizes))]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            completion, residual, n_candidates = stack.pop()
            n_candidates = min(n_candidates, bisect_right(self.sizes, residual))
            if not residual:
                yield completion
            elif (
                subset_sums[min(n_candidates, len(subset_sums) - 1)] >> residual & 1
                and n_candidates
            ):
                size = self.sizes[n_candidates - 1]
                stack.append((completion, residual, n_candidates - 1))
                if completion.count(size) < self.counts[size]:
                    stack.append(([*completion, size], residual - size, n_candidates))

    def _dominated(self, completion: list[int], waste: int) -> bool:
        """Check whether an unused item could join the bin or replace items of no greater total."""
        exhausted = (
            size
            for size, count in Counter(completion).items()
            if count == self.counts[size]
        )
        unused_sizes = self._present - sum(1 << size for size in exhausted)
        subset_sums = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        dominating_sizes = multi_item_sums
        for extra in range(1, waste + 1):
            dominating_sizes |= (subset_sums | 1) << extra
        return bool(dominating_sizes & unused_sizes)
