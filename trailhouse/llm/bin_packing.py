"""Bin packing for a bounded number of items: best-fit decreasing, refined by local search.

A bin is represented as a sorted tuple of item lengths. Its load is the sum of those lengths.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

Bin = tuple[int, ...]

# Maps the number of outgoing items in a swap to the allowed numbers of incoming items.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that has room for it."""
    bins_by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    space_mask = (
        1 << capacity
    )  # Bit r: some bin has exactly r free. A new bin is always available.
    for length in sorted(lengths, reverse=True):
        fit_mask = space_mask >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        items = [] if free_space == capacity else bins_by_space[free_space].pop()
        if items and not bins_by_space[free_space]:
            space_mask ^= 1 << free_space
        items.append(length)
        bins_by_space[free_space - length].append(items)
        space_mask |= 1 << (free_space - length)
    return [tuple(reversed(items)) for bins in bins_by_space for items in bins]


def improve_packing(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Apply moves and 1-for-1 or 2-for-1 swaps while they increase the sum of squared loads.

    This shifts load from emptier bins to fuller ones, and bins that become empty are dropped. At a
    local optimum, load-neutral swaps give underfull bins smaller items to enable further moves. The
    search stops when that does not help either, or when the bin count reaches its lower bound.
    """
    bins = list(bins)
    min_bins = bin_count_lower_bound(
        [length for items in bins for length in items], capacity
    )
    while True:
        bins = _run_local_search(bins, capacity, min_bins)
        if len(bins) <= min_bins or not _swap_for_smaller_items(bins, capacity):
            return bins


def _run_local_search(bins: list[Bin], capacity: int, min_bins: int) -> list[Bin]:
    """Apply improving swaps until none remain or the bin count reaches ``min_bins``.

    In each sweep a bin takes only from earlier bins, so two opposite sweeps cover all pairs.
    """
    full_bins = []
    fullest_first = False
    idle_sweeps = 0
    while idle_sweeps < 2 and len(full_bins) + len(bins) > min_bins:
        full_bins += [items for items in bins if sum(items) == capacity]
        bins = [items for items in bins if sum(items) < capacity]
        bins.sort(key=lambda items: (sum(items), items), reverse=fullest_first)
        n_swaps = sum(map(_SwapIndex(bins, capacity).serve, range(len(bins))))
        bins = [items for items in bins if items]
        fullest_first = not fullest_first
        idle_sweeps = 0 if n_swaps else idle_sweeps + 1
    return full_bins + bins


def _swap_for_smaller_items(bins: list[Bin], capacity: int) -> bool:
    """Swap single items in underfull bins for pairs of the same total length from full bins.

    Modifies ``bins`` in place and returns whether any swap was made.
    """
    pairs_by_length = defaultdict(list)
    for bin_idx, items in enumerate(bins):
        if len(items) > 2 and sum(items) == capacity:
            for subset in _parts(items):
                if len(subset) == 2:
                    pairs_by_length[sum(subset)].append((bin_idx, items, subset))
    changed = False
    for bin_idx, items in enumerate(bins):
        for item in items if sum(items) < capacity else ():
            while pairs_by_length[item]:
                other_idx, other_items, subset = pairs_by_length[item].pop()
                if bins[other_idx] is other_items:
                    bins[other_idx] = _replace_items(other_items, subset, (item,))
                    bins[bin_idx] = _replace_items(bins[bin_idx], (item,), subset)
                    changed = True
                    break
    return changed


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Compute the L2 lower bound of Martello and Toth (1990) on the number of bins.

    For any ``k`` up to half the capacity, items shorter than ``k`` can be ignored. An item that
    leaves less than ``k`` free then occupies a whole bin.
    """
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    cum_counts = counts.cumsum()
    cum_lengths = (counts * np.arange(capacity + 1)).cumsum()
    k = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_space = (len(lengths) - cum_counts[capacity - k]) * capacity
    required_space = large_item_space + cum_lengths[capacity - k] - cum_lengths[k - 1]
    return max(
        math.ceil(required_space.max() / capacity),
        len(lengths) - cum_counts[capacity // 2],
    )


class _SwapIndex:
    """Index of swap candidates from underfull bins, keyed by item count and total length.

    Let ``a`` and ``b`` be the loads of two bins excluding the swapped items. If the first gains
    ``d`` from the second, the sum of squared loads grows by ``2 * d * (a - b)``. The best candidate
    for a key is therefore the one with the smallest remaining load.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._offers: dict[tuple[int, int], list] = defaultdict(list)
        self._least_kept = np.full((3, capacity + 1), capacity)
        self._growths = np.arange(1, capacity + 1)

    def serve(self, bin_idx: int) -> int:
        """Apply all improving swaps for a bin, add it to the index, and return the swap count."""
        n_swaps = 0
        while best_swap := max(self._exchanges(self._bins[bin_idx]), default=None):
            _, outgoing, key = best_swap
            _, other_idx, other_items, incoming = self._offers[key][0]
            self._bins[bin_idx] = _replace_items(
                self._bins[bin_idx], outgoing, incoming
            )
            self._bins[other_idx] = _replace_items(other_items, incoming, outgoing)
            for subset in _parts(other_items):
                self._refresh((len(subset), sum(subset)))
            self._offer(other_idx)
            n_swaps += 1
        self._offer(bin_idx)
        return n_swaps

    def _exchanges(self, items: Bin) -> Iterator[tuple[int, Bin, tuple[int, int]]]:
        """Yield ``(gain, outgoing items, candidate key)`` for each subset's best improving swap."""
        free_space = self._capacity - sum(items)
        for outgoing in [(), *_parts(items)] if free_space else []:
            length = sum(outgoing)
            remaining_load = self._capacity - free_space - length
            for n_incoming in _SWAP_SIZES[len(outgoing)] if remaining_load else ():
                other_loads = self._least_kept[
                    n_incoming, length + 1 : length + free_space + 1
                ]
                gains = (remaining_load - other_loads) * self._growths[:free_space]
                best_idx = int(gains.argmax())
                if gains[best_idx] > 0:
                    yield gains[best_idx], outgoing, (n_incoming, length + 1 + best_idx)

    def _offer(self, bin_idx: int) -> None:
        items = self._bins[bin_idx]
        load = sum(items)
        for subset in _parts(items) if load < self._capacity else []:
            key = len(subset), sum(subset)
            heapq.heappush(self._offers[key], (load - key[1], bin_idx, items, subset))
            self._least_kept[key] = self._offers[key][0][0]

    def _refresh(self, key: tuple[int, int]) -> None:
        """Pop stale candidates, whose bins changed after indexing, from the top of the heap."""
        heap = self._offers[key]
        while heap and self._bins[heap[0][1]] is not heap[0][2]:
            heapq.heappop(heap)
        self._least_kept[key] = heap[0][0] if heap else self._capacity


def _parts(items: Bin) -> list[Bin]:
    """Return the distinct one- and two-item subsets of a bin."""
    at_most_twice = [
        *items[:2],
        *(item for item, prev in zip(items[2:], items) if item != prev),
    ]
    return list(
        dict.fromkeys(
            [*combinations(at_most_twice, 1), *combinations(at_most_twice, 2)]
        )
    )


def _replace_items(items: Bin, outgoing: Bin, incoming: Bin) -> Bin:
    result = [*items, *incoming]
    for item in outgoing:
        result.remove(item)
    return tuple(sorted(result))
