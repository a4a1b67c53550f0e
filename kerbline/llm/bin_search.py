"""Bin packing within a single task: best-fit decreasing, followed by a swap-based local search.

A bin is a list of item sizes, and its load is their sum. The search maximizes the sum of squared loads,
which shifts items into fuller bins until the least loaded ones are empty and can be dropped.
"""

import bisect
import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

Bin = list[int]
Items = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin with the least free space that still fits it."""
    bins, bins_by_free_space = [], []
    for size in sorted(sizes, reverse=True):
        pos = bisect.bisect_left(bins_by_free_space, (size, 0))
        free_space, bin_id = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        bisect.insort(bins_by_free_space, (free_space - size, bin_id))
    return bins


def _item_singles_and_pairs(items: Bin) -> Iterator[Items]:
    counts = Counter(items)
    yield from ((size,) for size in counts)
    yield from ((size, size) for size, count in counts.items() if count > 1)
    yield from combinations(counts, 2)


class _SwapCandidateIndex:
    """Index of swap candidates in underfull bins, keyed by item count and total size.

    Moving a net size ``delta`` between two bins increases the sum of squared loads by ``2 * delta`` times
    the difference in their residual loads (excluding the swapped items). For each key, only the donor
    with the smallest residual load therefore needs to be considered.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._heaps = defaultdict(list)
        self._least_kept = np.full((3, capacity + 1), capacity)
        self._versions = [0] * len(bins)
        for bin_id in range(len(bins)):
            self.add(bin_id)

    def add(self, bin_id: int) -> None:
        load = sum(self._bins[bin_id])
        if load < self._capacity:
            for items in _item_singles_and_pairs(self._bins[bin_id]):
                key = len(items), sum(items)
                heapq.heappush(
                    self._heaps[key],
                    (load - key[1], bin_id, self._versions[bin_id], items),
                )
                self._least_kept[key] = self._heaps[key][0][0]

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1
        for items in _item_singles_and_pairs(self._bins[bin_id]):
            key = len(items), sum(items)
            heap = self._heaps[key]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heapq.heappop(heap)
            self._least_kept[key] = heap[0][0] if heap else self._capacity

    def best_for(self, receiver: Bin) -> tuple[int, Items, Items] | None:
        """Return the highest-gain swap as (donor ID, incoming items, outgoing items), or ``None``."""
        load = sum(receiver)
        best_gain = 0
        best_swap = None
        deltas = np.arange(1, self._capacity - load + 1)
        for outgoing in [(), *_item_singles_and_pairs(receiver)] if len(deltas) else []:
            out_size = sum(outgoing)
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                gains = deltas * (
                    load
                    - out_size
                    - self._least_kept[count, out_size + 1 : out_size + 1 + len(deltas)]
                )
                best_index = int(gains.argmax())
                if gains[best_index] > best_gain:
                    _, donor_id, _, incoming = self._heaps[
                        count, out_size + 1 + best_index
                    ][0]
                    best_gain = gains[best_index]
                    best_swap = (donor_id, incoming, outgoing)
        return best_swap


def _move_items(items: Items, source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply improving swaps to each underfull bin until it has none left. Return whether any were applied."""
    candidates = _SwapCandidateIndex(bins, capacity)
    improved = False
    for receiver_id, receiver in enumerate(bins):
        if not 0 < sum(receiver) < capacity:
            continue
        candidates.withdraw(receiver_id)
        while swap := candidates.best_for(receiver):
            donor_id, incoming, outgoing = swap
            candidates.withdraw(donor_id)
            _move_items(incoming, bins[donor_id], receiver)
            _move_items(outgoing, receiver, bins[donor_id])
            candidates.add(donor_id)
            improved = True
        candidates.add(receiver_id)
    return improved


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Improve a packing with item moves and one-for-one or two-for-one swaps between underfull bins.

    Every step increases the sum of squared loads, so the search always terminates. It stops when no
    improving swap remains or the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    volume_bound = -(-sum(map(sum, bins)) // capacity)
    large_item_bound = sum(2 * size > capacity for items in bins for size in items)
    while len(bins) > max(volume_bound, large_item_bound):
        bins.sort(key=sum, reverse=True)
        if not _run_swap_pass(bins, capacity):
            break
        bins = [items for items in bins if items]
    return bins
