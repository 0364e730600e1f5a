"""Bin packing using best-fit decreasing followed by local search.

Best-fit decreasing gives the initial solution. The search then applies single-item moves, one-for-one swaps and
two-for-one swaps between underfull bins whenever they increase the sum of squared loads. This makes heavy bins
heavier and light bins lighter, until some are empty (Fleszar and Hindi, 2002; Loh, Golden and Wasil, 2008).
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

# The sizes of zero, one or two items from the same bin.
Bundle = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the bin with the least free space that still fits it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items until the sum of squared loads stops improving or the bin count reaches its lower bound."""
    search = _LocalSearch(bins, capacity)
    min_bins = math.ceil(sum(search.fills) / capacity)
    improved = True
    while improved and sum(map(bool, search.fills)) > min_bins:
        improved = False
        for bin_id in sorted(
            search.bundles, key=search.fills.__getitem__, reverse=True
        ):
            while bin_id in search.bundles and search.top_up(bin_id):
                improved = True
    return [items for items in search.bins if items]


class _LocalSearch:
    """Local search state: the bins and an index of exchange candidates from the underfull ones.

    ``offers[n][total]`` maps a bin ID to a bundle of n of its items whose sizes sum to ``total``.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self.capacity = capacity
        self.bins = [list(items) for items in bins]
        self.fills = list(map(sum, bins))
        self.offers = {
            num_items: [{} for _ in range(capacity + 1)] for num_items in (1, 2)
        }
        self.bundles: dict[int, list[tuple[int, Bundle]]] = {}
        for bin_id in range(len(bins)):
            self._list(bin_id)

    def top_up(self, target_bin: int) -> bool:
        """Apply the best improving exchange that adds load to ``target_bin``, and return whether one was found."""
        loads = self.fills
        target_load = self.fills[target_bin]
        best_exchange, best_gain = None, 0
        for out_size, outgoing in [(0, ()), *self.bundles[target_bin]]:
            for num_items in (1, 2) if len(outgoing) == 1 else (1,):
                candidates_by_size = self.offers[num_items][
                    out_size + 1 : out_size + 1 + self.capacity - target_load
                ]
                for delta, candidates in enumerate(candidates_by_size, 1):
                    for source_bin in candidates:
                        gain = delta * (target_load + delta - loads[source_bin])
                        if gain > best_gain and source_bin != target_bin:
                            best_exchange = (
                                source_bin,
                                outgoing,
                                candidates[source_bin],
                            )
                            best_gain = gain
        if best_exchange:
            source_bin, outgoing, incoming = best_exchange
            self._replace(target_bin, outgoing, incoming)
            self._replace(source_bin, incoming, outgoing)
        return best_exchange is not None

    def _replace(self, bin_id: int, old: Bundle, new: Bundle) -> None:
        for total, bundle in self.bundles.pop(bin_id):
            del self.offers[len(bundle)][total][bin_id]
        for size in old:
            self.bins[bin_id].remove(size)
        self.bins[bin_id] += new
        self.fills[bin_id] += sum(new) - sum(old)
        self._list(bin_id)

    def _list(self, bin_id: int) -> None:
        if not 0 < self.fills[bin_id] < self.capacity:
            return
        size_counts = Counter(self.bins[bin_id])
        same_size_pairs = [
            (size, size) for size, count in size_counts.items() if count > 1
        ]
        pairs_by_total = {
            sum(pair): pair
            for pair in [*combinations(size_counts, 2), *same_size_pairs]
        }
        self.bundles[bin_id] = [
            *((size, (size,)) for size in size_counts),
            *pairs_by_total.items(),
        ]
        for total, bundle in self.bundles[bin_id]:
            self.offers[len(bundle)][total][bin_id] = bundle
