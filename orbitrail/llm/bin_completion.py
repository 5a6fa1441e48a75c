"""Bin packing by bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The branch-and-bound search fills one bin at a time: it places the largest remaining item, then branches over the
bin's undominated completions. A branch is pruned once it wastes too much space to beat the incumbent. The incumbent
starts as the best-fit decreasing packing of all items, and can be improved by applying best fit to a branch's
remaining items. Items of equal size are interchangeable, so the search tracks counts per size. Sets of sizes and
subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

Bin = tuple[int, ...]


class ItemMultiset:
    """A multiset of item sizes. Bit ``size`` of the ``sizes`` bitset is set while an item of that size remains."""

    def __init__(self, items: Iterable[int], capacity: int):
        self.counts, self.sizes = [0] * (capacity + 1), 0
        self.put(items)

    def put(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] += 1
            self.sizes |= 1 << size

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.sizes ^= 1 << size

    def holds(self, items: Bin) -> bool:
        return all(self.counts[size] >= items.count(size) for size in set(items))

    def items(self) -> list[int]:
        return [
            size
            for size in _iter_set_bits_descending(self.sizes)
            for _ in range(self.counts[size])
        ]


def pack_bins(items: list[int], capacity: int, steps_per_item: int = 4) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found, never more than best-fit decreasing uses.

    The search stops once it proves the packing optimal or exhausts its budget of ``steps_per_item`` steps per item
    (at least 50,000 in total). The result depends only on the item sizes, not on input order.
    """
    return _BinCompletionSearch(
        items, capacity, max(50_000, steps_per_item * len(items))
    ).run()


def best_fit(items: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: place each item, largest first, in the bin where it leaves the least space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(items, reverse=True):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return [tuple(bin_items) for bin_items in bins]


def waste_lower_bound(remaining: ItemMultiset, capacity: int) -> int:
    """Compute the Martello-Toth lower bound on wasted space for the remaining items, using Korf's formulation.

    Each item larger than half the capacity needs its own bin. Free space in those bins counts as waste if the
    items small enough to fit cannot fill it, even when they may be split across bins.
    """
    waste = carry = 0
    for free_space in range((capacity + 1) // 2):
        carry += free_space * (
            remaining.counts[free_space] - remaining.counts[capacity - free_space]
        )
        waste = waste + max(0, -carry)
        carry = max(0, carry)
    return waste


@dataclass
class _SearchNode:
    """Search state for one bin: its largest item, total waste in earlier bins, and current and untried completions."""

    largest: int
    waste: int
    fillings: Iterator[Bin]
    filling: Bin = ()


class _BinCompletionSearch:
    def __init__(self, items: list[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(items)
        self._steps = max_steps
        self._stock = ItemMultiset(items, capacity)
        self._incumbent = best_fit(items, capacity)
        self._path: list[_SearchNode] = []

    def run(self) -> list[Bin]:
        min_bins = -(
            -(self._total + waste_lower_bound(self._stock, self._capacity))
            // self._capacity
        )
        if len(self._incumbent) > min_bins:
            self._open_bin(0)
        max_depth_reached = 0
        while self._path and len(self._incumbent) > min_bins:
            node = self._path[-1]
            self._stock.put(node.filling)
            node.filling = next(node.fillings, None) if self._steps > 0 else None
            if node.filling is None:
                self._stock.put([self._path.pop().largest])
                # The deepest branch so far may still beat the incumbent if best fit packs its remaining items.
                if len(self._path) > max_depth_reached:
                    max_depth_reached = len(self._path)
                    self._offer(self._stock.items())
                continue
            self._stock.take(node.filling)
            if self._stock.sizes:
                self._open_bin(
                    node.waste + self._capacity - node.largest - sum(node.filling)
                )
            else:
                self._offer([])
        return self._incumbent

    def _waste_allowed(self) -> int:
        """Return the total waste of a packing that uses one fewer bin than the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total

    def _offer(self, remaining: list[int]) -> None:
        self._steps -= len(remaining) // 8
        bins = [(node.largest, *node.filling) for node in self._path] + best_fit(
            remaining, self._capacity
        )
        self._incumbent = min(self._incumbent, bins, key=len)

    def _open_bin(self, waste: int) -> None:
        parent = self._path[-1] if self._path else None
        largest = self._stock.sizes.bit_length() - 1
        # The bound changes little between bins, so recompute it only when a size that added waste is exhausted.
        if parent and largest != parent.largest and waste > parent.waste:
            if (
                waste + waste_lower_bound(self._stock, self._capacity)
                > self._waste_allowed()
            ):
                return
        self._stock.take([largest])
        free_space = self._capacity - largest
        # For the same largest size, the previous completion is still the best while its items are available.
        can_reuse = (
            parent and largest == parent.largest and self._stock.holds(parent.filling)
        )
        first = (
            parent.filling
            if can_reuse
            else next(self._undominated(free_space, waste), None)
        )
        # Backtracking revisits few bins, so the subset-sum tables for alternative completions are rebuilt lazily.
        alternatives = (
            completion
            for completion in self._undominated(free_space, waste)
            if completion != first
        )
        self._steps -= 1
        self._path.append(_SearchNode(largest, waste, chain([first], alternatives)))

    def _undominated(self, free_space: int, waste: int) -> Iterator[Bin]:
        """Yield undominated completions that fit ``free_space`` and stay within the waste budget, fullest first."""
        if self._stock.counts[free_space]:
            yield (free_space,)
            return
        sums = self._subset_sums(free_space)
        for total in _iter_set_bits_descending(sums[-1][1]):
            if waste + free_space - total > self._waste_allowed():
                return
            for completion in self._subsets(total, sums, len(sums) - 1):
                self._steps -= 1
                if self._steps <= 0:
                    return
                if not self._is_dominated(completion, free_space - total):
                    yield completion

    def _subset_sums(self, free_space: int) -> list[tuple[int, int]]:
        """Build the subset-sum table, with a ``(size, bitset)`` entry for each size that fits, in ascending order.

        Each bitset marks the sums up to ``free_space`` that are reachable using items of at most that size.
        """
        mask = (2 << free_space) - 1
        sums = [(0, reachable := 1)]
        for size in reversed(list(_iter_set_bits_descending(self._stock.sizes & mask))):
            for _ in range(min(self._stock.counts[size], free_space // size)):
                if reachable == (reachable := (reachable | reachable << size) & mask):
                    break
            sums.append((size, reachable))
        return sums

    def _subsets(
        self, total: int, sums: list[tuple[int, int]], num_sizes: int
    ) -> Iterator[Bin]:
        """Yield all multisets of the first ``num_sizes`` sizes that sum to ``total``, largest items first.

        The subset-sum table prunes every branch that cannot reach ``total``.
        """
        if not total:
            yield ()
            return
        for index in range(num_sizes, 0, -1):
            size, reachable = sums[index]
            if not reachable >> total & 1:
                return
            for count in range(min(self._stock.counts[size], total // size), 0, -1):
                if sums[index - 1][1] >> total - count * size & 1:
                    for rest in self._subsets(total - count * size, sums, index - 1):
                        yield (size,) * count + rest

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, replace a smaller item, or replace several items."""
        self._stock.take(completion)
        excluded_sizes = self._stock.sizes
        self._stock.put(completion)
        item_sizes = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (item_sizes | multi_item_sums) << size
            item_sizes |= 1 << size
        return bool(
            excluded_sizes
            & (
                _smear_bits(multi_item_sums | 1, slack + 1)
                | _smear_bits(item_sizes << 1, slack)
            )
        )


def _smear_bits(bits: int, width: int) -> int:
    """Extend each set bit leftward into a run of ``width`` set bits."""
    run_length = 1
    while run_length < width:
        bits |= bits << min(run_length, width - run_length)
        run_length *= 2
    return bits if width else 0


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (highest_bit := bits.bit_length() - 1)
        bits ^= 1 << highest_bit
