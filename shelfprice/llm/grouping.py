"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index. Its genes are whole bins, not items. Search effort scales
with the *surplus*, the number of bins above the lower bound: each child modifies about that many
bins, and evolution continues as long as the bin count keeps decreasing.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_UNASSIGNED = -1
# A child may inject or remove up to this many bins, even when the surplus is small.
_MIN_REACH = 6
# Maximum relative noise on lengths, to vary the item order of all initial packings but the first.
_INITIAL_POPULATION_NOISE = 0.15
# Reinserting this many items costs about as much as all other work needed to produce a child.
_ITEMS_PER_CHILD = 256


class _DisplacedItems:
    """Displaced items indexed by length, with forward and reversed bitsets of available lengths."""

    def __init__(self, items: list[int], lengths: list[int], capacity: int):
        self._capacity = capacity
        self._items = defaultdict(list)
        for item, length in zip(reversed(items), reversed(lengths)):
            self._items[length].append(item)
        self._stock = sum(1 << length for length in self._items)
        self._mirror = sum(1 << capacity - length for length in self._items)

    def has(self, length: int) -> bool:
        """Return whether an item of the given length is available."""
        return bool(self._items.get(length))

    def take(self, length: int) -> int:
        """Remove and return an item of the given length."""
        if len(self._items[length]) == 1:
            self._stock ^= 1 << length
            self._mirror ^= 1 << self._capacity - length
        return self._items[length].pop()

    def filling(self, free_space: int, prefer_balanced: bool) -> tuple[int, ...]:
        """Return one or two available lengths that sum to ``free_space``, or an empty tuple.

        A single item is preferred. Otherwise, choose the most balanced pair if ``prefer_balanced``
        is set, and the least balanced pair if not.
        """
        if self.has(free_space):
            return (free_space,)
        max_shorter = (
            free_space // 2
            if len(self._items.get(free_space // 2, ())) > 1
            else (free_space - 1) // 2
        )
        pair_bits = (
            self._stock
            & self._mirror >> self._capacity - free_space
            & (2 << max_shorter) - 1
        )
        shorter = (
            pair_bits if prefer_balanced else pair_bits & -pair_bits
        ).bit_length() - 1
        return (free_space - shorter, shorter) if pair_bits else ()


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest = max(
            -(-self._lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )
        self._refitted = 0

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomly perturbed variants."""
        empty_packing = np.full(len(self._lengths), _UNASSIGNED)
        noise_factors = [
            1.0,
            *self._random.uniform(
                1, 1 + _INITIAL_POPULATION_NOISE, (count - 1, len(empty_packing))
            ),
        ]
        return [
            self._best_fit(empty_packing, self._lengths * noise, complete=False)
            for noise in noise_factors
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        Ties on bin count favour uneven loads, which bring a bin closer to being emptied.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop overlapping bins and reinsert the displaced items.

        Selection favours donor bins whose items are in underfilled bins of the receiver.
        """
        donor_loads = self._loads(donor)
        free_space = self._capacity - self._loads(receiver)
        wasted_space = np.bincount(donor, free_space[receiver]) + 1
        is_injected = self._draw_bins(
            (donor_loads / donor_loads.max()) ** 16 * wasted_space
        )[donor]
        has_overlap = np.zeros(len(free_space), bool)
        has_overlap[receiver[is_injected]] = True
        child = np.where(has_overlap[receiver], _UNASSIGNED, receiver)
        child[is_injected] = len(has_overlap) + donor[is_injected]
        return self._best_fit(child, self._lengths)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove some underfilled and some random bins; reinsert their items in randomized order."""
        free_space = self._capacity - self._loads(packing)
        is_removed = self._draw_bins((free_space + 1.0) ** 2) | self._draw_bins(
            np.ones(len(free_space))
        )
        child = np.where(is_removed[packing], _UNASSIGNED, packing)
        return self._best_fit(
            child, self._lengths * self._random.uniform(1, 2, len(child))
        )

    def evolve(
        self, population: list[np.ndarray], population_size: int, patience: int
    ) -> list[np.ndarray]:
        """Evolve with elitist selection and return the top ``population_size`` packings, best first.

        Stops when the bin count reaches its lower bound, or has not improved for an amount of work
        equivalent to producing ``patience`` children with few reinsertions.
        """
        # Deduplicate by cost so that copies of one packing cannot take over the population.
        packings_by_cost, stalled_steps = {
            self.cost(packing): packing for packing in population
        }, 0
        self._refitted = 0
        while (
            min(packings_by_cost)[0] > self._fewest
            and stalled_steps + self._refitted / _ITEMS_PER_CHILD < patience
        ):
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            better_rank, worse_rank = sorted(self._random.integers(len(costs), size=2))
            child = packings_by_cost[costs[better_rank]]
            if better_rank != worse_rank:
                child = self.crossover(child, packings_by_cost[costs[worse_rank]])
            if better_rank == worse_rank or self._random.random() < 0.5:
                child = self.mutate(child)
            packings_by_cost[self.cost(child)], stalled_steps = child, stalled_steps + 1
            if min(packings_by_cost)[0] < costs[0][0]:
                stalled_steps = self._refitted = 0
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._lengths)[1:].astype(np.int64)

    def _draw_bins(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of bins sampled by weight, with a sample size up to roughly the surplus."""
        count = self._random.integers(
            1, _MIN_REACH + len(weights) - self._fewest, endpoint=True
        )
        is_sampled = np.zeros(len(weights), bool)
        is_sampled[
            self._random.choice(len(weights), count, p=weights / weights.sum())
        ] = True
        return is_sampled

    def _best_fit(
        self, partial_packing: np.ndarray, priority: np.ndarray, complete: bool = True
    ) -> np.ndarray:
        """Assign each unassigned item, in descending priority, to the fullest bin it fits in.

        If ``complete`` is set, also add one or two items that fill that bin exactly, regardless of
        their priority.
        """
        items = np.flatnonzero(partial_packing == _UNASSIGNED)
        items = items[np.argsort(-priority[items], kind="stable")]
        lengths = self._lengths[items].tolist()
        loads = self._loads(partial_packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        displaced = _DisplacedItems(items.tolist(), lengths, self._capacity)
        next_bin_id = len(loads)
        assignments = {}
        prefer_balanced = self._random.random() < 0.5
        for length in filter(displaced.has, lengths):
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            assignments[displaced.take(length)], free_space = (
                bin_id,
                free_space - length,
            )
            for fill_length in (
                displaced.filling(free_space, prefer_balanced)
                if complete and free_space
                else ()
            ):
                assignments[displaced.take(fill_length)], free_space = (
                    bin_id,
                    free_space - fill_length,
                )
            if free_space:
                insort(open_bins, (free_space, bin_id))
        self._refitted += len(items)
        packing = partial_packing.copy()
        packing[list(assignments)] = list(assignments.values())
        dense_bin_ids = np.cumsum(np.bincount(packing) > 0) - 1
        return dense_bin_ids[packing]
