"""A single island of a grouping genetic algorithm for bin packing.

Each gene is a whole bin (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996).
Crossover injects well-filled bins from one parent into the other, removes the bins that held the
same items, and reinserts the displaced items using best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
INJECTED_BINS = 3
DISSOLVED_BINS = 12


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each item's bin assignment and each bin's total length."""

    bins: np.ndarray
    fills: np.ndarray

    @property
    def cost(self) -> tuple[int, float]:
        """Rank by bin count, then prefer uneven fills: a nearly empty bin is easier to remove."""
        return len(self.fills), -float(self.fills @ self.fills)


class Island:
    """Evolves a population of packings. Item ``lengths`` must be in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = bin_count_lower_bound(lengths, capacity)

    def packing(self, bins: np.ndarray) -> Packing:
        """Build a packing from bin assignments, renumbering the bins consecutively."""
        bins = (np.cumsum(np.bincount(bins) > 0) - 1)[bins]
        return Packing(bins, np.bincount(bins, self._lengths).astype(np.int64))

    def is_optimal(self, packing: Packing) -> bool:
        """Return whether the packing reaches the lower bound on the bin count."""
        return len(packing.fills) <= self._fewest_bins

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population from best-fit decreasing and slightly perturbed orders.

        If a packing is optimal, return only that packing.
        """
        population = []
        for noise_scale in np.linspace(0, 0.2, population_size):
            noisy = self._lengths * (
                1 + noise_scale * self._random.random(len(self._lengths))
            )
            unplaced = np.full(len(noisy), UNPLACED)
            population.append(
                self._best_fit(unplaced, np.argsort(-noisy, kind="stable").tolist())
            )
            if self.is_optimal(population[-1]):
                return population[-1:]
        return population

    def evolve(
        self, population: list[Packing], size: int, n_children: int
    ) -> list[Packing]:
        """Run steady-state evolution and return the top ``size`` packings, best first.

        If a packing is optimal, stop early and return only that packing.
        """
        by_cost = {packing.cost: packing for packing in population}
        for _ in range(n_children):
            ranked = sorted(by_cost)[:size]
            if self.is_optimal(by_cost[ranked[0]]):
                break
            # Select the receiver by binary tournament and the donor uniformly at random.
            first, second, donor = self._random.integers(len(ranked), size=3)
            child = self.crossover(
                by_cost[ranked[min(first, second)]], by_cost[ranked[donor]]
            )
            by_cost = {cost: by_cost[cost] for cost in ranked} | {child.cost: child}
        survivors = [by_cost[cost] for cost in sorted(by_cost)[:size]]
        return survivors[:1] if self.is_optimal(survivors[0]) else survivors

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled bins from ``donor`` and mutate by repacking some underfilled bins."""
        well_filled = np.flatnonzero(donor.fills >= np.median(donor.fills))
        is_injected = np.isin(
            donor.bins, self._random.choice(well_filled, INJECTED_BINS)
        )
        is_dissolved = np.zeros(len(receiver.fills), bool)
        is_dissolved[receiver.bins[is_injected]] = True
        scores = (self._capacity - receiver.fills) * self._random.random(
            len(receiver.fills)
        )
        is_dissolved[np.argsort(scores, kind="stable")[-DISSOLVED_BINS:]] = True
        bins = np.where(is_dissolved[receiver.bins], UNPLACED, receiver.bins)
        bins[is_injected] = len(receiver.fills) + donor.bins[is_injected]
        self._trade_up(bins)
        return self._best_fit(bins, np.flatnonzero(bins == UNPLACED).tolist())

    def _trade_up(self, bins: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones to fill bins and ease reinsertion."""
        lengths = self._lengths
        free_space = np.append(self._room(bins), 0)
        for item in np.flatnonzero(bins == UNPLACED):
            while True:
                gains = lengths[item] - lengths[item:]
                gains *= gains <= free_space[bins[item:]]
                shorter = item + gains.argmax()
                if shorter == item:
                    break
                free_space[bins[shorter]] -= lengths[item] - lengths[shorter]
                bins[item], bins[shorter], item = bins[shorter], UNPLACED, shorter

    def _best_fit(self, bins: np.ndarray, items: Iterable[int]) -> Packing:
        """Assign each item to the fullest bin it fits in, opening a new bin if needed."""
        free = self._room(bins)
        lengths = self._lengths.tolist()
        open_ids = np.flatnonzero(free)
        open_bins = sorted(zip(free[open_ids].tolist(), open_ids.tolist()))
        n_bins = len(free)
        for item in items:
            position = bisect_left(open_bins, (lengths[item],))
            if position < len(open_bins):
                space, bin_id = open_bins.pop(position)
            else:
                space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            bins[item] = bin_id
            if space > lengths[item]:
                insort(open_bins, (space - lengths[item], bin_id))
        return self.packing(bins)

    def _room(self, bins: np.ndarray) -> np.ndarray:
        """Return the remaining capacity per bin id, with 0 for unused ids."""
        fills = np.bincount(bins - UNPLACED, self._lengths)[1:].astype(np.int64)
        return np.where(fills > 0, self._capacity - fills, 0)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth lower bound on the number of bins required.

    Each item larger than half the capacity needs its own bin. For any length threshold, the other
    items of at least that length fit only in gaps of at least that length, or in additional bins.
    """
    is_large = 2 * lengths > capacity
    gaps = np.sort(capacity - lengths[is_large])
    small = np.sort(lengths[~is_large])
    usable_gaps = np.append(np.cumsum(gaps[::-1])[::-1], 0)[
        np.searchsorted(gaps, small)
    ]
    overflow = (np.cumsum(small[::-1])[::-1] - usable_gaps).max(initial=0)
    return len(gaps) + -(-int(overflow) // capacity)
