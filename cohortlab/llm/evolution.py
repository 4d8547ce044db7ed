"""Grouping genetic algorithm for bin packing, run on a single island's population.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996), where each gene
is a whole bin. Items of equal length are interchangeable, so a packing stores only the bin count
per pattern (combination of lengths). Its size therefore depends on capacity, not corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from random import Random

Bin = tuple[int, ...]
Packing = dict[Bin, int]

# Probability that mutation removes a bin pattern that has free capacity.
_MUTATION_RATE = 0.3


def cost(packing: Packing) -> tuple[int, int]:
    """Return a sort key preferring fewer bins, then uneven loads, which make bins easy to empty."""
    squared_load = sum(count * sum(lengths) ** 2 for lengths, count in packing.items())
    return sum(packing.values()), -squared_load


@dataclass(frozen=True)
class BinPackingProblem:
    """A bin packing instance: item counts by length (``pieces``) and a fixed bin ``capacity``."""

    pieces: dict[int, int]
    capacity: int

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        volume = sum(length * count for length, count in self.pieces.items())
        max_volume = volume
        # A long item wastes any residual capacity that the items small enough to fit cannot fill.
        for residual in range(1, (self.capacity + 1) // 2):
            volume += residual * (
                self.pieces.get(self.capacity - residual, 0)
                - self.pieces.get(residual, 0)
            )
            max_volume = max(max_volume, volume)
        return -(-max_volume // self.capacity)

    def founders(self, count: int, rng: Random) -> list[Packing]:
        """Build the initial population from best-fit decreasing and randomized variants of it."""
        baseline = self.best_fit({}, Counter(self.pieces))
        return [
            baseline,
            *(self._repair({}, Counter(self.pieces), rng) for _ in range(count - 1)),
        ]

    def evolve(
        self,
        packings: Iterable[Packing],
        population_size: int,
        generations: int,
        rng: Random,
    ) -> list[Packing]:
        """Breed one child per generation and return the top ``population_size``, best first."""
        population = sorted(
            (cost(packing), sorted(packing.items())) for packing in packings
        )[:population_size]
        min_bins = self.lower_bound()
        for _ in range(generations):
            if population[0][0][0] <= min_bins:
                break
            recipient, donor = (
                dict(min(rng.choices(population, k=2))[1]) for _ in range(2)
            )
            child = self.cross(recipient, donor, rng)
            if (entry := (cost(child), sorted(child.items()))) not in population:
                population = sorted([*population, entry])[:population_size]
        return [dict(bins) for _, bins in population]

    def cross(self, recipient: Packing, donor: Packing, rng: Random) -> Packing:
        """Apply crossover by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins whose items would be duplicated are removed, emptiest first, and mutation
        removes a few more. The displaced items are then repacked.
        """
        well_filled = sorted(donor, key=sum, reverse=True)[: len(donor) * 3 // 4 + 1]
        injected = rng.sample(well_filled, rng.randint(1, len(well_filled) // 2 + 1))
        retained = [
            lengths
            for lengths in sorted(recipient, key=sum, reverse=True)
            if sum(lengths) == self.capacity or rng.random() >= _MUTATION_RATE
        ]
        child, unpacked = Counter(), Counter(self.pieces)
        for parent, patterns in ((donor, injected), (recipient, retained)):
            for lengths in patterns:
                max_bins = min(
                    unpacked[length] // lengths.count(length) for length in set(lengths)
                )
                _add_bins(unpacked, child, lengths, min(parent[lengths], max_bins))
        return self._repair(child, unpacked, rng)

    def best_fit(self, packed: Packing, unpacked: Counter[int]) -> Packing:
        """Place each unpacked item, longest first, into the fullest bin that can hold it."""
        bins_by_residual: defaultdict[int, list[tuple[Bin, int]]] = defaultdict(list)
        residual_mask = 0  # Bit r is set while some bin has residual capacity r.

        def index_bins(lengths: Bin, count: int) -> None:
            nonlocal residual_mask
            if lengths and count:
                bins_by_residual[self.capacity - sum(lengths)].append((lengths, count))
                residual_mask |= 1 << self.capacity - sum(lengths)

        for lengths, count in packed.items():
            index_bins(lengths, count)
        for length, remaining in sorted(unpacked.items(), reverse=True):
            while remaining:
                residual, lengths, count = self.capacity, (), remaining
                if fit_mask := residual_mask >> length:
                    residual = length + (fit_mask & -fit_mask).bit_length() - 1
                    lengths, count = bins_by_residual[residual].pop()
                    residual_mask ^= (not bins_by_residual[residual]) << residual
                items_per_bin = min(residual // length, remaining)
                num_filled = min(count, remaining // items_per_bin)
                index_bins(lengths, count - num_filled)
                index_bins(lengths + (length,) * items_per_bin, num_filled)
                remaining -= num_filled * items_per_bin

        packing: Counter[Bin] = Counter()
        for bins in bins_by_residual.values():
            for lengths, count in bins:
                packing[tuple(sorted(lengths, reverse=True))] += count
        return dict(packing)

    def _repair(self, packed: Packing, unpacked: Counter[int], rng: Random) -> Packing:
        """Find full bins of two or three unpacked items by random search, then best-fit the rest.

        A zero-waste bin dominates any other use of its longest item, and best fit alone rarely
        finds one with three items.
        """
        packed = Counter(packed)
        lengths = sorted(+unpacked, reverse=True)
        for longest in lengths:
            residual = self.capacity - longest
            candidates = [
                residual,
                *rng.choices(range(residual // 2, residual + 1), k=32),
            ]
            for second in candidates:
                if not unpacked[longest]:
                    break
                if unpacked[second] and (
                    second == residual or unpacked[residual - second]
                ):
                    full_bin = tuple(
                        sorted(filter(None, (longest, second, residual - second)))[::-1]
                    )
                    _add_bins(
                        unpacked,
                        packed,
                        full_bin,
                        min(unpacked[n] // full_bin.count(n) for n in full_bin),
                    )
        return self.best_fit(packed, unpacked)


def _add_bins(
    unpacked: Counter[int], packed: Counter[Bin], lengths: Bin, count: int
) -> None:
    if count:
        packed[lengths] += count
        for length in lengths:
            unpacked[length] -= count
