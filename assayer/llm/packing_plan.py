"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

The plan is a list of patterns with repeat counts. Each step repeats a pattern as often as the
remaining pieces allow, so the plan's size depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil, comb
from typing import NamedTuple

import numpy as np

_EXACT_FILL_FRACTIONS = (1.0, 0.9, 0.7, 0.4, 0.1)


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with ``pieces[length]`` pieces per length."""

    pieces: Counter
    repeats: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan exact fills where one to three pieces complete a sequence, then best-fit the remainder.

    The last exact fills can consume short pieces needed to pack the remainder well. Progressively
    fewer exact fills are therefore retained, stopping early if a plan is provably optimal.
    """
    exact_fills = _find_exact_fills(histogram, capacity)
    plans = []
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    for fraction in _EXACT_FILL_FRACTIONS:
        retained_fills = exact_fills[: ceil(fraction * len(exact_fills))]
        residual = Counter(histogram)
        for pieces, repeats in retained_fills:
            residual.subtract(
                {length: count * repeats for length, count in pieces.items()}
            )
        plans.append(retained_fills + best_fit(+residual, capacity))
        if _count_sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=_count_sequences)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing, processing equal-length pieces and identical sequences in batches."""
    sequences = [(capacity, PackingPattern(Counter(), sum(histogram.values())))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            gap, (pieces, repeats) = sequences.pop(
                bisect_left(sequences, length, key=_get_gap)
            )
            per_sequence = min(gap // length, count)
            n_sequences = min(repeats, count // per_sequence)
            count -= n_sequences * per_sequence
            extended_pattern = PackingPattern(
                pieces + Counter({length: per_sequence}), n_sequences
            )
            insort(
                sequences, (gap - per_sequence * length, extended_pattern), key=_get_gap
            )
            if n_sequences < repeats:
                insort(
                    sequences,
                    (gap, PackingPattern(pieces, repeats - n_sequences)),
                    key=_get_gap,
                )
    return [pattern for _, pattern in sequences if pattern.pieces]


def _find_exact_fills(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Find patterns that fill a sequence exactly, starting with the longest pieces."""
    inventory = _PieceInventory(histogram, capacity)
    exact_fills = []
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            if pieces := inventory.exact_fill(length):
                exact_fills.append(PackingPattern(pieces, inventory.consume(pieces)))
            else:
                inventory.consume(Counter({length: 1}))
    return exact_fills


def _count_sequences(plan: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def _get_gap(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the achievable sums of their lengths.

    ``sums[n][total]`` counts the ordered ``n``-tuples of available lengths that sum to
    ``total``, so a single lookup shows whether ``n`` pieces might fill a gap.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        available_mask = (self.counts > 0).astype(np.int64)
        self.sums = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self.sums.append(np.convolve(self.sums[-1], available_mask)[: capacity + 1])

    def exact_fill(self, longest: int) -> Counter | None:
        """Return an exact fill that includes a piece of length ``longest``, or None if not found.

        If up to three pieces cannot fill the gap, greedily add the longest that fits and retry.
        """
        pieces = Counter({longest: 1})
        gap = self.capacity - longest
        while gap:
            for n_pieces in (1, 2, 3):
                for complement in self._complements(gap, n_pieces, shortest=1):
                    candidate = pieces + Counter(complement)
                    if all(self.counts[length] >= n for length, n in candidate.items()):
                        return candidate
            fitting_lengths = np.flatnonzero(self.counts[: gap + 1])[::-1]
            length = next(
                (int(n) for n in fitting_lengths if self.counts[n] > pieces[n]), None
            )
            if length is None:
                return None
            pieces[length] += 1
            gap -= length
        return pieces

    def consume(self, pieces: Counter) -> int:
        """Remove as many copies of a combination as are available and return the repeat count."""
        repeats = min(int(self.counts[length]) // n for length, n in pieces.items())
        for length, n in pieces.items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                self._unindex(length)
        return repeats

    def _complements(
        self, gap: int, n_pieces: int, shortest: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending length tuples summing to ``gap``, most balanced first to save short pieces."""
        if n_pieces == 0:
            yield ()
        elif self.sums[n_pieces][gap]:
            first_lengths = np.arange(gap // n_pieces, shortest - 1, -1)
            is_feasible = (self.counts[first_lengths] > 0) & (
                self.sums[n_pieces - 1][gap - first_lengths] > 0
            )
            for first in first_lengths[is_feasible].tolist():
                for rest in self._complements(gap - first, n_pieces - 1, first):
                    yield first, *rest

    def _unindex(self, length: int) -> None:
        """Remove all tuples containing ``length`` from the sum index."""
        for n_pieces in (1, 2, 3):
            for occurrences in range(1, min(n_pieces, self.capacity // length) + 1):
                shift = occurrences * length
                self.sums[n_pieces][shift:] -= (
                    comb(n_pieces, occurrences)
                    * self.sums[n_pieces - occurrences][:-shift]
                )
