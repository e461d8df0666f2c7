"""Bin-pack piece lengths into sequences, using exact fits first and then best-fit decreasing.

The plan is built from a histogram of lengths and records how often each *pattern* of lengths is used. Each step
repeats a pattern as often as the counts allow, so runtime and plan size depend on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``times`` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Counter
    times: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Each sequence starts with the longest remaining piece, and its free space is looked up among the sums of one,
    two or three available lengths. Until a match is found, the longest piece that leaves room for another is
    added. Lengths that cannot start an exactly filled sequence this way are packed by best fit at the end.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residual = {}
    while len(lengths := np.flatnonzero(inventory.counts)):
        longest = int(lengths[-1])
        if pieces := inventory.full_sequence(longest):
            n_sequences = min(
                int(inventory.counts[length]) // copies
                for length, copies in pieces.items()
            )
            patterns.append(PackingPattern(pieces, n_sequences))
            for length, copies in pieces.items():
                inventory.take(length, copies * n_sequences)
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.take(longest, residual[longest])
    return patterns + best_fit(residual, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling all sequences that share a pattern in one step."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * copies for length, copies in pattern.pieces.items()
        )

    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(patterns, length, key=free_space)
            best = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else PackingPattern(Counter(), remaining)
            )
            copies = min(free_space(best) // length, remaining)
            n_sequences = min(best.times, remaining // copies)
            insort(
                patterns,
                PackingPattern(best.pieces + Counter({length: copies}), n_sequences),
                key=free_space,
            )
            if best.pieces and n_sequences < best.times:
                insort(
                    patterns,
                    PackingPattern(best.pieces, best.times - n_sequences),
                    key=free_space,
                )
            remaining -= copies * n_sequences
    return patterns


class _PieceInventory:
    """Remaining piece counts. For k up to 3, ``ways[k, s]`` counts the k-tuples of available lengths that sum to s."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            self._index(length, 1)

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if self.counts[length] == 0:
            self._index(length, -1)

    def full_sequence(self, length: int) -> Counter | None:
        """Find available pieces, including one of ``length``, that fill a sequence exactly, or return None."""
        available = self.counts.copy()
        pieces = Counter()
        free_space = self.capacity
        while True:
            available[length] -= 1
            pieces[length] += 1
            free_space -= length
            for n_pieces in range(4):
                if (
                    complement := self._complement(free_space, n_pieces, available)
                ) is not None:
                    return pieces + Counter(complement)
            lengths = np.flatnonzero(available[:free_space])
            lengths = lengths[lengths + lengths[:1] <= free_space]
            if not len(lengths):
                return None
            length = int(lengths[-1])

    def _complement(
        self, target: int, n_pieces: int, available: np.ndarray
    ) -> list[int] | None:
        """Find ``n_pieces`` available lengths that sum to ``target``, as equal as possible to conserve short pieces."""
        if not self.ways[n_pieces, target]:
            return None
        if n_pieces == 0:
            return []
        candidates = np.arange(target // n_pieces, 0, -1)
        for length in candidates[
            (available[candidates] > 0)
            & (self.ways[n_pieces - 1, target - candidates] > 0)
        ]:
            available[length] -= 1
            rest = self._complement(target - length, n_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return [int(length), *rest]
        return None

    def _index(self, length: int, sign: int) -> None:
        """Add or remove a length. ``ways[k]`` is the k-th power of a polynomial, so this is a binomial expansion."""
        for n_pieces, binomials in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for copies, binomial in enumerate(binomials, 1):
                shift = copies * length
                self.ways[n_pieces, shift:] += (
                    sign**copies * binomial * self.ways[n_pieces - copies, :-shift]
                )
