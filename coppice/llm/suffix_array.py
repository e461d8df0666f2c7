"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift below ``PERIOD`` moves both onto residues in ``DIFFERENCE_COVER``. Once the
suffixes at those residues are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered with
a single rank comparison, however long their common prefix is. Each bucket of suffixes can therefore be sorted
independently, with only the text, the sample ranks and one bucket's sort keys in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np

from coppice.llm.arrays import run_start_mask, argsort_within_groups
from coppice.llm.text import sliding_uint64_view

PERIOD = 32
# A minimum-size set whose pairwise differences cover every residue modulo PERIOD.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 15
OVERSAMPLING = 32

_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
SHIFT = np.argmax(_SAMPLED[:, None] & _SAMPLED[None, :], axis=2)
COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts selected suffixes of a text in byte order. A suffix that is a prefix of another sorts first."""

    def __init__(self, data: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        self.length = len(data)
        self.bucket_suffixes = bucket_suffixes
        self.eight_bytes = sliding_uint64_view(data, padding=PERIOD)
        self.random = np.random.default_rng(0)
        self.sample_ranks = self._rank_sample()

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start positions in order, one bucket at a time."""
        for order, is_group_start in self._buckets_by_prefix(suffixes):
            _break_ties(order, is_group_start, self._compare_with_pivots)
            yield order

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares a ``length``-byte prefix. Both must be at least that long."""
        matching = np.arange(len(left))
        for offset in reversed(range(0, length, 8)):
            difference = (
                self.eight_bytes[left[matching] + offset]
                ^ self.eight_bytes[right[matching] + offset]
            )
            matching = matching[
                difference << np.uint64(8 * max(offset + 8 - length, 0)) == 0
            ]
        return np.bincount(matching, minlength=len(left)) > 0

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self.eight_bytes[positions].byteswap()

    def _buckets_by_prefix(
        self, suffixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-partition the suffixes into buckets using sampled splitters.

        Yields each bucket sorted by the first ``PERIOD`` bytes, with a mask marking the start of each tie group.
        """
        bucket_size = self.bucket_suffixes
        sample = self.random.choice(
            suffixes, len(suffixes) // bucket_size * OVERSAMPLING
        )
        splitters = np.unique(
            np.sort(self._key(sample))[OVERSAMPLING // 2 :: OVERSAMPLING]
        )
        bucket_ids = np.empty(len(suffixes), np.min_scalar_type(len(splitters)))
        for start in range(0, len(suffixes), bucket_size):
            bucket_ids[start : start + bucket_size] = np.searchsorted(
                splitters, self._key(suffixes[start : start + bucket_size])
            )

        for bucket_id in range(len(splitters) + 1):
            members = suffixes[np.flatnonzero(bucket_ids == bucket_id)].astype(np.int64)
            keys = self._key(members)
            key_order = np.argsort(keys)
            order = members[key_order]
            is_group_start = run_start_mask(keys[key_order])
            _break_ties(
                order,
                is_group_start,
                lambda tied, _, step: self._key(tied + 8 * (step + 1)),
                PERIOD // 8 - 1,
            )
            yield order, is_group_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then resolve all ties by prefix doubling."""
        positions = np.add.outer(
            np.arange(0, self.length, PERIOD), DIFFERENCE_COVER
        ).ravel()
        positions = positions[positions < self.length]
        ranks = np.empty(len(positions), np.int32)
        num_ranked, ties = 0, []
        for order, is_group_start in self._buckets_by_prefix(positions):
            ranks[_sample_index(order)] = num_ranked + _group_starts(is_group_start)
            ties.append(_sample_index(order[_is_tied(is_group_start)]))
            num_ranked += len(order)

        offset = len(DIFFERENCE_COVER)
        while ties := [tied for tied in ties if len(tied)]:
            ties = [_refine_ranks(ranks, tied, offset) for tied in ties]
            offset *= 2
        return ranks

    def _compare_with_pivots(
        self, tied: np.ndarray, is_group_start: np.ndarray, _step: int
    ) -> np.ndarray:
        """Compare each suffix with a random pivot from its tie group, returning -1, 0 or 1 (one quicksort step)."""
        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=len(tied))
        pivots = np.repeat(tied[starts + self.random.integers(1 << 30) % sizes], sizes)
        shift = SHIFT[tied % PERIOD, pivots % PERIOD]
        suffix_ranks, pivot_ranks = (
            _ranks_at(self.sample_ranks, _sample_index(positions + shift))
            for positions in (tied, pivots)
        )
        return np.sign(suffix_ranks - pivot_ranks)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + COVER_INDEX[positions - periods * PERIOD]


def _ranks_at(ranks: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up ranks. Indices past the end get decreasing negative ranks, so the shorter tied suffix sorts first."""
    return np.where(indices < len(ranks), ranks.take(indices, mode="clip"), -indices)


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _group_starts(is_group_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, offset: int) -> np.ndarray:
    """Break rank ties in place using the ranks ``offset`` samples ahead, and return the samples still tied."""
    old_ranks = ranks[tied]
    is_group_start = run_start_mask(old_ranks)
    old_starts = _group_starts(is_group_start)
    _break_ties(
        tied, is_group_start, lambda indices, *_: _ranks_at(ranks, indices + offset), 1
    )
    ranks[tied] = old_ranks + _group_starts(is_group_start) - old_starts
    return tied[_is_tied(is_group_start)]


def _break_ties(
    order: np.ndarray,
    is_group_start: np.ndarray,
    key_fn: Callable[..., np.ndarray],
    max_steps: float = np.inf,
) -> None:
    """Sort and split the tie groups of ``order`` in place by ``key_fn(tied, is_tie_start, step)``.

    Repeats until no ties remain or ``max_steps`` is reached.
    """
    indices = np.flatnonzero(_is_tied(is_group_start))
    step = 0
    while len(indices) and step < max_steps:
        tied = order[indices]
        is_tie_start = is_group_start[indices]
        keys = key_fn(tied, is_tie_start, step)
        group_ids = np.cumsum(is_tie_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) > is_tie_start]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        reordered = to_sort[argsort_within_groups(group_ids[to_sort], keys[to_sort])]
        order[indices[to_sort]] = tied[reordered]
        is_group_start[indices[to_sort]] |= run_start_mask(keys[reordered])
        indices = indices[_is_tied(is_group_start[indices])]
        step = step + 1
