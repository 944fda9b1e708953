"""An inverted index that uses block-max WAND (Ding and Suel) to find entries above a score threshold.

All queries in a batch advance in lockstep, so each search step is a few vectorized operations over
all of their cursors.
"""

import numpy as np

from assayer.llm.words import change_mask

# Number of consecutive entries per block. Block boundaries are the same in every posting list.
BLOCK_ENTRIES = 16

# Tolerance for upper-bound comparisons, so that rounding errors cannot prune a valid hit.
_SCORE_TOLERANCE = 1e-6


class PostingIndex:
    """Posting lists with per-list and per-block maximum scores.

    Lists are stored contiguously. Each ends with a sentinel entry, ``n_entries``, that never matches.
    """

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, scores: np.ndarray
    ) -> None:
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        self.n_entries = int(entries.max()) + 1
        list_ids = np.append(list_ids, np.arange(len(self.terms)))
        entries = np.append(entries, np.full(len(self.terms), self.n_entries))
        order = np.lexsort((entries, list_ids))
        list_ids = list_ids[order]
        self._entries = entries[order]
        self._scores = np.append(scores, np.zeros(len(self.terms)))[order]
        self._list_keys = list_ids * (self.n_entries + 1)
        self._keys = self._list_keys + self._entries
        self._heads = np.flatnonzero(change_mask(list_ids))
        self._list_max = self._maxima(change_mask(list_ids))
        self._block_max = self._maxima(
            change_mask(list_ids) | change_mask(self._entries // BLOCK_ENTRIES)
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        positions = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[positions] == terms, positions, -1)

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, entry and score arrays for all matches scoring at least ``threshold``.

        Query ``queries[i]`` contains the term of list ``list_ids[i]``. Duplicate terms count once.
        """
        pairs = np.sort(queries * len(self.terms) + list_ids)
        query_ids, list_ids = np.divmod(pairs[change_mask(pairs)], len(self.terms))
        cursors = self._heads[list_ids]
        hits = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        while len(query_ids):
            query_ids, cursors, pivot_idx, pivots = self._find_pivots(
                query_ids, cursors, threshold - _SCORE_TOLERANCE
            )
            cursors = self._seek(cursors, pivots[pivot_idx])
            entries = self._entries[cursors]
            block_ends = (pivots // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES
            upper_bounds = self._block_max[cursors] * (entries < block_ends[pivot_idx])
            is_candidate = (
                np.bincount(pivot_idx, upper_bounds, len(pivots))
                >= threshold - _SCORE_TOLERANCE
            )

            to_score = np.flatnonzero(
                is_candidate[pivot_idx] & (entries == pivots[pivot_idx])
            )
            scores = np.bincount(
                pivot_idx[to_score], self._scores[cursors[to_score]], len(pivots)
            )
            hit_idx = np.flatnonzero(scores >= threshold)
            hits.append(
                (
                    query_ids[np.searchsorted(pivot_idx, hit_idx)],
                    pivots[hit_idx],
                    scores[hit_idx],
                )
            )

            targets = np.where(
                is_candidate, pivots + 1, np.minimum(block_ends, self.n_entries)
            )
            cursors = self._seek(cursors, targets[pivot_idx])
            active = np.flatnonzero(self._entries[cursors] < self.n_entries)
            query_ids = query_ids[active]
            cursors = cursors[active]
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _find_pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple:
        """Find each query's pivot: the first entry whose score upper bound reaches the threshold.

        Returns query ids, cursors, each cursor's pivot index and the pivots. Queries without a pivot
        are dropped.
        """
        cursors = cursors[
            np.argsort(
                query_ids * self.n_entries + self._entries[cursors], kind="stable"
            )
        ]
        starts = np.flatnonzero(change_mask(query_ids))
        sizes = np.diff(starts, append=len(query_ids))
        prefix_sums = np.concatenate([[0.0], np.cumsum(self._list_max[cursors])])
        pivots = np.maximum(
            np.searchsorted(prefix_sums, prefix_sums[starts] + threshold) - 1, starts
        )
        has_pivot = pivots < starts + sizes
        mask = np.repeat(has_pivot, sizes)
        pivot_idx = np.repeat(np.arange(has_pivot.sum()), sizes[has_pivot])
        return (
            query_ids[mask],
            cursors[mask],
            pivot_idx,
            self._entries[cursors[pivots[has_pivot]]],
        )

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to its first posting at or after the target entry."""
        lagging = np.flatnonzero(self._entries[cursors] < targets)
        cursors[lagging] = np.searchsorted(
            self._keys, self._list_keys[cursors[lagging]] + targets[lagging]
        )
        return cursors

    def _maxima(self, is_start: np.ndarray) -> np.ndarray:
        """Return the maximum score of each posting's group."""
        return np.maximum.reduceat(self._scores, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
