"""Recompression (Jeż): repeatedly replace runs and pairs of symbols with new symbols.

A new symbol is identified by a hash of the symbols it replaces, and rehashing that value determines
whether it can be the left or right half of a pair. Symbols are therefore consistent across tasks
without a shared dictionary, and identical passages parse the same way, except near their boundaries.

Each symbol tracks its *context*: the range of words that its creation depends on. A symbol is
*interior* to a window that contains its whole context, and so occurs in every copy of that window.
A window's *anchor* is its longest interior symbol, so identical windows always have the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from assayer.llm.words import change_mask, combine_hashes

# Each round shortens the sequence by a quarter, so the final symbols span about 100 words.
ROUNDS = 16


class _Symbols(NamedTuple):
    """Symbol ``i`` spans words ``edges[i]:edges[i + 1]`` and has context ``low[i]:high[i]``."""

    names: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's anchor, packed as its length followed by the top bits of its hash.

    ``word_hashes`` may span several texts, because nothing outside a window affects its anchor.
    """
    n_windows = len(word_hashes) - window + 1
    if n_windows <= 0:
        return word_hashes[:0]
    # sparse_table[k, s] is the best symbol known to be interior to all 2**k windows starting at s.
    sparse_table = np.zeros((window.bit_length(), n_windows), np.uint64)
    sparse_table[0] = _anchor_priority(
        word_hashes[:n_windows], np.ones(n_windows, np.int32)
    )
    for hashes, lengths, low, high in _generate_symbols(word_hashes):
        first = np.maximum(high - window, 0)
        last = np.minimum(low, n_windows - 1)
        interior = np.flatnonzero(first <= last)
        first = first[interior]
        last = last[interior]
        priority = _anchor_priority(hashes[interior], lengths[interior])
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for start in (first, last + 1 - (1 << level)):
            np.maximum.at(sparse_table.ravel(), level * n_windows + start, priority)
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (level - 1)
        parent = sparse_table[level]
        child = sparse_table[level - 1]
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return sparse_table[0]


def _anchor_priority(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(lengths, 255).astype(np.uint64) << np.uint64(
        56
    ) | hashes >> np.uint64(8)


def _generate_symbols(word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashes, lengths and context bounds of the symbols created by each compression step."""
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = _Symbols(word_hashes, boundaries, boundaries[:-1], boundaries[1:])
    for step in range(2 * ROUNDS):
        symbols, new_indices = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, word_hashes)
        )
        lengths = symbols.edges[new_indices + 1] - symbols.edges[new_indices]
        yield symbols.names[new_indices], lengths, symbols.low[
            new_indices
        ], symbols.high[new_indices]


def _compress_runs(
    symbols: _Symbols, word_hashes: np.ndarray
) -> tuple[_Symbols, np.ndarray]:
    """Merge each maximal run of equal symbols. Return the result and the indices of new symbols."""
    first, last = _group_bounds(change_mask(symbols.names))
    start = symbols.edges[first]
    end = symbols.edges[last + 1]
    # Checking one word beyond a run is almost always enough to tell that the adjacent symbol differs.
    left_resolved = word_hashes.take(start - 1, mode="clip") != word_hashes[end - 1]
    right_resolved = word_hashes.take(end, mode="clip") != word_hashes[start]
    merged = _merge_symbols(symbols, first, last, left_resolved, right_resolved)
    np.minimum(merged.low, start - 1, out=merged.low)
    np.maximum(merged.high, end + 1, out=merged.high)
    new_indices = np.flatnonzero(first < last)
    merged.names[new_indices] = combine_hashes(
        merged.names[new_indices], first[new_indices] - last[new_indices]
    )
    return merged, new_indices


def _compress_pairs(symbols: _Symbols, step: int) -> tuple[_Symbols, np.ndarray]:
    """Classify symbols as left or right by hash, and merge each adjacent left-right pair."""
    is_left = combine_hashes(symbols.names, step).view(np.int64) < 0
    first, last = _group_bounds(np.concatenate([[True], ~is_left[:-1] | is_left[1:]]))
    merged = _merge_symbols(symbols, first, last, is_left[first], ~is_left[last])
    new_indices = np.flatnonzero(first < last)
    merged.names[new_indices] = combine_hashes(
        merged.names[new_indices], symbols.names[last[new_indices]]
    )
    return merged, new_indices


def _group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(is_group_start)
    return first, np.append(first[1:], len(is_group_start)) - 1


def _merge_symbols(
    symbols: _Symbols,
    first: np.ndarray,
    last: np.ndarray,
    left_resolved: np.ndarray,
    right_resolved: np.ndarray,
) -> _Symbols:
    """Merge each group into one symbol. A boundary that depends on a neighbour inherits its context."""
    low = np.concatenate([symbols.edges[:1] - 1, symbols.low])[first + left_resolved]
    high = np.concatenate([symbols.high, symbols.edges[-1:] + 1])[
        last + ~right_resolved
    ]
    boundaries = np.concatenate([symbols.edges[first], symbols.edges[-1:]])
    return _Symbols(symbols.names[first], boundaries, low, high)
