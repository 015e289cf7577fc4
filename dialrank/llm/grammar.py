"""Batched Re-Pair grammar compression (Larsson and Moffat, 2000).

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. A pair
that is more frequent than every pair it overlaps has all its occurrences replaced regardless of
earlier replacements, since a new pair is never more frequent than the one it replaces. All such
pairs are therefore replaced in one step, and the result matches Re-Pair for some tie-break order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dialrank.llm import arrays


class Derivation(NamedTuple):
    """All rule applications. Each rule's two symbols span ``start:boundary`` and ``boundary:stop``."""

    rules: np.ndarray
    starts: np.ndarray
    boundaries: np.ndarray
    stops: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Derivation:
        return Derivation(*(column[indices] for column in self))


def re_pair(symbols: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Reduce each sequence of small, non-negative ``symbols`` to one symbol; return the derivation.

    Once no pair occurs twice, the remaining symbols of a sequence are merged by single-use rules.
    """
    linked_symbols = _LinkedSymbols(symbols)
    boundaries = arrays.concat_ranges(
        offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0)
    )
    is_deferred = np.zeros(len(symbols), bool)
    while len(boundaries):
        pair_ids = linked_symbols.pairs(boundaries)
        overlaps = linked_symbols.overlaps_previous(boundaries)
        is_counted = _alternating_mask(overlaps & (pair_ids == np.roll(pair_ids, 1)))
        counts = np.bincount(pair_ids[is_counted])
        is_repeated = counts[pair_ids] > 1
        replace_mask = (
            is_counted & is_repeated & _has_highest_priority(pair_ids, counts, overlaps)
        )
        linked_symbols.replace(boundaries[replace_mask], pair_ids[replace_mask])
        is_deferred[boundaries[~is_repeated]] = True
        boundaries = boundaries[is_repeated & ~replace_mask]

    boundaries = np.flatnonzero(is_deferred)
    while len(boundaries):
        replace_mask = _alternating_mask(linked_symbols.overlaps_previous(boundaries))
        linked_symbols.replace(boundaries[replace_mask], boundaries[replace_mask])
        boundaries = boundaries[~replace_mask]
    return Derivation(*np.hstack(linked_symbols.uses))


class _LinkedSymbols:
    """Doubly linked list of the current symbols, each stored at the start index of its span."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols.astype(np.int64)
        self._next_rule = int(symbols.max(initial=0)) + 1
        self._before = np.arange(-1, len(symbols))
        self._after = np.arange(1, len(symbols) + 2)
        self.uses = [np.zeros((len(Derivation._fields), 0), np.int64)]

    def pairs(self, boundaries: np.ndarray) -> np.ndarray:
        """Return an id for the symbol pair at each boundary. Identical pairs share an id."""
        left = self._symbols[self._before[boundaries]]
        right = self._symbols[boundaries]
        return arrays.factorize(left << 32 | right)[0]

    def overlaps_previous(self, boundaries: np.ndarray) -> np.ndarray:
        return self._before[boundaries] == np.roll(boundaries, 1)

    def replace(self, boundaries: np.ndarray, pair_ids: np.ndarray) -> None:
        """Replace each distinct pair with a new symbol. The pairs must not overlap."""
        codes, distinct_pairs = arrays.factorize(pair_ids)
        rules = self._next_rule + codes
        starts = self._before[boundaries]
        stops = self._after[boundaries]
        self._symbols[starts], self._after[starts], self._before[stops] = (
            rules,
            stops,
            starts,
        )
        self._next_rule += len(distinct_pairs)
        self.uses.append(np.stack([rules, starts, boundaries, stops]))


def _alternating_mask(continues_run: np.ndarray) -> np.ndarray:
    """Select every other item of each run, starting with the first.

    ``continues_run`` flags the items that belong to the same run as the previous item.
    """
    indices = np.arange(len(continues_run))
    return (indices - np.maximum.accumulate(indices * ~continues_run)) & 1 == 0


def _has_highest_priority(
    pair_ids: np.ndarray, counts: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Flag pairs more frequent than every pair they overlap anywhere, breaking ties by hash."""
    tie_breakers = arrays.mix64(np.arange(len(counts))) >> np.uint64(32)
    priority = (counts << 32 | tie_breakers.view(np.int64))[pair_ids]
    conflict_idx = np.flatnonzero(overlaps & (pair_ids != np.roll(pair_ids, 1)))
    is_highest = np.ones(len(counts), bool)
    is_highest[
        pair_ids[conflict_idx - (priority[conflict_idx] > priority[conflict_idx - 1])]
    ] = False
    return is_highest[pair_ids]
