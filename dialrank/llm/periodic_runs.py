"""Detection of periodic runs (tandem repeats), as produced by faulty text generators and scrapers.

Each text's words are compressed into a grammar with Re-Pair. Every run crosses the boundary of the
smallest nonterminal that contains it, so only those boundaries are searched, once per nonterminal.
The runs are then mapped to every occurrence of the nonterminal, and any that are part of a longer
run are merged into it. Words are compared exactly, and no shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName, as_column
from dialrank.llm import arrays
from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.grammar import Derivation, re_pair
from dialrank.llm.words import Words
from dialrank.operators.tasks import Columns

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_PERIODS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RunRule:
    """A run must have at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must repeat at least three times")


class _Runs(NamedTuple):
    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray

    def take(self, rows: np.ndarray) -> _Runs:
        return _Runs(*(column[rows] for column in self))


def find_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text: str = "text"
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and then period, and its ``collapsed`` text.

    Each run has a ``start`` and ``length`` in words and its smallest ``period``. Runs are maximal
    (no adjacent word extends them) and may overlap or nest. The collapsed text drops every word
    that falls after the first period of any run, and joins the rest with single spaces.

    A text that is null or has no words has no runs and collapses to ''. There is no limit on text
    or period length. Rows are processed independently, so duplicate rows are preserved and empty
    input produces no rows. Existing columns with the same names as the new ones are replaced.
    """
    return with_arrow_columns(
        docs,
        lambda texts: _find_and_collapse_runs(texts, rule),
        _RESULT_SCHEMA,
        sanitize_utf8(text),
    )


def most_repeated_run(runs: ColumnOrName = "runs") -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        repeats_more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(repeats_more, run).otherwise(best)

    return F.aggregate(runs, F.get(as_column(runs), 0), pick_most_repeated)


def _find_and_collapse_runs(texts: pa.Array, rule: RunRule) -> Columns:
    words = Words(texts)
    starts, stops, periods = _find_batch_runs(words, rule)
    fields = starts - words.bounds[words.owners[starts]], stops - starts, periods
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    size = len(words.codes) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
        stops, minlength=size
    )
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    kept_words = words.distinct.take(words.codes[keep_mask])
    kept_offsets = arrays.lengths_to_offsets(keep_mask)[words.bounds]
    return {
        "runs": arrays.to_arrow_lists(runs, np.searchsorted(starts, words.bounds)),
        "collapsed": pc.binary_join(
            arrays.to_arrow_lists(kept_words, kept_offsets), " "
        ),
    }


def _find_batch_runs(words: Words, rule: RunRule) -> _Runs:
    """Find the runs in all texts, as word positions in the batch. Word IDs are distinct per text."""
    ids, _ = arrays.factorize(words.owners << 32 | words.codes)
    positions, offsets = _find_compressible_spans(ids, words, rule)
    ids = ids[positions]
    occurrences = re_pair(ids, offsets)
    occurrences = occurrences.take(
        np.flatnonzero(occurrences.stops - occurrences.starts >= rule.min_words)
    )
    _, first_indices, nonterminals = np.unique(
        occurrences.rules, return_index=True, return_inverse=True
    )

    relative_runs, nonterminal_indices = _find_crossing_runs(
        occurrences.take(first_indices), _LongestCommonExtensions(ids), rule
    )
    run_offsets = np.searchsorted(
        nonterminal_indices, np.arange(len(first_indices) + 1)
    )
    rows, occurrence_offsets = arrays.take_rows(
        np.arange(len(nonterminal_indices)), run_offsets, nonterminals
    )
    starts, stops, periods = relative_runs.take(rows)
    base_positions = np.repeat(
        positions[occurrences.starts], np.diff(occurrence_offsets)
    )
    return _merge_contained_runs(
        _Runs(base_positions + starts, base_positions + stops, periods)
    )


def _find_compressible_spans(
    ids: np.ndarray, words: Words, rule: RunRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and offsets of the spans between bigrams that occur only once in their text.

    Re-Pair never replaces such a bigram, and no run contains one.
    """
    bigram_starts = words.window_starts(2)
    bigram_ids, _ = arrays.factorize(ids[bigram_starts] << 32 | ids[bigram_starts + 1])
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[bigram_starts] = np.bincount(bigram_ids)[bigram_ids] > 1
    starts, last_positions = arrays.runs(is_repeated, words.bounds)
    lengths = last_positions - starts + 1
    is_long = lengths >= rule.min_words
    return arrays.concat_ranges(
        starts[is_long], lengths[is_long]
    ), arrays.lengths_to_offsets(lengths[is_long])


class _LongestCommonExtensions:
    """Longest common extension (LCE) queries, using exact IDs for blocks of power-of-two length."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._names = [symbols]

    def agree(self, positions: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return self._names[0][positions] == self._names[0][positions + distances]

    def reach(
        self,
        positions: np.ndarray,
        distances: np.ndarray,
        limits: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Advance each position toward its limit while symbols match those ``distances`` ahead."""
        positions = positions.copy()
        for level in reversed(
            range(int(np.abs(limits - positions).max(initial=0)).bit_length())
        ):
            block_ids, size = self._level(level), 1 << level
            active = np.flatnonzero((limits - positions) * step >= size)
            starts = positions[active] - size * (step < 0)
            positions[
                active[block_ids[starts] == block_ids[starts + distances[active]]]
            ] += (size * step)
        return positions

    def _level(self, level: int) -> np.ndarray:
        while len(self._names) <= level:
            block_ids = self._names[-1].astype(np.int64)
            size = 1 << len(self._names) - 1
            next_level_ids, _ = arrays.factorize(
                block_ids[:-size] << 32 | block_ids[size:]
            )
            self._names.append(next_level_ids.astype(np.int32))
        return self._names[level]


def _find_crossing_runs(
    nonterminals: Derivation, extensions: _LongestCommonExtensions, rule: RunRule
) -> tuple[_Runs, np.ndarray]:
    """Return the runs crossing each nonterminal's boundary, and each run's nonterminal index.

    Positions are relative to the nonterminal's start. A crossing run has more than one period on
    at least one side, so the word adjacent to the boundary recurs on that side.
    """
    n_periods = (nonterminals.stops - nonterminals.starts) // rule.min_repeats
    results = []
    for chunk in arrays.iter_chunks(n_periods, _PERIODS_PER_BATCH):
        nonterminal_indices = np.repeat(
            np.arange(chunk.start, chunk.stop), n_periods[chunk]
        )
        periods = arrays.concat_ranges(np.ones_like(n_periods[chunk]), n_periods[chunk])
        boundaries = nonterminals.boundaries[nonterminal_indices]
        for anchors in (boundaries, boundaries - 1 - periods):
            starts_in_bounds = anchors >= nonterminals.starts[nonterminal_indices]
            candidates = np.flatnonzero(
                starts_in_bounds
                & (anchors + periods < nonterminals.stops[nonterminal_indices])
            )
            candidates = candidates[
                extensions.agree(anchors[candidates], periods[candidates])
            ]
            enclosing = nonterminals.take(nonterminal_indices[candidates])
            period = periods[candidates]
            start = extensions.reach(anchors[candidates], period, enclosing.starts, -1)
            stop = (
                extensions.reach(
                    anchors[candidates], period, enclosing.stops - period, 1
                )
                + period
            )
            is_run = stop - start >= np.maximum(
                rule.min_words, rule.min_repeats * period
            )
            crosses_boundary = (start < enclosing.boundaries) & (
                enclosing.boundaries < stop
            )
            columns = [
                nonterminal_indices[candidates],
                start - enclosing.starts,
                stop - enclosing.starts,
                period,
            ]
            results.append(np.stack(columns)[:, is_run & crosses_boundary])

    # Deduplicate, since each run is also found at every multiple of its smallest period.
    results = np.hstack(results)
    results = results[:, np.lexsort(results[::-1])]
    nonterminal_indices, *runs = results[
        :, np.diff(results[:3], prepend=-1).any(axis=0)
    ]
    return _Runs(*runs), nonterminal_indices


def _merge_contained_runs(runs: _Runs) -> _Runs:
    """Merge each run into the longest run with the same period that contains it."""
    runs = runs.take(np.lexsort((-runs.stops, runs.starts, runs.periods)))
    running_max = np.maximum.accumulate(runs.periods << 32 | runs.stops)
    runs = runs.take(np.flatnonzero(np.diff(running_max, prepend=0)))
    return runs.take(np.lexsort((runs.periods, runs.starts)))
