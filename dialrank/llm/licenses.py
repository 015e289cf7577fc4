"""Detect license texts and notices, tolerating rewrapped lines, edits and inserted text.

Templates are winnowed (Schleimer et al., 2003) into an inverted index of fingerprints. A document
that contains enough of a template's fingerprints is a candidate. Candidates are verified by banded
local alignment around the diagonals of those fingerprints. An alignment may jump between bands, so
insertions of any length are allowed within a license. Case, punctuation and comment markers are
ignored. The index is broadcast, so the scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.license_templates import Template, standard_templates
from dialrank.llm.words import Terms
from dialrank.operators.tasks import Columns

# Each matched word scores MATCH. The gap penalty is 1 per skipped word, capped at LONG_GAP.
MATCH, LONG_GAP = 2, 24

# Any run of _GRAM + _WINDOW - 1 words shared by a text and a template guarantees a fingerprint hit.
_GRAM, _WINDOW = 2, 2
_MAX_TEMPLATE_WORDS = 2_000_000

_MATCHES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, coverage: double>>"
)


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    words: np.ndarray


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
    band: int = 24,
    text: str = "text",
) -> DataFrame:
    """Add each document's ``license_matches``, ordered by position, and its distinct ``licenses``.

    Each match has a span in code points (end exclusive) and a ``coverage``: the fraction of template
    words matched in order. A word only matches within ``band`` words of the position implied by a
    fingerprint hit. Matches that share a word are resolved by highest alignment score, then highest
    coverage, then template order.

    Null and empty texts have no matches. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    templates = standard_templates() if templates is None else templates
    index = docs.sparkSession.sparkContext.broadcast(
        _TemplateIndex(templates, min_coverage, band)
    )

    def scan_batch(texts: pa.Array) -> Columns:
        terms = Terms(texts)
        matches = sorted(
            _select_non_overlapping_matches(index.value.matches(terms), terms),
            key=lambda m: m.words[0],
        )
        first, last = (
            np.array([m.words[[0, -1]] for m in matches], np.int64).reshape(-1, 2).T
        )
        spans = zip(
            terms.owners[first], matches, *terms.character_spans(first, last + 1)
        )
        matches_by_row = [[] for _ in range(len(texts))]
        for row, match, start, end in spans:
            matches_by_row[row].append((match.license, start, end, match.coverage))
        return {"license_matches": matches_by_row}

    scanned = with_arrow_columns(
        docs, scan_batch, f"license_matches {_MATCHES_SCHEMA}", sanitize_utf8(text)
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("license_matches.license"))
    )


def local_alignments(
    template_pos: np.ndarray, text_pos: np.ndarray
) -> Iterator[tuple[int, list[int]]]:
    """Chain matching (template, text) position pairs, or cells, into local alignments.

    Cells must be sorted by text position. Yields the score and cell indices of the best chain ending
    at each cell, highest score first. Chains that share a cell with an earlier chain are skipped.
    """
    scores = np.full(len(template_pos), MATCH)
    parents = np.full(len(template_pos), -1)
    # The gap penalty is constant beyond LONG_GAP, so keep only the best distant cell per template position.
    best_distant = np.full(template_pos.max(initial=0) + 1, -1)
    window_start = 0
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(text_pos, prepend=-1)), len(template_pos)]
    ):
        while text_pos[window_start] < text_pos[start] - LONG_GAP:
            current_best = best_distant[template_pos[window_start]]
            if current_best < 0 or scores[window_start] >= scores[current_best]:
                best_distant[template_pos[window_start]] = window_start
            window_start += 1
        if len(
            predecessors := np.append(
                best_distant[best_distant >= 0], np.arange(window_start, start)
            )[::-1]
        ):
            template_gaps = (
                template_pos[start:stop, None] - template_pos[predecessors] - 1
            )
            gaps = np.maximum(
                template_gaps, text_pos[start] - text_pos[predecessors] - 1
            )
            prefix_scores = (scores[predecessors] - np.minimum(gaps, LONG_GAP)) * (
                template_gaps >= 0
            )
            best_scores = prefix_scores.max(axis=1, initial=0)
            scores[start:stop] += best_scores
            parents[start:stop] = np.where(
                best_scores > 0, predecessors[prefix_scores.argmax(axis=1)], -1
            )

    seen: set[int] = set()
    for end in np.argsort(-scores, kind="stable").tolist():
        cell, chain = end, []
        while cell >= 0 and cell not in seen:
            chain.append(cell)
            cell = int(parents[cell])
        seen.update(chain)
        if cell < 0:
            yield int(scores[end]), chain[::-1]


class _Postings:
    """Inverted index from each hash to the positions where it occurs."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._entries = np.argsort(hashes, kind="stable")
        self._distinct, counts = np.unique(hashes, return_counts=True)
        self._bounds = arrays.lengths_to_offsets(counts)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching postings and, for each, the index of its hash in ``hashes``."""
        rows = np.searchsorted(self._distinct[:-1], hashes)
        hit_indices = np.flatnonzero(self._distinct[rows] == hashes)
        postings, offsets = arrays.take_rows(
            self._entries, self._bounds, rows[hit_indices]
        )
        return postings, np.repeat(hit_indices, np.diff(offsets))


class _TemplateIndex:
    """Index of template words and fingerprints, mapping each to its template and position."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, band: int
    ) -> None:
        terms = Terms(pa.array([template.text for template in templates], pa.string()))
        required = Terms(
            pa.array([template.required for template in templates], pa.string())
        )
        if not templates or terms.counts.min() < _GRAM:
            raise ValueError(f"give templates of at least {_GRAM} words each")
        if len(terms.codes) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"one scan takes templates of {_MAX_TEMPLATE_WORDS} words in all"
            )
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = [template.license for template in templates]
        self._lengths = terms.counts
        self._words = [
            _Postings(hashes) for hashes in np.split(terms.hashes, terms.bounds[1:-1])
        ]
        self._required = np.split(required.hashes, required.bounds[1:-1])

        ngram_hashes = arrays.hash_ngrams(terms.hashes, _GRAM)
        winnowed = arrays.find_minimisers(ngram_hashes, _WINDOW)[
            terms.window_starts(_GRAM + _WINDOW - 1)
        ]
        fingerprint_pos = np.union1d(winnowed, terms.bounds[:-1][terms.counts == _GRAM])
        self._fingerprints = _Postings(ngram_hashes[fingerprint_pos])
        self._owners = terms.owners[fingerprint_pos]
        self._places = fingerprint_pos - terms.bounds[self._owners]
        # Each missing word can cost three bigram votes. A single shared bigram is weak evidence.
        max_votes = np.bincount(self._owners)
        min_fraction = max(1 - 3 * (1 - min_coverage), 0.2) / 2
        self._votes_needed = np.where(
            max_votes > 3, np.maximum(np.ceil(min_fraction * max_votes), 2), 1
        )

    def matches(self, terms: Terms) -> Iterator[_Match]:
        """Align each text with every template that shares enough distinct fingerprints with it."""
        starts = terms.window_starts(_GRAM)
        postings, hits = self._fingerprints.look_up(
            arrays.hash_ngrams(terms.hashes, _GRAM)[starts]
        )
        pair_keys = (
            terms.owners[starts[hits]] * len(self._licenses) + self._owners[postings]
        )
        order = np.argsort(pair_keys, kind="stable")
        postings = postings[order]
        hit_pos = starts[hits[order]]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        offsets = arrays.lengths_to_offsets(counts)
        votes = np.diff(arrays.count_values_per_row(postings, offsets)[2])
        text_ids, template_ids = np.divmod(pair_keys, len(self._licenses))
        for i in np.flatnonzero(votes >= self._votes_needed[template_ids]):
            start, stop = terms.bounds[text_ids[i] : text_ids[i] + 2]
            words = terms.hashes[start:stop]
            pair_slice = slice(offsets[i], offsets[i + 1])
            for match in self._aligned(
                template_ids[i],
                words,
                postings[pair_slice],
                hit_pos[pair_slice] - start,
            ):
                yield match._replace(words=match.words + start)

    def _aligned(
        self,
        template_id: int,
        words: np.ndarray,
        postings: np.ndarray,
        hit_pos: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield all matches in one text, realigning unmatched words since one match can mask another."""
        required = self._required[template_id]
        is_unmatched = np.ones(len(words), bool)
        may_have_matches = np.isin(required, words).all()
        while may_have_matches:
            diagonals = (hit_pos - self._places[postings])[is_unmatched[hit_pos]]
            template_pos, text_pos = self._cells(
                template_id, words, is_unmatched, diagonals
            )
            n_unmatched = is_unmatched.sum()
            for score, chain in local_alignments(template_pos, text_pos):
                matched_pos = text_pos[chain]
                coverage = len(chain) / self._lengths[template_id]
                is_match = (
                    coverage >= self._min_coverage and is_unmatched[matched_pos].all()
                )
                if is_match and np.isin(required, words[matched_pos]).all():
                    is_unmatched[matched_pos] = False
                    yield _Match(
                        score, coverage, self._licenses[template_id], matched_pos
                    )
            remaining_votes = len(np.unique(postings[is_unmatched[hit_pos]]))
            may_have_matches = (
                is_unmatched.sum() < n_unmatched
                and remaining_votes >= self._votes_needed[template_id]
            )

    def _cells(
        self,
        template_id: int,
        words: np.ndarray,
        is_unmatched: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return template and text positions of equal, still unmatched words within the diagonal bands."""
        template_pos, text_pos = self._words[template_id].look_up(words)
        diagonals = np.unique(diagonals)
        cell_diagonals = text_pos - template_pos
        band_start = np.searchsorted(diagonals, cell_diagonals - self._band)
        is_valid = is_unmatched[text_pos] & (
            band_start < np.searchsorted(diagonals, cell_diagonals + self._band + 1)
        )
        return template_pos[is_valid], text_pos[is_valid]


def _select_non_overlapping_matches(
    matches: Iterator[_Match], terms: Terms
) -> Iterator[_Match]:
    is_matched = np.zeros(len(terms.codes), bool)
    for match in sorted(matches, key=lambda match: (-match.score, -match.coverage)):
        if not is_matched[match.words].any():
            is_matched[match.words] = True
            yield match
