"""Cross-document passage deduplication using a sparse, word-level suffix array.

Each window of ``min_words`` words selects a seed: its minimiser, the n-gram with the smallest hash.
Identical windows select the same seed, so only suffixes that start at seeds are kept, about one in
twenty. Suffixes with a repeated seed are sharded by seed. Each shard sorts its suffixes, compares
neighbours to extend matches to the right, and does the same in reverse to extend them to the left.

The suffixes of a frequent seed are split across many shards. Within a shard, a window is a known
duplicate in all but the first document containing it, so only those first occurrences are compared
across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import (
    map_slices,
    deduplicate_by_key,
    sanitize_utf8,
    with_arrow_columns,
)
from dialrank.llm.words import Words
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize, materialize_with_cleanup

_SHARD_SUFFIXES = 1024
_PIECE_SUFFIXES = 256
_CONTEXTS_PER_BATCH = 4096

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = (
    "id long, first int, stop int, is_shared boolean, is_copy boolean, fingerprint long"
)


@dataclass(frozen=True)
class PassageRule:
    """Passages must have at least ``min_words`` words. ``seed_words`` only affects performance."""

    min_words: int = 50
    seed_words: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must be from 1 to min_words")

    @property
    def reach(self) -> int:
        """The maximum offset of a seed within its window, in words."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer ``key``, repeated spans and deduplicated ``text``.

    ``repeated_spans`` covers every sequence of ``min_words`` words that also occurs in another
    document. ``removed_spans`` covers those that occur in a document with a smaller key, so the
    first document keeps its text. Spans are in code points, end exclusive, and ``n_repeated_words``
    and ``n_removed_words`` count their words. Words are compared exactly, ignoring the whitespace
    between them.

    Null texts, short texts and rows with a null key have no spans and are left unchanged. Among
    rows that share a key, the one whose text sorts first is returned. Texts are never truncated.
    Other columns are ignored, and empty input produces no rows.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"), sanitize_utf8(text).alias("text")
    )
    texts = deduplicate_by_key(rows, "id", "text")
    suffixes = materialize_with_cleanup(
        docs.sparkSession, partial(_find_repeated_suffixes, rows, rule)
    )
    shards = _with_context(texts, suffixes, rule)
    matches = _settled(
        map_groups(shards, ["shard"], partial(_match_shard, rule=rule), _MATCHES_SCHEMA)
    )
    matches_agg = F.collect_list(F.struct("first", "stop", "is_copy")).alias("matches")
    matched = texts.join(matches.groupBy("id").agg(matches_agg), "id", "left")
    matched = matched.unionByName(rows.filter("id IS NULL"), allowMissingColumns=True)

    schema = (
        f"n_repeated_words long, n_removed_words long, repeated_spans {_SPANS_TYPE}, "
        f"removed_spans {_SPANS_TYPE}, shortened string"
    )
    matched_text = F.when(F.isnotnull("matches"), F.col("text"))
    return with_arrow_columns(
        matched, _remove_spans, schema, matched_text, "matches"
    ).select(
        F.col("id").alias(key),
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
        F.expr("if(n_removed_words > 0, shortened, text)").alias(text),
    )


def _select_suffixes(words: Words, rule: PassageRule) -> tuple[np.ndarray, ...]:
    """Return each selected suffix's seed hash, position, and first and last window selecting it."""
    seeds = arrays.hash_ngrams(words.hashes, rule.seed_words)
    windows = words.window_starts(rule.min_words)
    minimisers = arrays.find_minimisers(seeds, rule.reach + 1)[windows]
    first_indices = np.flatnonzero(np.diff(minimisers, prepend=-1))
    last_indices = np.flatnonzero(np.diff(minimisers, append=-1))
    return (
        seeds[minimisers[first_indices]],
        minimisers[first_indices],
        windows[first_indices],
        windows[last_indices],
    )


def _find_repeated_suffixes(rows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the suffixes with a repeated seed, each with a salted partition key (``piece``).

    Partition size and partition count both grow at most as the square root of the seed's frequency.
    """

    def extract_seeds(texts: pa.Array, ids: pa.Array) -> Iterator[Columns]:
        words = Words(texts)
        seeds, positions, _, _ = _select_suffixes(words, rule)
        doc_indices = words.owners[positions]
        positions = positions - words.bounds[doc_indices]
        yield {
            "seed": seeds.view(np.int64),
            "id": ids.take(doc_indices),
            "position": positions,
        }

    texts = rows.filter("id IS NOT NULL").select("text", "id")
    suffixes = materialize(
        map_slices(texts, extract_seeds, "seed long, id long, position int")
    )
    n_salts = F.ceil(
        F.col("count") / F.greatest(F.sqrt("count"), F.lit(_PIECE_SUFFIXES))
    )
    seeds = (
        suffixes.groupBy("seed")
        .count()
        .filter("count > 1")
        .select("seed", n_salts.alias("n"))
    )
    salted_key = F.xxhash64("seed", F.pmod(F.xxhash64("id", "position"), "n"))
    return suffixes.join(materialize(seeds), "seed").select(
        "id", "position", salted_key.alias("piece"), (F.col("n") > 1).alias("is_split")
    )


def _with_context(
    texts: DataFrame, suffixes: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add each suffix's window text, starting at word ``first``, ``lead`` words before the seed."""

    def extract_contexts(
        batch: pa.Array, ids: pa.Array, lists: pa.Array
    ) -> Iterator[Columns]:
        words = Words(batch)
        _, positions, first_windows, last_windows = _select_suffixes(words, rule)
        requests, offsets = arrays.from_arrow_lists(lists)
        request_docs = arrays.offsets_to_row_indices(offsets)
        seed_docs = words.owners[positions]
        request_keys = request_docs << 32 | requests.field("position").to_numpy()
        seed_keys = seed_docs << 32 | positions - words.bounds[seed_docs]
        _, all_seed_rows, all_request_rows = np.intersect1d(
            seed_keys, request_keys, return_indices=True
        )
        for batch_start in range(0, len(all_seed_rows), _CONTEXTS_PER_BATCH):
            seed_rows, request_rows = (
                a[batch_start : batch_start + _CONTEXTS_PER_BATCH]
                for a in (all_seed_rows, all_request_rows)
            )
            starts = words.starts[first_windows[seed_rows]]
            lengths = words.ends[last_windows[seed_rows] + rule.min_words - 1] - starts
            contexts = words.data[arrays.concat_ranges(starts, lengths)]
            yield {
                "shard": requests.field("shard").take(request_rows),
                "is_split": requests.field("is_split").take(request_rows),
                "id": ids.take(request_docs[request_rows]),
                "first": first_windows[seed_rows]
                - words.bounds[request_docs[request_rows]],
                "lead": positions[seed_rows] - first_windows[seed_rows],
                "context": arrays.to_arrow_strings(
                    contexts, arrays.lengths_to_offsets(lengths)
                ),
            }

    shard = F.pmod("piece", F.lit(suffixes.count() // _SHARD_SUFFIXES + 1)).alias(
        "shard"
    )
    requests_agg = F.collect_set(F.struct("position", shard, "is_split")).alias(
        "wanted"
    )
    documents = texts.join(suffixes.groupBy("id").agg(requests_agg), "id").select(
        "text", "id", "wanted"
    )
    schema = (
        "shard long, is_split boolean, id long, first int, lead int, context string"
    )
    return map_slices(documents, extract_contexts, schema)


class _SortedSuffixes:
    """Lexicographically sorted rows of word codes, with their longest common prefix (LCP) array."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
        matches_previous = rows[order] == rows[np.roll(order, 1)]
        self._common = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        self._places = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return a class ID for each row, shared by rows with the same first ``length`` words."""
        return np.cumsum(self._common < length)[self._places]


def _match_shard(shard: pa.Table, rule: PassageRule) -> Columns:
    """Match the shard's windows. Column ``c`` starts ``reach - c`` words before the seed."""
    words = Words(shard["context"].combine_chunks())
    ids, seed_offsets, is_split = (
        shard[name].to_numpy() for name in ("id", "lead", "is_split")
    )
    n, width = len(ids), rule.reach + 1
    first_column = rule.reach - seed_offsets
    row_starts = shard["first"].to_numpy() - first_column
    grid = np.full((n, rule.reach + rule.min_words), -1, np.int32)
    grid[words.owners, arrays.concat_ranges(first_column, words.counts)] = words.codes
    forward_suffixes = _SortedSuffixes(grid[:, rule.reach :])
    reverse_suffixes = _SortedSuffixes(grid[:, rule.reach :: -1])

    is_valid = (grid[:, :width] >= 0) & (grid[:, -width:] >= 0)
    is_shared, is_copy = np.zeros((2, n, width), bool)
    for column in range(width):
        rows = np.flatnonzero(is_valid[:, column])
        right = forward_suffixes.classes(rule.seed_words + column)[rows]
        left = reverse_suffixes.classes(width - column)[rows]
        _, first_indices, class_ids = np.unique(
            right << 32 | left, return_index=True, return_inverse=True
        )
        min_doc_ids = ids[rows[first_indices]]
        np.minimum.at(min_doc_ids, class_ids, ids[rows])
        is_copy[rows, column] = is_later_doc = ids[rows] > min_doc_ids[class_ids]
        is_shared[rows, column] = np.bincount(class_ids, is_later_doc)[class_ids] > 0

    def find_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.runs(mask.ravel(), np.arange(n + 1) * width)

    is_unresolved = is_valid & ~is_copy & is_split[:, None]
    unresolved = np.flatnonzero(is_unresolved)
    ranges = (
        (unresolved, unresolved + 1),
        find_ranges(is_copy),
        find_ranges(is_shared & ~is_copy & ~is_unresolved),
    )
    starts, stops = (np.concatenate(endpoints) for endpoints in zip(*ranges))
    rows, columns = np.divmod(starts, width)
    fingerprints = arrays.hash_ngrams(words.hashes, rule.min_words).view(np.int64)
    fingerprints = fingerprints[words.bounds[rows] + columns - first_column[rows]]
    return {
        "id": ids[rows],
        "first": row_starts[rows] + columns,
        "stop": row_starts[rows] + columns + (stops - starts - 1) + rule.min_words,
        "is_shared": is_shared[rows, columns],
        "is_copy": is_copy[rows, columns],
        "fingerprint": pa.array(fingerprints, mask=~is_unresolved[rows, columns]),
    }


def _settled(matches: DataFrame) -> DataFrame:
    """Resolve matches across shards. Only first occurrences under split seeds have fingerprints."""
    match_window = Window.partitionBy(
        F.coalesce("fingerprint", F.xxhash64("id", "first"))
    )
    resolved = matches.withColumns(
        {
            "is_copy": F.col("is_copy")
            | (F.col("id") > F.min("id").over(match_window)),
            "is_shared": F.col("is_shared")
            | (F.min("id").over(match_window) < F.max("id").over(match_window)),
        }
    )
    return resolved.filter("is_shared")


def _remove_spans(texts: pa.Array, lists: pa.Array) -> Columns:
    words = Words(texts)
    matches, offsets = arrays.from_arrow_lists(lists)
    doc_starts = words.bounds[arrays.offsets_to_row_indices(offsets)]
    match_starts, match_stops = (
        doc_starts + matches.field(name).to_numpy() for name in ("first", "stop")
    )
    duplicate_indices = np.flatnonzero(matches.field("is_copy"))

    columns = {}
    for name, selection in (("repeated", slice(None)), ("removed", duplicate_indices)):
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(coverage_deltas, match_starts[selection], 1)
        np.add.at(coverage_deltas, match_stops[selection], -1)
        is_covered = np.cumsum(coverage_deltas)[:-1] > 0
        starts, stops = arrays.runs(is_covered, words.bounds)
        spans = pa.StructArray.from_arrays(
            words.character_spans(starts, stops), ["start", "end"]
        )
        columns[f"n_{name}_words"] = arrays.sum_per_row(is_covered, words.bounds)
        columns[f"{name}_spans"] = arrays.to_arrow_lists(
            spans, np.searchsorted(starts, words.bounds)
        )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[starts], words.ends[stops - 1] - words.starts[starts]
        )
    ] = False
    lengths = arrays.sum_per_row(keep_mask, words.text_bounds)
    return columns | {
        "shortened": arrays.to_arrow_strings(
            words.data[keep_mask], arrays.lengths_to_offsets(lengths)
        )
    }
