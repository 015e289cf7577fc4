"""Align tokens from two vocabularies by byte span, to transfer labels or embeddings between them.

Both tokenisers encode the full text. An anchor is a byte offset at which both start a token with a
space, and anchors split the text into windows of token ids. A window's alignment depends only on
its ids, so each worker computes it once and caches it with those ids as the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.functions.measures import count_sum, sum_measures, zero_if_null
from dialrank.llm import arrays
from dialrank.llm.batches import temp_column_name, sanitize_utf8, with_arrow_columns
from dialrank.llm.memo import LfuCache
from dialrank.llm.token_pairs import IDS, TokenByteTable, TokenizerPair, Tokens
from dialrank.llm.vocabularies import broadcast_vocabulary
from dialrank.operators.joins import is_frequent, union_by_name
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import materialize

_ALIGNMENT_SCHEMA = """a_ids array<int>, b_ids array<int>, groups string, n_groups long,
    link_a array<int>, link_b array<int>, id_pairs array<struct<a: int, b: int, n_links: int>>"""
_WINDOW_TYPE = pa.struct(
    {"groups": pa.string(), "n_groups": pa.int32(), "link_a": IDS, "link_b": IDS}
)
_WINDOW_CACHE_BYTES = 8 << 20
# Token ids are non-negative, so this separator cannot collide with one.
_SIDE_SEPARATOR = np.int32(-1).tobytes()


def align_tokens(
    docs: DataFrame, byte_merges: str, piece_model: str, text: str = "text"
) -> DataFrame:
    """Align each full text's byte-level BPE tokens (A) with its SentencePiece tokens (B).

    ``byte_merges`` and ``piece_model`` are vocabulary paths. Adds or replaces these columns:

    - ``a_ids`` and ``b_ids``: the token ids of the text with a space prepended.
    - ``groups`` and ``n_groups``: those ids split at shared token boundaries, formatted as
      ``a1,a2|b1;a3|b2,b3``, and the number of groups.
    - ``link_a`` and ``link_b``: the token positions of each link. A link is a pair of tokens whose
      byte spans overlap.
    - ``id_pairs``: the distinct pairs of linked ids, each with its link count.

    A text gets no tokens if it is null or empty, or does not round-trip through both tokenisers.
    There is no limit on text or word length. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output.
    """
    broadcasts = [
        broadcast_vocabulary(docs.sparkSession, path)
        for path in (byte_merges, piece_model)
    ]

    def align_batch(texts: pa.Array) -> Columns:
        return _load_aligner(*(broadcast.value for broadcast in broadcasts)).align(
            texts
        )

    return with_arrow_columns(docs, align_batch, _ALIGNMENT_SCHEMA, sanitize_utf8(text))


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the documents (``n_documents``) in which each id pair ``a``, ``b`` is linked.

    ``is_best`` flags the most frequent pair for each A id, including ties. The result is the mapping
    table between the two vocabularies. Every input row counts as a document, including duplicates.
    """
    counts = aligned_df.select(F.inline("id_pairs")).groupBy("a", "b").count()
    counts = materialize(counts.withColumnRenamed("count", "n_documents"))
    # Safe to broadcast: one row per vocabulary entry, and vocabulary size is validated on load.
    max_counts = F.broadcast(
        counts.groupBy("a").agg(F.max("n_documents").alias("highest"))
    )
    is_best = (F.col("n_documents") == F.col("highest")).alias("is_best")
    return counts.join(max_counts, "a").select(*counts.columns, is_best)


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = 500_000
) -> DataFrame:
    """Add corpus-level support metrics for each row's links, based on ``pair_counts``.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the sum
    of the links' document counts. Both are 0 for rows without links. The input is materialised once,
    so drop unneeded columns first.

    Up to ``max_broadcast_pairs`` of the most frequent pairs use a broadcast join with map-side
    aggregation. The rest use a shuffle join, as none of them is frequent enough to cause skew.
    """
    row_id = temp_column_name()
    metric_cols = ("n_best", "count_sum")
    indexed_df = materialize(
        aligned_df.drop(*metric_cols).withColumn(
            row_id, F.monotonically_increasing_id()
        )
    )
    counts = materialize(pair_counts(indexed_df))
    is_hot_key = is_frequent(counts, "n_documents", max_broadcast_pairs)
    exprs = F.when(F.col("is_best"), F.col("n_links")), F.col("n_links") * F.col(
        "n_documents"
    )
    support_aggs = [
        count_sum(expr).alias(name) for expr, name in zip(exprs, metric_cols)
    ]

    unmatched_keys = (
        F.when(F.isnull("n_documents"), F.col(side)).alias(side) for side in "ab"
    )
    partial_df = indexed_df.select(row_id, F.inline("id_pairs"))
    partial_df = partial_df.join(
        F.broadcast(counts.filter(is_hot_key)), ["a", "b"], "left"
    )
    partial_df = materialize(
        partial_df.groupBy(row_id, *unmatched_keys).agg(
            *support_aggs, *sum_measures("n_links")
        )
    )
    rare_df = (
        partial_df.drop(*metric_cols)
        .join(counts.filter(~is_hot_key), ["a", "b"])
        .groupBy(row_id)
        .agg(*support_aggs)
    )
    subtotals = union_by_name(
        [partial_df.filter("a IS NULL").select(rare_df.columns), rare_df]
    )
    totals = subtotals.groupBy(row_id).agg(*sum_measures(*metric_cols))
    result_df = indexed_df.join(totals, row_id, "left").drop(row_id)
    return result_df.withColumns({name: zero_if_null(name) for name in metric_cols})


class WindowAligner:
    """Aligns batches of texts, caching the alignment of each window."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._tokenizers = tokenizers
        self._spellings = tokenizers.spellings
        self._known = LfuCache(_WINDOW_TYPE, _WINDOW_CACHE_BYTES)

    def align(self, texts: pa.Array) -> Columns:
        sides = self._tokenizers.encode(texts)
        windows = _split_at_anchors(sides, self._spellings)
        codes, alignments = self._recalled(windows)
        offsets = np.searchsorted(windows[0].bounds, sides[0].bounds)
        text_indices = arrays.offsets_to_row_indices(offsets)
        groups = arrays.to_arrow_lists(alignments.field("groups").take(codes), offsets)
        columns = {
            "groups": pc.binary_join(groups, ";"),
            "n_groups": arrays.sum_per_row(
                alignments.field("n_groups").to_numpy()[codes], offsets
            ),
        }
        linked_ids = []
        for name, side, side_windows in zip("ab", sides, windows):
            positions, link_offsets = Tokens.of(alignments.field(f"link_{name}")).take(
                codes
            )
            n_links = np.diff(link_offsets)
            link_offsets = link_offsets[offsets]
            window_starts = (
                side_windows.bounds[:-1] - side.bounds[text_indices]
            ).astype(np.int32)
            columns[f"{name}_ids"] = arrays.to_arrow_lists(*side)
            columns[f"link_{name}"] = arrays.to_arrow_lists(
                positions + window_starts.repeat(n_links), link_offsets
            )
            linked_ids.append(
                side.ids[positions + side_windows.bounds[:-1].repeat(n_links)]
            )
        return columns | {"id_pairs": self._id_pairs(*linked_ids, link_offsets)}

    def _recalled(self, windows: Sequence[Tokens]) -> tuple[np.ndarray, pa.Array]:
        """Deduplicate windows and return their inverse indices and the distinct alignments."""
        packed_ids = (
            arrays.to_arrow_strings(w.ids, w.bounds * w.ids.itemsize) for w in windows
        )
        keys = pc.binary_join_element_wise(
            *(ids.view(pa.binary()) for ids in packed_ids), _SIDE_SEPARATOR
        )
        codes, distinct_keys = arrays.factorize(keys)
        window_indices = np.empty(len(distinct_keys), np.int64)
        window_indices[codes] = np.arange(len(codes))

        def align_uncached(misses: np.ndarray) -> pa.Array:
            return _aligned(
                [side.take(window_indices[misses]) for side in windows], self._spellings
            )

        return codes, self._known.recall(distinct_keys, align_uncached)

    def _id_pairs(self, a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> pa.Array:
        bits = max(len(table.lengths) for table in self._spellings).bit_length()
        keys = (arrays.offsets_to_row_indices(offsets) << bits | a) << bits | b
        keys, n_links = np.unique(keys, return_counts=True)
        fields = keys >> bits & (1 << bits) - 1, keys & (1 << bits) - 1, n_links
        pairs = pa.StructArray.from_arrays(
            np.array(fields, np.int32), ["a", "b", "n_links"]
        )
        return arrays.to_arrow_lists(
            pairs, np.searchsorted(keys, np.arange(len(offsets)) << 2 * bits)
        )


@lru_cache(maxsize=1)
def _load_aligner(byte_merges: bytes, piece_model: bytes) -> WindowAligner:
    """Build the aligner, cached so that each worker loads the vocabularies only once."""
    return WindowAligner(TokenizerPair(byte_merges, piece_model))


def _split_at_anchors(
    sides: Sequence[Tokens], spellings: Sequence[TokenByteTable]
) -> list[Tokens]:
    """Split both token sequences before space-prefixed tokens that start at the same byte offset.

    Every text starts with such a token, so windows never cross text boundaries.
    """
    candidates = [
        np.flatnonzero(table.opens_with_space[side.ids])
        for side, table in zip(sides, spellings)
    ]
    byte_offsets = [
        arrays.lengths_to_offsets(table.lengths[side.ids])
        for side, table in zip(sides, spellings)
    ]
    anchor_masks = _shared_offset_masks(
        [offsets[indices] for offsets, indices in zip(byte_offsets, candidates)]
    )
    return [
        Tokens(side.ids, np.append(indices[is_anchor], len(side.ids)))
        for side, indices, is_anchor in zip(sides, candidates, anchor_masks)
    ]


def _aligned(
    windows: Sequence[Tokens], spellings: Sequence[TokenByteTable]
) -> pa.Array:
    """Compute each window's groups and links. A link ends wherever a token ends on either side."""
    ends = [
        np.cumsum(table.lengths[side.ids]) for side, table in zip(windows, spellings)
    ]
    group_end_masks = _shared_offset_masks(ends)
    link_ends = np.sort(np.append(ends[0], ends[1][~group_end_masks[1]]), kind="stable")
    link_offsets = np.searchsorted(
        link_ends, np.append(0, ends[0])[windows[0].bounds], "right"
    )

    group_strings, links = [], []
    for side, token_ends, is_group_end in zip(windows, ends, group_end_masks):
        group_offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
        id_strings = pa.array(side.ids).cast(pa.string())
        group_strings.append(
            pc.binary_join(arrays.to_arrow_lists(id_strings, group_offsets), ",")
        )
        positions = np.searchsorted(token_ends, link_ends)
        positions -= side.bounds[:-1].repeat(np.diff(link_offsets))
        links.append(arrays.to_arrow_lists(positions.astype(np.int32), link_offsets))

    offsets = arrays.lengths_to_offsets(group_end_masks[0])[windows[0].bounds]
    groups = pc.binary_join(
        arrays.to_arrow_lists(
            pc.binary_join_element_wise(*group_strings, "|"), offsets
        ),
        ";",
    )
    fields = [groups, np.diff(offsets).astype(np.int32), *links]
    return pa.StructArray.from_arrays(fields, fields=_WINDOW_TYPE)


def _shared_offset_masks(offsets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return a mask for each side marking the byte offsets that are present on both."""
    a, b = offsets
    return [np.isin(a, b, kind="table"), np.isin(b, a, kind="table")]
