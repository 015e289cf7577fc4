"""Near-duplicate document detection using SuperMinHash, LSH banding, verification and union-find.

Documents that share an LSH bucket are candidates, and are linked if the Jaccard similarity of their
full shingle sets meets the threshold. Candidate pairs are never enumerated, since a single bucket
may contain a third of the corpus:

1. Documents with identical shingle sets are deduplicated first, leaving one representative.
2. Each candidate is compared with one hub, the most central document in its buckets. This links
   most of each duplicate cluster, at a cost linear in its size.
3. Where many candidates remain unresolved, each is compared with one block of its group. This
   repeats as long as each pass at least halves their number.
4. Groups that are still oversized, such as pages sharing a template, are split using the rarest
   shingles of their documents. This prefix filter (Xiao et al., 2008) has no false negatives.
5. Buckets that still span multiple components are searched exhaustively, in tiles of bounded size.
   Buckets whose hubs share a component are searched together to avoid repeating work across bands.

Bucket sizes are not capped: any two documents that share a bucket are either compared or connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import (
    map_slices,
    deduplicate_by_key,
    sanitize_utf8,
    with_arrow_columns,
)
from dialrank.llm.components import EDGE_SCHEMA, connected_components
from dialrank.llm.superminhash import band_keys, shingle_sets
from dialrank.operators.joins import fan_out, join_skewed
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize, materialize_with_cleanup

# Sizes of a tile's two blocks, in shingles. A fixed per-document overhead bounds the row count.
_HUB_BLOCK = 50_000
_SEARCH_BLOCK = 500_000
_DOCUMENT_WEIGHT = 400
_MATRIX_CELLS = 1 << 22
# Up to this many probe blocks, searching a group exhaustively is cheaper than another pass.
_FEW_BLOCKS = 4

# Partner blocks for each block, when probes are compared with their whole group or a single block.
_EVERY_BLOCK = "sequence(0, n_probing + if(is_probe, n_other, 0) - 1)"
_ONE_BLOCK = """CASE WHEN is_probe THEN array(n_probing + block % n_other)
                     WHEN block < 2 * n_probing
                     THEN sequence(block - n_probing, n_probing - 1, n_other) END"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters.

    A pair with Jaccard similarity ``s`` shares no bucket with probability ``(1 - s**rows)**bands``.
    With the defaults, that is 1 in 80,000 for a pair at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component ID is the smallest key in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. Rows that share a key count as one document.
    A row with a null key is kept and has no component. Texts are never truncated. Other columns
    are ignored, and empty input produces no rows.
    """
    texts = _select_texts(docs, key, text)
    sketches = _compute_sketches(texts, similarity)
    duplicates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_components(texts, sketches, similarity),
    )
    return sketches.join(duplicates, "id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns, one per key."""
    texts = _select_texts(docs, key, text)
    duplicates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_components(
            texts, _compute_sketches(texts, similarity), similarity
        ),
    )
    unique_docs = deduplicate_by_key(docs, key, text)
    return unique_docs.join(
        duplicates, unique_docs[key] == duplicates["id"], "anti"
    ).union(docs.filter(F.isnull(key)))


def _select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        keys = band_keys(shingles, offsets, similarity.bands, similarity.rows)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "buckets": arrays.to_arrow_lists(
                keys.ravel(), np.arange(len(offsets)) * similarity.bands
            ),
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    return materialize(
        with_arrow_columns(texts, sketch_batch, schema, sanitize_utf8("text")).drop(
            "text"
        )
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each duplicate to the smallest ID in its component, omitting that representative."""
    sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(sketches)
    version_keys = ["id", "digest"]
    members = _find_shared_buckets(
        sketches.dropDuplicates(version_keys).join(
            exact_duplicates, version_keys, "anti"
        )
    )
    sets = _build_shingle_sets(
        texts.join(members.select("id").distinct(), "id", "semi"), similarity
    )

    verify = partial(_verify_candidates, sets=sets, threshold=similarity.threshold)
    components = connected_components(
        verify(*_assign_blocks(_build_hub_groups(members), _HUB_BLOCK), _EVERY_BLOCK)
    )
    backlog = inf
    while True:
        groups, blocks = _assign_blocks(
            _unresolved_groups(members, components), _SEARCH_BLOCK
        )
        oversized = blocks.filter(F.col("n_probing") > _FEW_BLOCKS)
        previous_backlog = backlog
        backlog = oversized.agg(F.sum("n_probing")).first()[0]
        if not backlog or backlog > previous_backlog / 2:
            break
        components = connected_components(
            components.union(verify(groups, blocks, _ONE_BLOCK))
        )
    if backlog:
        oversized_groups = groups.join(oversized, "group", "semi")
        subgroups = _apply_prefix_filter(oversized_groups, sets, similarity.threshold)
        groups, blocks = _assign_blocks(
            groups.join(oversized, "group", "anti").union(subgroups), _SEARCH_BLOCK
        )
    remaining_edges = verify(groups, blocks, _EVERY_BLOCK)
    return connected_components(
        exact_duplicates.drop("digest").union(components).union(remaining_edges)
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digest_stats = sketches.groupBy("digest").agg(
        F.min("id").alias("component"), F.count("*").alias("n")
    )
    duplicates = sketches.join(
        materialize(digest_stats.filter("n > 1")), "digest"
    ).filter("id != component")
    return materialize(duplicates.select("id", "component", "digest"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each shared bucket's members and its hub, the member with the most LSH collisions."""
    members = sketches.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    collision_count = F.sum("count").over(Window.partitionBy("id"))
    members = materialize(
        members.join(bucket_sizes, "bucket").withColumn("meetings", collision_count)
    )
    hubs = members.groupBy("bucket").agg(F.max(F.struct("meetings", "id")).alias("hub"))
    return materialize(
        members.join(materialize(hubs), "bucket").drop("count", "meetings")
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(batch, similarity.shingle_words)
        return {"shingles": [shingles[a:b].tobytes() for a, b in pairwise(offsets)]}

    sets = with_arrow_columns(
        texts.distinct(), shingle_batch, "shingles binary", sanitize_utf8("text")
    )
    return materialize(sets.drop("text"))


def _build_hub_groups(members: DataFrame) -> DataFrame:
    """Group documents by their highest-ranked hub, with the hub as the group's only probe."""
    documents = members.groupBy("id").agg(
        F.max("hub")["id"].alias("hub"), F.max("n_shingles").alias("n_shingles")
    )
    member_cols = {
        "component": F.col("id"),
        "size": F.col("n_shingles"),
        "is_probe": False,
    }
    probe_cols = {
        "component": F.col("hub"),
        "size": F.lit(0).cast("long"),
        "is_probe": True,
    }
    group_rows = fan_out(documents.filter("id != hub"), [member_cols, probe_cols])
    return group_rows.selectExpr(
        "hub AS group", "component AS id", *probe_cols
    ).distinct()


def _unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. Those outside the hub's component are probes."""
    labeled = members.join(components, "id", "left")
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "id"))
    )
    buckets = labeled.groupBy("bucket").agg(
        F.max(F.when(F.col("id") == F.col("hub.id"), F.col("component"))).alias(
            "group"
        ),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    unresolved = labeled.join(materialize(buckets.filter("is_open")), "bucket")
    columns = (
        "group",
        "id",
        "component",
        "n_shingles AS size",
        "component != group AS is_probe",
    )
    return unresolved.selectExpr(*columns).distinct()


def _apply_prefix_filter(
    groups: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split groups into subgroups with no edges between them, and drop documents that cannot match.

    With each set sorted rarest shingle first within its group, the overlap of two sets is bounded
    by the shingles remaining in either at their first common shingle. Each position in a set thus
    implies a maximum size for a matching set (``room``), and past a short prefix no size qualifies.
    Documents are connected into subgroups by the shingles that could be the first common shingle
    of documents from different components.
    """

    def explode_shingles(shingles: pa.Array, *columns: pa.Array) -> Iterator[Columns]:
        values, offsets = arrays.unpack_rows(shingles.to_pylist(), np.int64)
        doc_indices = arrays.offsets_to_row_indices(offsets)
        repeated = (column.take(doc_indices) for column in columns)
        yield {
            "token": values,
            "size": np.diff(offsets)[doc_indices],
            **dict(zip(member_keys, repeated)),
        }

    member_keys = ["group", "id", "version", "component"]
    members = groups.join(sets, "id").withColumn("version", F.xxhash64("shingles"))
    schema = ", ".join(f"{name} long" for name in ["token", "size", *member_keys])
    tokens = map_slices(
        members.select("shingles", *member_keys), explode_shingles, schema
    )
    tokens = materialize(tokens.withColumn("token", F.xxhash64("group", "token")))
    shared_tokens = materialize(tokens.groupBy("token").count().filter("count > 1"))

    frequency_window = Window.partitionBy(*member_keys).orderBy(
        F.desc("count"), F.desc("token")
    )
    n_remaining = F.dense_rank().over(frequency_window)
    prefixes = materialize(
        join_skewed(tokens, shared_tokens, "token", "count")
        .withColumn("room", F.ceil(n_remaining * (1 + 1 / threshold)) - F.col("size"))
        .filter(F.col("room") >= F.floor(F.col("size") * threshold))
    )
    token_stats = prefixes.groupBy("token").agg(
        F.count("*").alias("n"),
        F.min("id").alias("first"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    candidates = join_skewed(
        prefixes, materialize(token_stats.filter("is_open")), "token", "n"
    )
    candidates = candidates.filter("least_size <= room AND size <= most_room").select(
        "group", "id", "first"
    )
    candidates = materialize(candidates.distinct())
    subgroups = connected_components(candidates.drop("group"))
    labeled = groups.join(candidates, ["group", "id"], "semi").join(
        subgroups.toDF("id", "part"), "id", "left"
    )
    subgroup_key = F.xxhash64("group", F.coalesce("part", "id"))
    return labeled.withColumn("group", subgroup_key).select(groups.columns)


def _assign_blocks(groups: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the materialized groups and each group's number of probe and non-probe hash blocks."""
    groups = materialize(groups)
    weight = f"least(size + {_DOCUMENT_WEIGHT}, {block_size})"
    blocks = groups.groupBy("group").agg(
        F.expr(f"ceil(sum(if(is_probe, {weight}, 0)) / {block_size})").alias(
            "n_probing"
        ),
        F.expr(f"ceil(sum(if(is_probe, 0, {weight})) / {block_size})").alias("n_other"),
    )
    return groups, materialize(blocks)


def _verify_candidates(
    groups: DataFrame,
    blocks: DataFrame,
    partners: str,
    sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Compare probes with all documents in their tiles and return edges spanning the matches.

    A tile is a block of probes paired with one other block.
    """
    block_expr = "if(is_probe, pmod(xxhash64(id), n_probing), n_probing + pmod(xxhash64(id), n_other))"
    tiles = (
        groups.join(blocks, "group")
        .join(sets, "id")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode({partners}) AS partner")
        .filter("block != partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("group", "low", "high", "component", "is_probe", "shingles")
    )
    find_edges = partial(
        _link_tile, threshold=Fraction(threshold).limit_denominator(1_000_000)
    )
    return map_groups(tiles, ["group", "low", "high"], find_edges, EDGE_SCHEMA)


def _link_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    shingles, offsets = arrays.unpack_rows(tile["shingles"].to_pylist(), np.int64)
    _, codes, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)
    doc_indices = arrays.offsets_to_row_indices(offsets)
    numerator, denominator = threshold.as_integer_ratio()

    # Prune documents with too many unshared shingles to reach the threshold in this tile.
    is_shared = doc_frequencies[codes] > 1
    may_match = (
        arrays.sum_per_row(is_shared, offsets) * denominator >= sizes * numerator
    )
    shingle_mask = is_shared & may_match[doc_indices]
    sizes = sizes[may_match]
    components = tile["component"].to_numpy()[may_match]
    probes = np.flatnonzero(tile["is_probe"].to_numpy()[may_match])

    merged = components.copy()
    for probe, overlap in zip(
        probes,
        _count_shared_shingles(doc_indices[shingle_mask], codes[shingle_mask], probes),
    ):
        is_similar = (
            overlap * denominator >= (sizes + sizes[probe] - overlap) * numerator
        )
        linked = np.append(merged[is_similar], merged[probe])
        if linked.min() != linked.max():
            merged[np.isin(merged, linked)] = linked.min()
    is_relabeled = merged != components
    return {"id": components[is_relabeled], "component": merged[is_relabeled]}


def _count_shared_shingles(
    doc_indices: np.ndarray, shingles: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with each document by multiplying incidence matrices."""
    documents, rows = np.unique(doc_indices, return_inverse=True)
    unique_shingles, columns = np.unique(shingles, return_inverse=True)
    overlaps = np.zeros((len(probes), len(documents)), np.int64)
    width = _MATRIX_CELLS // (len(documents) + 1) + 1
    for start in range(0, len(unique_shingles), width):
        in_chunk = (start <= columns) & (columns < start + width)
        incidence = np.zeros(
            (len(documents), min(width, len(unique_shingles) - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        np.add(
            overlaps, incidence[probes] @ incidence.T, out=overlaps, casting="unsafe"
        )
    return overlaps
