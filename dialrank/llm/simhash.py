"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

Identical fingerprints are combined map-side into one representative. The upper levels of each tree
are fitted on a sample and partition the distinct fingerprints into shards. Each fingerprint is
indexed in one shard and also queries the shards its search radius overlaps. Each task builds the
subtree for its shard, finds the exact pairs, and returns only the edges of a spanning forest.

The sample affects shard balance, never which pairs are found. Texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import map_slices, uniform, sanitize_utf8, with_arrow_columns
from dialrank.llm.components import EDGE_SCHEMA, connected_components, union_find
from dialrank.llm.vantage_tree import HALF_MASKS, VantageTree, find_near_pairs
from dialrank.llm.words import Words
from dialrank.operators.joins import join_skewed
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize, materialize_with_cleanup

_SEED = 42
_SAMPLE_PER_SHARD = 32
_MIN_SHARD_SIZE = 256


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the SimHash of each full text, as a long.

    A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates. Words in a
    shingle are ASCII-lowercased and joined by spaces. A text shorter than ``shingle_words`` forms a
    single shingle, and a text that is null or has no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute(texts: pa.Array) -> Columns:
        return {"fingerprint": _fingerprints(texts, shingle_words)}

    return with_arrow_columns(docs, compute, "fingerprint long", sanitize_utf8(text))


def simhash_groups(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Texts are never truncated. Null and empty texts have fingerprint 0, so they share a group.
    See ``fingerprint_groups`` for the matching rule and handling of duplicate rows and null keys.
    """
    texts = docs.select(key, F.col(text).alias("text"))
    return fingerprint_groups(with_simhash(texts, shingle_words), max_distance, key)


def fingerprint_groups(
    df: DataFrame,
    max_distance: int = 3,
    key: str = "doc_id",
    shard_size: int = 1 << 17,
    max_sample: int = 1 << 22,
) -> DataFrame:
    """Find connected components of rows with fingerprints within Hamming distance ``max_distance``.

    Each component is identified by its smallest key, and that row is kept. Every row has a result,
    and rows with the same key share a component. A null key or fingerprint produces no edges.
    Other columns are ignored, and empty input returns no rows.

    Each task handles about ``shard_size`` fingerprints and as many queries. The trees' upper levels
    are fitted on a sample of 32 fingerprints per shard, capped at ``max_sample`` in total.
    """
    if not 0 <= max_distance <= 64 or min(shard_size, max_sample) < 1:
        raise ValueError("the distance must be from 0 to 64, and the sizes positive")
    fingerprints = materialize(
        df.select(F.col(key).cast("long").alias("id"), "fingerprint")
    )

    def find_components() -> DataFrame:
        valid_df = fingerprints.dropna()
        min_id = F.min("id").alias("component")
        distinct_df = materialize(
            valid_df.groupBy("fingerprint").agg(min_id, F.count("*").alias("n"))
        )
        duplicates = join_skewed(
            valid_df, distinct_df.filter("n > 1"), "fingerprint", "n"
        )
        trees = _build_routing_trees(distinct_df, max_distance, shard_size, max_sample)
        tiles = _split_into_tiles(_route_to_shards(distinct_df, trees), shard_size)
        search = partial(_spanning_links, max_distance=max_distance)
        edges = map_groups(
            tiles, ["shard", "held_block", "asking_block"], search, EDGE_SCHEMA
        )
        return connected_components(edges.union(duplicates.select("id", "component")))

    return fingerprints.join(
        materialize_with_cleanup(df.sparkSession, find_components), "id", "left"
    ).select(
        F.col("id").alias(key),
        "fingerprint",
        F.coalesce("component", "id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(words.distinct, " ", "").take(
        words.codes
    )
    data, offsets = arrays.from_arrow_strings(delimited_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    stops = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)

    content = data.tobytes()
    spans = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
    hashes = np.array(
        [xxhash.xxh64_intdigest(content[a:b], _SEED) for a, b in spans], "<u8"
    )
    row_offsets = arrays.lengths_to_offsets(counts)
    fingerprints = np.zeros(len(counts), np.uint64)
    for byte_index, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            is_set = 2 * arrays.sum_per_row(byte >> bit & 1, row_offsets) > counts
            fingerprints |= is_set.astype(np.uint64) << np.uint64(8 * byte_index + bit)
    return fingerprints.view(np.int64)


def _build_routing_trees(
    distinct_df: DataFrame, max_distance: int, shard_size: int, max_sample: int
) -> list[VantageTree]:
    """Fit one tree per fingerprint half, with enough task-sized leaves to keep the cluster busy."""
    n_distinct = distinct_df.count()
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(
        n_distinct // shard_size + 1, min(n_partitions, n_distinct // _MIN_SHARD_SIZE)
    )
    sample_size = min(n_shards * _SAMPLE_PER_SHARD, max_sample)
    sample = distinct_df.filter(
        uniform("fingerprint") * n_distinct < sample_size
    ).select("fingerprint")
    points = _to_uint64(
        sample.orderBy(uniform("fingerprint")).limit(sample_size).toArrow()[0]
    )
    depth = max(sample_size // _SAMPLE_PER_SHARD - 1, 0).bit_length()
    return [
        VantageTree.fit(points, depth, half_mask, max_distance)
        for half_mask in HALF_MASKS
    ]


def _route_to_shards(distinct_df: DataFrame, trees: list[VantageTree]) -> DataFrame:
    """Assign each fingerprint to its shard, and route queries there and to lower-numbered shards.

    A cross-shard pair is therefore found only once, by the query from the higher-numbered shard.
    """
    broadcast_trees = distinct_df.sparkSession.sparkContext.broadcast(trees)

    def route(fingerprints: pa.Array, ids: pa.Array) -> Iterator[Columns]:
        points = _to_uint64(fingerprints)
        for tree_index, tree in enumerate(broadcast_trees.value):
            for batch in tree.portions(len(points)):
                assigned_leaves = tree.homes(points[batch])
                query_indices, leaves = tree.visits(points[batch])
                should_query = leaves <= assigned_leaves[query_indices]
                rows = np.append(batch, batch[query_indices[should_query]])
                yield {
                    "shard": np.append(assigned_leaves, leaves[should_query])
                    * len(HALF_MASKS)
                    + tree_index,
                    "is_query": np.arange(len(rows)) >= len(batch),
                    "fingerprint": fingerprints.take(rows),
                    "id": ids.take(rows),
                }

    schema = "shard long, is_query boolean, fingerprint long, id long"
    return materialize(
        map_slices(distinct_df.select("fingerprint", "component"), route, schema)
    )


def _split_into_tiles(routed_df: DataFrame, shard_size: int) -> DataFrame:
    """Split shards with too many indexed rows or queries into blocks. Most shards are one tile."""
    predicates = {"n_held": ~F.col("is_query"), "n_asking": F.col("is_query")}
    block_counts = routed_df.groupBy("shard").agg(
        *(
            F.ceil(F.count_if(predicate) / shard_size).alias(name)
            for name, predicate in predicates.items()
        )
    )

    def build_block_expr(condition: str, count_col: str) -> str:
        return f"explode(if({condition}, array(pmod(xxhash64(id), {count_col})), sequence(0, {count_col} - 1)))"

    # Safe to broadcast: there is one row per shard, and the sample size bounds the shard count.
    return (
        routed_df.join(F.broadcast(block_counts.filter("n_held > 0")), "shard")
        .withColumn("held_block", F.expr(build_block_expr("NOT is_query", "n_held")))
        .withColumn("asking_block", F.expr(build_block_expr("is_query", "n_asking")))
        .drop(*predicates)
    )


def _spanning_links(tile: pa.Table, max_distance: int) -> Columns:
    query_rows = tile.filter(tile["is_query"])
    indexed_rows = tile.filter(pc.invert(tile["is_query"]))
    points = _to_uint64(indexed_rows["fingerprint"])
    queries = _to_uint64(query_rows["fingerprint"])
    indexed_ids = indexed_rows["id"].to_numpy()
    query_ids = query_rows["id"].to_numpy()
    half_mask = HALF_MASKS[tile["shard"][0].as_py() % len(HALF_MASKS)]
    edges = {"id": indexed_ids[:0], "component": indexed_ids[:0]}
    for query_indices, match_indices in find_near_pairs(
        points, queries, half_mask, max_distance
    ):
        edges = union_find(
            np.append(edges["id"], query_ids[query_indices]),
            np.append(edges["component"], indexed_ids[match_indices]),
        )
    return edges


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
