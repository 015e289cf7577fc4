"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse: a ``terms`` array of distinct integers and a ``weights`` array of equal length.
The corpus is partitioned into shards, whose postings are built and stored once. Queries are split
into blocks of bounded byte size, and each block is broadcast to a scan of those postings. Neither
side has to fit on one machine, the corpus is not reshuffled for each block, and each task emits
only ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dialrank.llm import arrays
from dialrank.llm.batches import map_slices
from dialrank.operators.groups import top_per_group, with_running_totals
from dialrank.operators.tasks import Columns, map_groups
from dialrank.sources.scratch import materialize, new_scratch_folder, temporary_scratch
from dialrank.sources.tables import PartitionedTable

_Postings = dict[int, tuple[np.ndarray, np.ndarray]]

_BYTES_PER_ENTRY = 16
# Just under 2**63, to allow for floating-point rounding in the overflow check.
_MAX_SCORE = 9.2e18


def quantize_embeddings(
    embeddings: DataFrame,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to sparse form, quantizing each component as ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col(vector).cast("array<double>")
    return embeddings.filter(F.forall(components, _is_finite)).select(
        key,
        F.transform(components, lambda _, i: i).alias("terms"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    exclude_self: bool = True,
    shard_bytes: int = 8 << 20,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the top ``k`` corpus rows per ``query_id``, with ``rank``, ``key`` and ``score``.

    Every row is a candidate, even one that shares no terms and scores 0. ``exclude_self`` skips the
    row with the query's key. Ties go to the smaller key, which must be an integer. Integer weights
    give exact 64-bit scores, and the search fails if one could overflow. Other weights give doubles.

    Rows with null or non-finite values or mismatched array lengths are dropped. Duplicate keys keep
    the vector that sorts first. Other columns are ignored, and the result is empty if either input
    is empty. A shard or block exceeds its size limit by at most one vector.
    """
    if min(k, shard_bytes, block_bytes) < 1:
        raise ValueError("k, shard_bytes and block_bytes must be positive")
    types = [df.schema["weights"].dataType.elementType for df in (queries, corpus)]
    weight_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in types) else "double"
    )
    spark = corpus.sparkSession
    schema = f"query_id long, id long, score {weight_type}"
    results_path = new_scratch_folder(spark, "nearest")

    with temporary_scratch():
        parallelism = spark.sparkContext.defaultParallelism
        shards = _partition_by_size(
            _prepare_vectors(corpus, key, weight_type), shard_bytes, fewest=parallelism
        )
        index = _build_postings(shards, weight_type)
        query_vectors = _partition_by_size(
            _prepare_vectors(queries, key, weight_type), block_bytes
        )
        blocks = PartitionedTable(
            spark, new_scratch_folder(spark, "queries"), query_vectors.schema, "part"
        )
        blocks.replace_all(query_vectors)
        for part in blocks.stored_slices() or [None]:
            block = spark.sparkContext.broadcast(blocks.read([part]).toArrow())
            search = partial(_search_shards, block, k, exclude_self)
            shard_top_k = map_slices(index, search, schema)
            merged = top_per_group(
                shard_top_k, ["query_id"], [F.desc("score"), "id"], k, "rank"
            )
            merged.write.mode("append").parquet(results_path)
            block.destroy()
    ranked = spark.read.schema(f"{schema}, rank int").parquet(results_path)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < float("inf")


def _prepare_vectors(rows: DataFrame, key: str, weight_type: str) -> DataFrame:
    valid_df = rows.filter(
        F.isnotnull(key)
        & F.forall("terms", F.isnotnull)
        & F.forall("weights", _is_finite)
        & (F.size("terms") == F.size("weights"))
    )
    vector = F.struct(
        F.col("terms").cast("array<long>").alias("terms"),
        F.col("weights").cast(f"array<{weight_type}>").alias("weights"),
    )
    deduped_df = valid_df.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )
    return deduped_df.select("id", "vector.*")


def _partition_by_size(
    vectors: DataFrame, part_bytes: int, fewest: int = 1
) -> DataFrame:
    """Assign balanced ``part`` ids targeting at most ``part_bytes``. An id counts as one entry."""
    sized_df = materialize(
        vectors.withColumn("bytes", (F.size("terms") + 1) * _BYTES_PER_ENTRY)
    )
    totals_df = with_running_totals(
        sized_df.withColumn("all", F.lit(0)), ["all"], ["id"], ["bytes"]
    )
    size_expr = (
        f"ceil(total_bytes / greatest(ceil(total_bytes / {part_bytes:d}), {fewest:d}))"
    )
    return totals_df.selectExpr(
        *vectors.columns, f"(running_bytes - 1) div {size_expr} AS part"
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every nonzero entry."""
    terms, offsets = arrays.from_arrow_lists(vectors["terms"])
    weights = arrays.from_arrow_lists(vectors["weights"])[0].to_numpy()
    nonzero = np.flatnonzero(weights)
    return (
        arrays.offsets_to_row_indices(offsets)[nonzero],
        terms.to_numpy()[nonzero],
        weights[nonzero],
    )


def _build_postings(shards: DataFrame, weight_type: str) -> DataFrame:
    """Build an inverted index with one row per shard: its ``ids`` and each term's postings."""

    def index_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("id")
        rows, terms, weights = _entries(shard)
        order = np.argsort(terms, kind="stable")
        unique_terms, counts = np.unique(terms, return_counts=True)
        columns = (
            rows[order],
            weights[order],
            unique_terms,
            counts,
            shard["id"].to_numpy(),
        )
        return {name: [values] for name, values in zip(element_types, columns)}

    element_types = {
        "rows": "long",
        "weights": weight_type,
        "terms": "long",
        "counts": "long",
        "ids": "long",
    }
    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in element_types.items()
    )
    path = new_scratch_folder(shards.sparkSession, "postings")
    # Parquet buffers by row count, so write each of these large rows to its own file.
    map_groups(shards, ["part"], index_shard, schema).write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)
    return shards.sparkSession.read.schema(schema).parquet(path)


def _search_shards(
    block: Broadcast[pa.Table], k: int, exclude_self: bool, *shards: pa.Array
) -> Iterator[Columns]:
    query_rows, terms, weights = _entries(block.value)
    query_ids = block.value["id"].to_pylist()
    offsets = np.searchsorted(query_rows, np.arange(len(query_ids) + 1))
    for shard in zip(*shards):
        rows, values, unique_terms, counts, ids = (
            cell.values.to_numpy() for cell in shard
        )
        spans = pairwise(arrays.lengths_to_offsets(counts).tolist())
        postings = {
            t: (rows[a:b], values[a:b])
            for t, (a, b) in zip(unique_terms.tolist(), spans)
        }
        max_abs_weight = np.abs(values.astype(np.float64)).max(initial=0)

        results = {"query_id": [], "id": [], "score": []}
        for query_id, (start, stop) in zip(query_ids, pairwise(offsets)):
            query = terms[start:stop].tolist(), weights[start:stop]
            is_candidate = ids != query_id if exclude_self else np.ones(len(ids), bool)
            if weights.dtype.kind == "i":
                _check_overflow(postings, *query, max_abs_weight, is_candidate)
            scores = _accumulate_scores(postings, *query, len(ids))
            top_indices = _top_k_indices(scores, k + 1)
            top_indices = top_indices[is_candidate[top_indices]][:k]
            results["query_id"] += [query_id] * len(top_indices)
            results["id"] += ids[top_indices].tolist()
            results["score"] += scores[top_indices].tolist()
        yield results


def _accumulate_scores(
    postings: _Postings, terms: list[int], weights: np.ndarray, n: int
) -> np.ndarray:
    """Scatter-add each term's weighted postings into a dense array of ``n`` scores."""
    scores = np.zeros(n, weights.dtype)
    for term, weight in zip(terms, weights):
        if term in postings:
            rows, values = postings[term]
            np.add.at(scores, rows, values * weight)
    return scores


def _check_overflow(
    postings: _Postings,
    terms: list[int],
    weights: np.ndarray,
    max_abs_weight: float,
    wanted: np.ndarray,
) -> None:
    """Raise if the sum of absolute products could overflow int64 for any ``wanted`` row."""
    abs_weights = np.abs(weights.astype(np.float64))
    if abs_weights.sum() * max_abs_weight < _MAX_SCORE:
        return
    abs_postings = {
        t: (postings[t][0], np.abs(postings[t][1] * 1.0))
        for t in terms
        if t in postings
    }
    if (
        _accumulate_scores(abs_postings, terms, abs_weights, len(wanted))[wanted].max(
            initial=0
        )
        >= _MAX_SCORE
    ):
        raise OverflowError(
            "a score does not fit 64 bits; use a smaller scale, or real weights"
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, without a full sort."""
    indices = np.arange(len(scores))
    if k < len(scores):
        threshold = np.partition(scores, -k)[-k]
        indices = np.append(
            np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)
        )[:k]
    return indices[np.lexsort((-indices, scores[indices]))[::-1]]
