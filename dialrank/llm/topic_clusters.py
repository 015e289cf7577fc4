"""Distributed spherical k-means over a table of word counts, with one full scan per iteration.

Tasks compute partial sums, a shuffle merges them, and only the totals are collected to the driver.
Sums use integer arithmetic, so the result is independent of row order and partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.chain import SparseRows
from dialrank.operators.tasks import Columns, distribute_package
from dialrank.sources.scratch import collect_via_scratch_table

BUCKETS = 1 << 16
WORD_COUNTS_SCHEMA = "buckets binary, counts binary"

# For each language, the inverse document frequency of every bucket.
_IdfBroadcasts = Mapping[str, Broadcast]
# A bucket-by-topic matrix per language and k-means run. An extra last row holds the cluster sizes.
_Totals = dict[str, list[np.ndarray]]
# Tuples of (run, flat indices into that run's totals, increments to add).
_Terms = Iterable[tuple[int, np.ndarray, np.ndarray | int]]

_NUM_STARTS = 4
_MAX_ITERATIONS = 15
_FIXED_POINT_SCALE = 1 << 24
_SLICE_BYTES = 1 << 20
_TOTALS_SCHEMA = "language string, start long, totals binary"


def pack_word_counts(buckets: np.ndarray, offsets: np.ndarray) -> Columns:
    """Count each text's word buckets and pack them into the ``WORD_COUNTS_SCHEMA`` columns.

    Most buckets occur once per text, so counts are stored only for repeated ones, which come first.
    """
    buckets, counts, offsets = arrays.count_values_per_row(buckets, offsets)
    is_repeated = counts > 1
    order = np.argsort(
        2 * arrays.offsets_to_row_indices(offsets) - is_repeated, kind="stable"
    )
    return {
        "buckets": _pack_rows(buckets[order].astype(np.uint16), offsets),
        "counts": _pack_rows(
            counts[is_repeated].astype(np.uint32),
            arrays.lengths_to_offsets(is_repeated)[offsets],
        ),
    }


def fit_topic_weights(
    rows: DataFrame, doc_counts: Mapping[str, int], topics: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Fit bucket weights for up to ``topics[language]`` topics per language, largest topic first.

    ``rows`` should be materialised, and must contain ``language``, the ``WORD_COUNTS_SCHEMA`` columns
    and their ``digest``. ``doc_counts`` gives the number of rows per language. Returns the best of
    several seeded k-means runs.
    """
    distribute_package(rows.sparkSession)
    doc_freqs = _aggregate_terms(
        rows, lambda _, counts: [(0, counts.columns, 1)], topics=1
    )
    idf = {
        lang: _compute_idf(freqs[:BUCKETS, 0], doc_counts[lang])
        for lang, [freqs] in doc_freqs.items()
    }
    with _broadcast_by_language(rows, idf.items()) as idf_broadcasts:
        totals = _init_centroids(rows, idf_broadcasts, topics)
        _refine_centroids(rows, idf_broadcasts, totals)
    return {
        lang: _select_best_centroids(runs) * idf[lang][:, None]
        for lang, runs in totals.items()
    }


def _compute_idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute IDF weights. Buckets found in only one document are uninformative and get 0."""
    return np.log(n_docs / np.maximum(doc_freqs, 1)) * (doc_freqs > 1)


def _init_centroids(
    rows: DataFrame, idf: _IdfBroadcasts, topics: Mapping[str, int]
) -> _Totals:
    """Choose initial centroids with k-means++, favouring rows far from the seeds chosen so far."""
    max_topics = max(topics.values())
    seeds = {
        lang: list(np.zeros((_NUM_STARTS, BUCKETS + 1, max_topics), np.float32))
        for lang in topics
    }
    for topic in range(max_topics):
        for language, run, seed in _sample_seed_rows(rows, idf, seeds, topic):
            if topic < topics[language]:
                seeds[language][run][seed.buckets, topic] = seed.weights
    return seeds


def _sample_seed_rows(
    rows: DataFrame, idf: _IdfBroadcasts, seeds: _Totals, topic: int
) -> list[Row]:
    """Sample one row per language and run, weighted by squared distance to the nearest seed.

    Each row draws an exponential sampling key with its weight as the rate; the smallest is selected.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_keys = defaultdict(lambda: np.inf)
        for language, counts, digests in _iter_language_slices(batches):
            vectors, row_indices = _to_unit_vectors(counts, idf[language].value)
            max_similarity = _cosine_similarities(
                vectors, seed_broadcasts[language].value
            ).max(axis=2, initial=0)
            for run, distances in enumerate(1 - max_similarity.T):
                eligible = np.flatnonzero(distances > 1e-6)
                hashes = arrays.mix64(
                    digests[row_indices[eligible]] ^ (topic * _NUM_STARTS + run)
                )
                keys = (
                    -np.log1p((hashes >> np.uint64(11)) / -(2.0**53))
                    / distances[eligible] ** 2
                )
                if len(eligible) and keys.min() <= min_keys[language, run]:
                    min_keys[language, run], sampled = keys.min(), vectors.take(
                        eligible[[keys.argmin()]]
                    )
                    seed = {
                        "wait": keys.min(),
                        "buckets": sampled.columns,
                        "weights": sampled.values,
                    }
                    yield _single_row_batch(language=language, start=run, **seed)

    schema = "language string, start long, wait double, buckets array<long>, weights array<float>"
    centroids = (
        (lang, _compute_centroids(runs)[:, :, :topic]) for lang, runs in seeds.items()
    )
    with _broadcast_by_language(rows, centroids) as seed_broadcasts:
        candidates_by_run = rows.mapInArrow(sample_candidates, schema).groupBy(
            "language", "start"
        )
        return candidates_by_run.agg(
            F.min(F.struct("wait", "buckets", "weights"))
        ).collect()


def _refine_centroids(rows: DataFrame, idf: _IdfBroadcasts, totals: _Totals) -> None:
    """Run Lloyd iterations on ``totals`` in place. A language stops once all its runs converge."""
    unconverged = list(totals)
    for _ in range(_MAX_ITERATIONS):
        with _broadcast_by_language(
            rows, ((lang, _compute_centroids(totals[lang])) for lang in unconverged)
        ) as centroids:
            topics = totals[unconverged[0]][0].shape[1]
            new_totals = _sum_by_nearest_centroid(
                rows.filter(F.col("language").isin(unconverged)), idf, centroids, topics
            )
        unconverged = [
            lang
            for lang in new_totals
            if not np.array_equal(new_totals[lang], totals[lang])
        ]
        totals |= new_totals
        if not unconverged:
            break


def _sum_by_nearest_centroid(
    rows: DataFrame,
    idf: _IdfBroadcasts,
    centroids: Mapping[str, Broadcast],
    topics: int,
) -> _Totals:
    """Assign rows to their nearest centroid and return each cluster's vector sum and size."""

    def compute_terms(language: str, counts: SparseRows) -> _Terms:
        vectors, _ = _to_unit_vectors(counts, idf[language].value)
        base_indices = vectors.columns * topics
        lengths = np.diff(vectors.bounds)
        increments = np.rint(vectors.values * _FIXED_POINT_SCALE).astype(np.int64)
        for run, labels in enumerate(
            _cosine_similarities(vectors, centroids[language].value).argmax(axis=2).T
        ):
            yield run, base_indices + np.repeat(labels, lengths), increments
            yield run, BUCKETS * topics + labels, 1

    return _aggregate_terms(rows, compute_terms, topics)


def _compute_centroids(totals: list[np.ndarray]) -> np.ndarray:
    """L2-normalise one language's totals into centroids indexed by (bucket, run, topic)."""
    return np.stack(
        [sums[:BUCKETS] / np.maximum(_lengths(sums), 1e-12) for sums in totals], axis=1
    )


def _lengths(totals: np.ndarray) -> np.ndarray:
    return np.linalg.norm(totals[:BUCKETS].astype(np.float64), axis=0).astype(
        np.float32
    )


def _select_best_centroids(totals: list[np.ndarray]) -> np.ndarray:
    """Return the centroids of the run with the highest total row-to-centroid similarity.

    Empty clusters are dropped, and the rest are sorted by descending size.
    """
    best_run = max(totals, key=lambda sums: _lengths(sums).sum())
    order = np.argsort(-best_run[BUCKETS], kind="stable")[
        : np.count_nonzero(best_run[BUCKETS])
    ]
    return _compute_centroids([best_run])[:, 0].take(order, axis=1)


def _to_unit_vectors(
    counts: SparseRows, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return L2-normalised TF-IDF vectors and their original row indices, dropping zero vectors."""
    tfidf = counts._replace(values=counts.values * idf.take(counts.columns))
    norms = np.sqrt(arrays.sum_per_row(tfidf.values**2, tfidf.bounds, np.float32))
    if len(nonzero := np.flatnonzero(norms)) < len(norms):
        tfidf = tfidf.take(nonzero)
    return (
        tfidf._replace(
            values=tfidf.values / np.repeat(norms[nonzero], np.diff(tfidf.bounds))
        ),
        nonzero,
    )


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    """Return the dot products of unit vectors and centroids, indexed by (row, run, topic).

    A single lookup per word fetches its weights for all centroids.
    """
    weights = centroids.reshape(BUCKETS, -1)
    row_slices = starmap(slice, pairwise(vectors.bounds.tolist()))
    products = [
        vectors.values[row].dot(weights.take(vectors.columns[row], axis=0))
        for row in row_slices
    ]
    return np.reshape(products, (len(products), *centroids.shape[1:]))


def _aggregate_terms(
    rows: DataFrame, compute_terms: Callable[[str, SparseRows], _Terms], topics: int
) -> _Totals:
    """Sum the output of ``compute_terms`` over all rows. Only the final sums are cast to float32."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((BUCKETS + 1) * topics, np.int64))
        for language, counts, _ in _iter_language_slices(batches):
            for run, indices, increments in compute_terms(language, counts):
                np.add.at(sums[language, run], indices, increments)
        for (language, run), partial_sum in sums.items():
            yield _single_row_batch(
                language=language, start=run, totals=partial_sum.tobytes()
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            partial_sum.as_buffer()
            for batch in batches
            for partial_sum in batch["totals"]
        )
        sums = sum(np.frombuffer(buffer, np.int64) for buffer in buffers).astype(
            np.float32
        )
        yield _single_row_batch(
            language=key[0].as_py(), start=key[1].as_py(), totals=sums.tobytes()
        )

    partials_by_run = rows.mapInArrow(sum_partition, _TOTALS_SCHEMA).groupBy(
        "language", "start"
    )
    totals = {}
    # Coalesce because, with only one row per language and run, most shuffle partitions are empty.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    totals_df = partials_by_run.applyInArrow(
        merge_partial_sums, _TOTALS_SCHEMA
    ).coalesce(parallelism)
    for language, _, packed in sorted(collect_via_scratch_table(totals_df)):
        totals.setdefault(language, []).append(
            np.frombuffer(packed, np.float32).reshape(-1, topics)
        )
    return totals


def _iter_language_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, SparseRows, np.ndarray]]:
    """Yield (language, word counts, digests) for size-limited slices of each language's rows."""
    for batch in batches:
        for language in (languages := pc.unique(batch["language"]).to_pylist()):
            group = (
                batch.filter(pc.equal(batch["language"], language))
                if languages[1:]
                else batch
            )
            for row_slice in arrays.iter_chunks(
                pc.binary_length(group["buckets"]).to_numpy(), _SLICE_BYTES
            ):
                buckets, offsets = _unpack_rows(group["buckets"][row_slice], np.uint16)
                repeat_counts, repeat_offsets = _unpack_rows(
                    group["counts"][row_slice], np.uint32
                )
                counts = np.ones(len(buckets), np.float32)
                counts[arrays.concat_ranges(offsets[:-1], np.diff(repeat_offsets))] = (
                    repeat_counts
                )
                word_counts = SparseRows(buckets.astype(np.int64), counts, offsets)
                yield language, word_counts, group["digest"][row_slice].to_numpy()


def _pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_arrow_strings(values, offsets * values.itemsize).view(pa.binary())


def _unpack_rows(rows: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the packed rows' values, along with their offsets."""
    rows = rows.cast(pa.binary())
    _, offset_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(rows) + 1, 4 * rows.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _single_row_batch(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([columns])


@contextmanager
def _broadcast_by_language(
    rows: DataFrame, values: Iterable[tuple[str, np.ndarray]]
) -> Iterator[dict[str, Broadcast]]:
    """Create a temporary broadcast per language, so tasks load only the languages they process."""
    broadcasts = {
        lang: rows.sparkSession.sparkContext.broadcast(value) for lang, value in values
    }
    try:
        yield broadcasts
    finally:
        for broadcast in broadcasts.values():
            broadcast.destroy()
