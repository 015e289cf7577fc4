"""Compute a token count and a topic for each document in corpora that lack them.

Topics are clusters of TF-IDF vectors, fitted on all documents. Each language is clustered
separately: languages share few words, so joint clustering would just group documents by language.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dialrank.llm import arrays
from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.memo import LfuCache
from dialrank.llm.topic_clusters import (
    BUCKETS,
    WORD_COUNTS_SCHEMA,
    pack_word_counts,
    fit_topic_weights,
)
from dialrank.llm.vocabularies import broadcast_vocabulary
from dialrank.llm.words import PretokenizedTexts
from dialrank.operators.joins import union_by_name
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import new_scratch_folder, temporary_scratch

# For each language, the weight of every word bucket in every topic.
TopicModel = Mapping[str, np.ndarray]

_DOCUMENTS_PER_TOPIC = 20
_LANGUAGES_PER_BATCH = 8
_LANGUAGE_PARTITIONS = 256
_TASK_BYTES = 256 << 20
_WORD_CACHE_BYTES = 8 << 20


def fit_topics(
    docs: DataFrame, topics: int = 4, text: str = "text", language: str = "lang"
) -> TopicModel:
    """Fit up to ``topics`` topics per language on all documents, materialising word counts once.

    Documents are deduplicated, and texts without words are ignored. Each language gets at most one
    topic per 20 documents, and each topic adds 256 kB to the model.
    """

    def count_words(batch: pa.Array) -> Columns:
        words = PretokenizedTexts(batch)
        counts = pack_word_counts(
            _hash_to_buckets(words.distinct)[words.codes], words.bounds
        )
        return {"has_words": _has_words(batch), **counts}

    texts_df = docs.select(
        F.coalesce(sanitize_utf8(language), F.lit("")).alias("language"),
        sanitize_utf8(text).alias("text"),
    )
    counts_df = with_arrow_columns(
        texts_df, count_words, f"has_words boolean, {WORD_COUNTS_SCHEMA}", "text"
    )
    counts_df = (
        counts_df.filter("has_words").select("language", "buckets", "counts").distinct()
    )
    with temporary_scratch():
        counts_df = _store_by_language(
            counts_df.withColumn("digest", F.xxhash64("buckets", "counts"))
        )
        language_stats = counts_df.groupBy("language").agg(
            F.count("*").alias("size"),
            F.sum(F.length("buckets") + F.length("counts")).alias("bytes"),
            F.least(F.lit(topics), F.floor(F.count("*") / _DOCUMENTS_PER_TOPIC)).alias(
                "topics"
            ),
        )
        language_stats, model = (
            sorted(language_stats.filter("topics > 1").collect()),
            {},
        )
        for start in range(0, len(language_stats), _LANGUAGES_PER_BATCH):
            batch_stats = language_stats[start : start + _LANGUAGES_PER_BATCH]
            batch_df = _partition_for_fitting(
                counts_df, {row.language: row.bytes for row in batch_stats}
            )
            doc_counts = {row.language: row.size for row in batch_stats}
            model |= fit_topic_weights(
                batch_df, doc_counts, {row.language: row.topics for row in batch_stats}
            )
    return {lang: weights for lang, weights in model.items() if weights.shape[1] > 1}


def with_size_and_topic(
    docs: DataFrame,
    model: TopicModel,
    piece_model: str,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add each full text's SentencePiece token count (``n_tokens``) and its ``topic``.

    Topic labels have the form ``de/0``. Ties resolve to the lowest topic id, and languages missing
    from the model always get topic 0. A text that is null or has no words gets 0 tokens and a null
    topic. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with the same names are replaced.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, piece_model)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def annotate_batch(texts: pa.Array, languages: pa.Array) -> Columns:
        words = PretokenizedTexts(texts)
        languages = languages.fill_null("").cast(pa.string())
        n_tokens, buckets = _get_word_feature_cache(vocab_broadcast.value).look_up(
            words
        )
        topic_ids = np.zeros(len(texts), np.int64)
        for lang, weights in model_broadcast.value.items():
            row_indices = np.flatnonzero(pc.equal(languages, lang))
            lang_buckets, offsets = arrays.take_rows(buckets, words.bounds, row_indices)
            topic_ids[row_indices] = arrays.sum_per_row(
                weights[lang_buckets], offsets, np.float32
            ).argmax(axis=1)
        topic_labels = pc.binary_join_element_wise(
            languages, pa.array(topic_ids).cast(pa.string()), "/"
        )
        has_words = _has_words(texts)
        return {
            "n_tokens": pc.if_else(
                has_words, arrays.sum_per_row(n_tokens, words.bounds), 0
            ),
            "topic": pc.if_else(has_words, topic_labels, None),
        }

    input_cols = sanitize_utf8(text), sanitize_utf8(language)
    return with_arrow_columns(
        docs, annotate_batch, "n_tokens long, topic string", *input_cols
    )


class _WordFeatureCache:
    """Caches each word's token count and hash bucket."""

    def __init__(self, piece_model: bytes) -> None:
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self._known = LfuCache(pa.int64(), _WORD_CACHE_BYTES)

    def look_up(self, words: PretokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        def compute_features(misses: np.ndarray) -> pa.Array:
            stripped = pc.utf8_slice_codeunits(words.distinct.take(misses), 1)
            tokens = self._pieces.encode(
                stripped.to_numpy(False).tolist(), num_threads=1
            )
            return pa.array(
                np.fromiter(map(len, tokens), np.int64) * BUCKETS
                + _hash_to_buckets(stripped)
            )

        packed_features = self._known.recall(
            words.distinct.cast(pa.binary()), compute_features
        )
        return tuple(
            feature[words.codes]
            for feature in np.divmod(packed_features.to_numpy(), BUCKETS)
        )


@lru_cache(maxsize=1)
def _get_word_feature_cache(piece_model: bytes) -> _WordFeatureCache:
    return _WordFeatureCache(piece_model)


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    normalized = pc.utf8_lower(pc.ascii_trim(words, punctuation + whitespace))
    return (arrays.hash_strings(normalized) % np.uint64(BUCKETS)).astype(np.int64)


def _has_words(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"[^ \t-\r]").fill_null(False)


def _store_by_language(counts_df: DataFrame) -> DataFrame:
    """Materialise word counts partitioned by language hash, to enable partition pruning on read."""
    spark = counts_df.sparkSession
    path = new_scratch_folder(spark, "word-counts")
    partitioned_df = counts_df.withColumn(
        "shelf", _language_partition(F.col("language"))
    )
    partitioned_df.hint("rebalance", "language").write.partitionBy("shelf").parquet(
        path
    )
    return spark.read.schema(partitioned_df.schema).parquet(path)


def _language_partition(language: Column) -> Column:
    return F.pmod(F.xxhash64(language), F.lit(_LANGUAGE_PARTITIONS))


def _partition_for_fitting(
    counts_df: DataFrame, bytes_by_language: Mapping[str, int]
) -> DataFrame:
    """Select the given languages and coalesce each into a small number of partitions.

    This limits shuffle volume, since every task emits partial sums in every iteration.
    """
    parallelism = counts_df.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = min(sum(bytes_by_language.values()) / parallelism, _TASK_BYTES)
    return union_by_name(
        counts_df.filter(F.col("shelf") == _language_partition(F.lit(language)))
        .filter(F.col("language") == language)
        .coalesce(max(round(n_bytes / bytes_per_task), 1))
        for language, n_bytes in bytes_by_language.items()
    ).drop("shelf")
