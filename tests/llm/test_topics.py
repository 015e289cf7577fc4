from __future__ import annotations

import os
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from dialrank.llm.topics import fit_topics, with_size_and_topic
from dialrank.llm.vocabularies import PIECE_MODEL, vocabulary_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_row,
    collect_sorted,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, setting


def collect_size_and_topic(spark, rows, **options):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "topic", "n_tokens", "draw", "words"
    )
    model = fit_topics(docs, **options)
    return collect_sorted(
        with_size_and_topic(docs, model, vocabulary_path(PIECE_MODEL))
    )


def test_recovers_synthetic_topics_per_language(spark):
    rng, rows = Random(1), []
    true_topics = [
        (language, topic) for language in ("aa", "cc") for topic in "xyz"
    ] * 100
    for n, (language, topic) in enumerate(true_topics):
        topic_terms = [f"{topic}{rng.randrange(30)}" for _ in range(20)]
        rows.append(
            make_document_row(
                n, " ".join(words(rng, 80, language) + topic_terms), language
            )
        )
    predicted = [row.topic for row in collect_size_and_topic(spark, rows, topics=3)]
    assert len(set(predicted)) == len(set(zip(predicted, true_topics))) == 6


def test_edge_case_token_counts_match_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    texts = [*EDGE_CASE_TEXTS, " two  spaces\n\tand a tab ", "one"]
    rows = collect_size_and_topic(
        spark, [make_document_row(n, text, None) for n, text in enumerate(texts)]
    )
    expected = [(0, None)] * 3 + [
        (len(tokenizer.encode(text)), "/0") for text in texts[3:]
    ]
    assert [(row.n_tokens, row.topic) for row in rows] == expected


def test_weights_match_centroids_of_distinct_documents_regardless_of_partitioning(
    spark,
):
    # Synthetic terms for two topics. Each pair of texts also shares a word unique to that pair.
    rng = Random(2)
    true_topics = ["gardening", "résumé", "gardening"] * 2000
    texts = [
        " ".join([f"pair{n // 2}", *(f"{topic}{rng.randrange(30)}" for _ in range(30))])
        for n, topic in enumerate(true_topics)
    ]
    rows = [
        make_document_row(n, text)
        for n, text in enumerate(texts + texts[:1] * 500 + EDGE_CASE_TEXTS[:3])
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights = fit_topics(docs.coalesce(1), topics=2)["aa"]

    doc_buckets = [
        [xxh3_64_intdigest(word.encode()) % 2**16 for word in t.split()] for t in texts
    ]
    used_buckets = np.unique(doc_buckets)
    tf = np.array(
        [
            np.bincount(used_buckets.searchsorted(buckets), minlength=len(used_buckets))
            for buckets in doc_buckets
        ]
    )
    idf = np.log(len(texts) / np.count_nonzero(tf, axis=0))
    unit_vectors = tf * idf / np.linalg.norm(tf * idf, axis=1, keepdims=True)
    centroids = np.array(
        [
            unit_vectors[np.array(true_topics) == topic].sum(axis=0)
            for topic in true_topics[:2]
        ]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    expected = np.zeros((2**16, 2))
    expected[used_buckets] = (centroids * idf).T
    np.testing.assert_allclose(weights, expected, rtol=1e-5)

    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        assert np.array_equal(fit_topics(docs.repartition(7), topics=2)["aa"], weights)


@pytest.fixture
def small_results_only(spark):
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_value = conf.get(key, "1g")
    conf.set(key, "512k")
    yield
    conf.set(key, original_value)


def test_fits_large_vocabulary_within_max_result_size(spark, small_results_only):
    # Synthetic terms for two topics, with enough distinct words to fill most hash buckets.
    rng = Random(4)
    texts = [
        " ".join(f"{topic}{rng.randrange(40_000)}" for _ in range(2000))
        for topic in "xy" * 50
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document_row(n, text) for n, text in enumerate(texts)],
    )
    weights = fit_topics(docs)["aa"]

    doc_buckets = [
        {xxh3_64_intdigest(word.encode()) % 2**16 for word in t.split()} for t in texts
    ]
    doc_freq = np.bincount(
        [bucket for buckets in doc_buckets for bucket in buckets], minlength=2**16
    )
    assert weights.shape == (2**16, 4)
    assert np.array_equal(weights.any(axis=1), doc_freq > 1)


def test_fits_separate_topics_for_many_languages(spark):
    rows = [
        make_document_row(n, f"{'xy'[n % 2]} " * (1 + n % 40), f"language{n // 40}")
        for n in range(11 * 40)
    ]
    predicted = [row.topic for row in collect_size_and_topic(spark, rows)]
    true_topics = [(n // 40, n % 2) for n in range(len(rows))]
    assert len(set(predicted)) == len(set(zip(predicted, true_topics))) == 22


@pytest.mark.parametrize("size", [0, 50])
def test_fits_no_topics_without_informative_terms(spark, size):
    rows = [make_document_row(n, "same " * (n + 1)) for n in range(size)]
    assert fit_topics(make_df(spark, DOCUMENTS_SCHEMA, rows)) == {}
