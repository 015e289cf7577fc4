"""Toxicity classifier tests. The abusive words and texts used here are synthetic."""

from __future__ import annotations

from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from dialrank.llm import chain
from dialrank.llm.corpus import read_table
from dialrank.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

CATEGORIES = ("mockery", "menace", "toxic")
STEMS = {"mockery": "zorb", "menace": "grux"}


def make_labeled_example(rng):
    labels = {category: rng.random() < 0.15 for category in STEMS}
    tokens = words(rng, rng.randint(5, 150))
    for category in filter(labels.get, labels):
        tokens += [STEMS[category] + word for word in words(rng, 2 + len(tokens) // 50)]
    rng.shuffle(tokens)
    return " ".join(tokens), [*labels.values(), any(labels.values())]


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    return [make_labeled_example(rng) for _ in range(700)]


@pytest.fixture(scope="module")
def model(spark, examples):
    texts, labels = zip(*examples[:400])
    rows = [(n, *map(int, doc_labels)) for n, doc_labels in enumerate(labels)]
    rows += [
        rows[0],
        (None, 1, 1, 1),
        (400, 1, 1, 1),
        (401, None, 0, 0),
        (9999, 1, 1, 1),
    ]
    labels_df = make_df(spark, "doc_id long, mockery int, menace int, toxic int", rows)
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "zorb"]), "toxic", "targets", "id"
    )
    return train_toxicity(
        docs.union(docs.limit(5)), labels_df, CATEGORIES, 0, max_examples=380
    )


def test_each_category_is_predicted_on_unseen_texts(spark, examples, model):
    texts, labels = zip(*examples[400:])
    rows = collect_sorted(score_toxicity(make_documents_df(spark, texts), model))
    predicted = np.array(
        [[row[f"p_{name}"] > 0.5 for name in CATEGORIES] for row in rows]
    )
    assert (predicted == np.array(labels)).mean(axis=0).min() > 0.98
    assert [row.is_toxic for row in rows] == predicted[:, -1].tolist()


def test_final_classifier_weights_earlier_categories_positively(model):
    assert [len(classifier.earlier_weights) for classifier in model.links] == [0, 1, 2]
    assert (model.links[-1].earlier_weights > 0).all()


def test_edge_cases_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = random_text(Random(2), 50_000) + " ZORB!" * 4
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]), "is_toxic", "p_toxic"
    )
    rows = collect_sorted(score_toxicity(docs, model))
    assert [row.is_toxic for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert [row.p_toxic for row in rows[:3]] == [0, 0, 0]


def test_out_of_fold_predictions_do_not_leak_labels():
    folds = np.arange(200) % 2
    is_positive = (np.arange(200) < 60) & (folds == 0)
    features = chain.SparseRows(is_positive.astype(int), np.ones(200), np.arange(201))
    earlier_scores = np.zeros((200, 0))
    assert (
        chain.fit_classifier(features, 2, earlier_scores, is_positive)
        .predict(features, earlier_scores)[is_positive]
        .min()
        > 0.9
    )
    assert (
        chain.predict_out_of_fold(features, 2, earlier_scores, is_positive, folds)[
            is_positive
        ].max()
        == 0
    )


def test_document_score_is_max_passage_score(spark, examples, model):
    rng = Random(3)
    doc_tokens = [words(rng, 7 * n) + examples[400 + n][0].split() for n in range(40)]
    doc_passages = [
        [tokens[start : start + 200] for start in range(0, len(tokens), 100)]
        for tokens in doc_tokens
    ]
    texts = [
        " ".join(tokens)
        for tokens in [
            *doc_tokens,
            *(passage for passages in doc_passages for passage in passages),
        ]
    ]
    scores = [
        row.p_toxic
        for row in collect_sorted(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ]
    passage_scores = iter(scores[len(doc_tokens) :])
    assert scores[: len(doc_tokens)] == approx(
        [max(islice(passage_scores, len(passages))) for passages in doc_passages]
    )


def test_learns_latent_categories_from_binary_labels(spark, examples):
    texts, labels = zip(*examples)
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        enumerate(int(doc_labels[-1]) for doc_labels in labels[:400]),
    )
    docs = make_documents_df(spark, texts)
    rows = collect_sorted(
        score_toxicity(docs, train_toxicity(docs, labels_df, kinds=2))
    )[400:]
    predicted = np.array([row.p_kinds for row in rows]) > 0.5
    expected = np.array(labels)[400:, :2]
    assert (
        max((predicted == expected).mean(), (predicted == expected[:, ::-1]).mean())
        > 0.98
    )

    negatives_only_model = train_toxicity(docs, labels_df.where("toxic = 0"))
    rows = score_toxicity(docs, negatives_only_model).collect()
    assert not any(row.p_kinds or row.p_toxic for row in rows)


def test_detects_held_out_toxicity_despite_appended_clean_text(spark, samples):
    docs, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    trained_model = train_toxicity(docs, labels_df.where("doc_id % 3 > 0"))
    held_out_df = docs.join(labels_df.where("doc_id % 3 = 0"), "doc_id").repartition(8)
    clean_rows = held_out_df.where("toxic = 0").orderBy("doc_id").limit(200).collect()
    clean_words = " ".join(row.text for row in clean_rows).split()
    for n_words in (0, 2000, 20_000):
        padded_text = F.concat_ws(" ", "text", F.lit(" ".join(clean_words[:n_words])))
        scored_df = score_toxicity(
            held_out_df.withColumn("text", padded_text), trained_model
        )
        results = scored_df.select("toxic", "is_toxic", "p_kinds").toPandas()
        assert results.is_toxic[results.toxic == 1].mean() > 0.9
        assert results.is_toxic[results.toxic == 0].mean() < 0.01
        assert np.ptp(np.stack(results.p_kinds), axis=0).min() > 0.9
