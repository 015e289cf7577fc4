from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from dialrank.llm.language import identify_language, train_language_model
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_row,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def training(spark):
    """Build an imbalanced training set dominated by one language."""
    rng = Random(1)
    languages = ["aa"] * 600 + ["bb", "cc"] * 60
    rows = [
        make_document_row(doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        make_document_row(None, "x", "dd"),
        make_document_row(-1, "12", "dd"),
        make_document_row(-2, "x", None),
    ]
    return with_conflicting_columns(
        make_df(spark, support.DOCUMENTS_SCHEMA, rows), "id", "language", "place"
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_examples=150)


def test_training_is_balanced_and_independent_of_partitioning(training, model):
    retrained = train_language_model(training.repartition(5), max_examples=150)
    assert model.languages == retrained.languages == ("aa", "bb", "cc")
    assert np.array_equal(model.embeddings, retrained.embeddings)


def test_identifies_unseen_texts_with_lower_confidence_for_short_texts(spark, model):
    rng = Random(2)
    languages = ["aa", "bb", "cc"] * 60
    texts = [
        random_text(rng, n_words, lang) for n_words in (1, 30) for lang in languages
    ]
    rows = collect_sorted(identify_language(make_documents_df(spark, texts), model))
    short_rows = rows[: len(languages)]
    long_rows = rows[len(languages) :]
    assert [row.lang_pred for row in long_rows] == languages and all(
        row.accepted for row in long_rows
    )
    accuracy = np.mean(
        [row.lang_pred == lang for row, lang in zip(short_rows, languages)]
    )
    assert (
        accuracy > 0.9
        and abs(np.mean([row.score for row in short_rows]) - accuracy) < 0.1
    )
    assert min(row.score for row in short_rows) < min(row.score for row in long_rows)


def test_unknown_and_mixed_languages_are_rejected(spark, model):
    rng = Random(3)
    mixed = f"{random_text(rng, 300, 'aa')} {random_text(rng, 220, 'bb')}"
    texts = [
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι " * 5,
        "人人生而自由" * 20,
        mixed,
    ]
    rows = collect_sorted(identify_language(make_documents_df(spark, texts), model))
    assert all(row.lang_pred in model.languages and not row.accepted for row in rows)


def test_text_without_letters_is_undetermined(spark, model):
    digit_prefixed_text = "1 " * 20_000 + random_text(Random(4), 20_000, "cc")
    docs = with_conflicting_columns(
        make_documents_df(spark, ["12 ?!", *EDGE_CASE_TEXTS, "µ", digit_prefixed_text]),
        "score",
        "lang_pred",
    )
    rows = collect_sorted(identify_language(docs, model))
    assert [(row.lang_pred, row.score, row.accepted) for row in rows[:4]] == [
        ("und", 0, False)
    ] * 4
    assert all(
        row.lang_pred in model.languages and 0 < row.score <= 1 for row in rows[4:]
    )
    assert rows[-1].lang_pred == "cc"


def test_breaks_ties_by_language_sort_order(spark, model):
    uniform_model = replace(model, output=np.zeros_like(model.output))
    row = identify_language(
        make_documents_df(spark, [random_text(Random(5), 30, "cc")]), uniform_model
    ).first()
    assert (row.lang_pred, row.score, row.accepted) == (
        "aa",
        pytest.approx(1 / 3),
        False,
    )
