from __future__ import annotations

import os
from collections import Counter
from math import log2
from random import Random

import pytest
from pytest import approx
from sentencepiece import SentencePieceProcessor

from dialrank.llm.quality import evaluate_quality, with_text_metrics
from dialrank.llm.vocabularies import MULTILINGUAL_RANKS, PIECE_MODEL, vocabulary_path
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_document_row,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:4],
    *(
        "".join(Random(n).choices(["a", "b", "é#", " ", " ", "\n", "\r"], k=40))
        for n in range(150)
    ),
]


@pytest.fixture(scope="module")
def measured(spark):
    vocab_paths = {
        "piece": vocabulary_path(PIECE_MODEL),
        "byte": vocabulary_path(MULTILINGUAL_RANKS),
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "n_words", "script"
    ).coalesce(1)
    return collect_sorted(with_text_metrics(docs_df, vocab_paths))


def test_counts_match_brute_force(measured):
    for text, row in zip(TEXTS, measured, strict=True):
        words = WORD_PATTERN.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_indices = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated_indices)


def test_fertility_metrics_match_tokenizer(measured):
    model = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    for text, row in zip(TEXTS, measured):
        tokens = model.encode(" ".join(WORD_PATTERN.findall(text or "")))
        actual = (
            row.piece_chars_per_token,
            row.piece_fallback_share,
            row.piece_token_entropy,
        )
        if not tokens:
            assert actual == (None, None, None) and row.script is None
            continue
        entropy = sum(
            n / len(tokens) * log2(len(tokens) / n) for n in Counter(tokens).values()
        )
        n_fallbacks = sum(map(model.is_byte, tokens))
        assert actual == approx(
            (row.word_chars / len(tokens), n_fallbacks / len(tokens), entropy)
        )
    assert measured[5].byte_fallback_share > 0 == measured[3].byte_fallback_share


def test_quality_bands_use_language_with_script_fallback(spark):
    rng = Random(1)
    languages = ["aa", "bb", "cc"] * 30
    clean_rows = [
        make_document_row(n, random_text(rng, 200, language), language)
        for n, language in enumerate(languages)
    ]
    emoji = " ".join(chr(rng.randrange(0x1F400, 0x1F500)) * 2 for _ in range(3000))
    # The first two texts are deliberately corrupted for the test.
    cases = [
        (random_text(rng, 200).replace(" ", "%$# "), "aa", False, "language:aa:128"),
        (random_text(rng, 200).replace("ka", ""), "aa", False, "language:aa:128"),
        (random_text(rng, 200, "cc"), None, True, "script:CYRILLIC:128"),
        (random_text(rng, 200, "cc"), "rare", True, "script:CYRILLIC:128"),
        (" ".join(map(str, range(200))), None, False, "default"),
        (random_text(rng, 49), "aa", False, "language:aa:any"),
        (random_text(rng, 50), "aa", True, "language:aa:any"),
        ((random_text(rng, 100) + " ") * 2, "aa", False, "language:aa:128"),
        (None, None, False, "default"),
        (random_text(rng, 3000, "cc"), "rare", True, "script:CYRILLIC:any"),
        (emoji, "aa", False, "language:aa:any"),
        (emoji, None, False, "default"),
    ]
    edge_case_rows = [
        make_document_row(100 + n, text, language)
        for n, (text, language, _, _) in enumerate(cases)
    ]
    corrupted_duplicates = [make_document_row(200 + n, cases[0][0]) for n in range(150)]
    docs_df = make_df(
        spark,
        support.DOCUMENTS_SCHEMA,
        [
            *clean_rows,
            clean_rows[0],
            *edge_case_rows,
            *corrupted_duplicates,
            make_document_row(None, ""),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "band", "id", "language"
    ).coalesce(1)
    rows = collect_sorted(
        evaluate_quality(docs_df, {"piece": vocabulary_path(PIECE_MODEL)})
    )
    assert all(row.kept for row in rows[:91]) and rows[-1].base_failed
    assert [(row.kept, row.band) for row in rows[91:103]] == [
        case[2:] for case in cases
    ]
    assert not any(row.kept for row in rows[103:])
    assert "piece_fallback_share" in rows[92].out_of_band
