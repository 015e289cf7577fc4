from __future__ import annotations

import os
import struct
from pathlib import Path
from random import Random

import pytest
from pytest import approx
from sentencepiece import SentencePieceProcessor

from dialrank.llm.piece_model import PieceAutomaton, PieceModel
from dialrank.llm.tokenizing import decode, encode
from dialrank.llm.vocabularies import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic vocabulary where greedy longest-match segmentation is often suboptimal.
SCORES = {
    "▁": -3,
    "a": -2.1,
    "b": -2.3,
    "c": -4.7,
    "ab": -2.9,
    "bc": -1.3,
    "abc": -6.1,
    "▁a": -4.3,
}


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def unigram_model() -> bytes:
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in SCORES.items()
    )


def best_score(text):
    prefixes = (piece for piece in SCORES if text.startswith(piece))
    return max((SCORES[p] + best_score(text[len(p) :]) for p in prefixes), default=0)


def test_output_links_yield_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "his", "hers", "e", "rs"]
    text = "ushersxhishe"
    state = 0
    automaton = PieceAutomaton(pieces)
    for end, character in enumerate(text, 1):
        state = automaton.step(state, character)
        expected = sorted(filter(text[:end].endswith, pieces), key=len, reverse=True)
        actual, match = [], automaton.first_match[state]
        while match:
            actual.append(automaton.piece[match])
            match = automaton.output[match]
        assert actual == expected


def test_viterbi_finds_optimal_segmentation():
    model = PieceModel(unigram_model())
    rng = Random(1)
    for _ in range(200):
        text = "".join(rng.choices("▁abc", k=rng.randint(0, 14)))
        pieces = model.segment(text)
        assert "".join(pieces) == text
        assert sum(map(SCORES.get, pieces)) == approx(best_score(text))


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(unigram_model())
    rng = Random(2)
    texts = ["".join(rng.choices("aabbcc  \nxy", k=30)) for _ in range(100)]
    rows = collect_sorted(
        encode(make_documents_df(spark, texts), str(tmp_path / "unigram.model"))
    )
    expected = SentencePieceProcessor(model_proto=unigram_model()).encode(texts)
    assert [row.token_ids for row in rows] == expected


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_path, library):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "<s> <0x0A> </s>",
        "if (x) {\r\n" + " " * 37 + "y();\r\n}",
    ]
    texts += [random_text(rng, 60, language) for language in ("aa", "bb", "cc")]
    texts += ["".join(rng.choices("   \n\rtheain.é漢🙂=", k=80)) for _ in range(200)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "DECODED"
    ).coalesce(1)
    rows = collect_sorted(decode(encode(docs, model_path), model_path))
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == (None if text is None else library.encode(text))
        assert row.n_tokens == len(row.token_ids or [])
        assert row.decoded == text and row.decodes_exactly


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, model_path):
    assert (
        not encode(make_documents_df(spark, ["a▁b"]), model_path)
        .first()
        .decodes_exactly
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model_path, library):
    rng = Random(4)
    id_limits = 3, 260, 32_000
    sequences = [
        [rng.randrange(rng.choice(id_limits)) for _ in range(9)] for _ in range(99)
    ]
    tokens_df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([*sequences, [-1, None, 10**6]]),
    )
    decoded = [
        row.decoded for row in collect_sorted(decode(tokens_df.coalesce(1), model_path))
    ]
    assert decoded == library.decode([*sequences, [library.unk_id()] * 3])
