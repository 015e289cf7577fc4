from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialrank.llm import queries, token_alignment
from dialrank.llm.corpus import read_table
from dialrank.llm.memo import LfuCache
from dialrank.llm.token_alignment import WindowAligner, align_tokens, with_link_support
from dialrank.llm.token_pairs import TokenizerPair
from dialrank.llm.vocabularies import BYTE_MERGES, PIECE_MODEL, vocabulary_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_row,
    collect_sorted,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

TOKENIZER_FILES = [
    Path(os.environ["TOKENIZER_DIR"]) / name for name in (BYTE_MERGES, PIECE_MODEL)
]
FRAGMENTS = [*"  \n\t\r.'1é😀漢\xa0\x85\x1c 　﻿�", "  ", "the", "'s", "ing", "Re"]
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        " ",
        " leading",
        "trailing ",
        "lost ▁ mark",
        "<s> <|endoftext|> <unk> <0x41></s>",
    ),
    random_text(Random(1), 25_000, "bb"),
    " " * 5000 + "far",
    *("".join(Random(n).choices(FRAGMENTS, k=n % 40)) for n in range(600)),
]


@pytest.fixture(scope="module")
def plain_alignment():
    """Return a reference aligner that tokenizes the full text with both libraries and aligns byte by byte."""
    bpe_tokenizer = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
    sp_tokenizer = SentencePieceProcessor(str(TOKENIZER_FILES[1]))
    bpe_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.encode()
        )

    def align(text):
        b_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], ""
        a_ids = bpe_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        token_lengths = [len(bpe_tokenizer.id_to_token(t)) for t in a_ids], [
            len(get_piece_bytes(t)) for t in b_ids
        ]
        byte_to_token = (
            [i for i, n in enumerate(lengths) for _ in range(n)]
            for lengths in token_lengths
        )
        end_offsets = [list(accumulate(lengths)) for lengths in token_lengths]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        token_groups = (
            "".join(
                f"{t}{' ' if end in shared_boundaries else ','}"
                for t, end in zip(ids, ends)
            ).split()
            for ids, ends in zip((a_ids, b_ids), end_offsets)
        )
        return (
            a_ids,
            b_ids,
            sorted(set(zip(*byte_to_token))),
            ";".join(map("|".join, zip(*token_groups))),
        )

    return align


def reference_support(alignments):
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    doc_freq = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_doc_freq = {a_id: n for (a_id, _), n in reversed(doc_freq.most_common())}
    return [
        (
            sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in pairs),
            sum(map(doc_freq.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@pytest.mark.parametrize("max_broadcast_pairs", [1, 300, 10**6])
def test_edge_case_texts_match_brute_force(spark, plain_alignment, max_broadcast_pairs):
    rows = [make_document_row(*record) for record in enumerate(TEXTS)] + [
        make_document_row(None, "one")
    ] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "a", "groups", "n_links", "count_sum"
    )
    aligned_df = align_tokens(
        docs_df.coalesce(2), *map(vocabulary_path, (BYTE_MERGES, PIECE_MODEL))
    )
    actual = collect_sorted(with_link_support(aligned_df, max_broadcast_pairs))

    expected = [plain_alignment(row[1]) for row in rows]
    for row, (a_ids, b_ids, links, groups) in zip(actual, expected, strict=True):
        assert (row.a_ids, row.b_ids, row.groups, row.n_groups) == (
            a_ids,
            b_ids,
            groups,
            groups.count("|"),
        )
        assert list(zip(row.link_a, row.link_b)) == links
        pair_counts = Counter((a_ids[i], b_ids[j]) for i, j in links)
        assert {(pair.a, pair.b): pair.n_links for pair in row.id_pairs} == pair_counts
    assert [(row.n_best, row.count_sum) for row in actual] == reference_support(
        expected
    )


def test_sample_documents_match_brute_force(spark, samples, plain_alignment):
    data_dir = str(samples / "sf0.001")
    doc_ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    alignments = [plain_alignment(text) for text in texts]
    expected = [
        (doc_id, len(a_ids), len(b_ids), groups.count("|"), len(links), *support)
        + (groups and sha256(groups.encode()).hexdigest(),)
        for doc_id, (a_ids, b_ids, links, groups), support in zip(
            doc_ids, alignments, reference_support(alignments)
        )
    ]
    assert values(queries.token_alignment(spark, data_dir)) == expected


def test_each_distinct_window_is_aligned_once(monkeypatch):
    window_counts = []
    original_align = token_alignment._aligned

    def spy_align(windows, spellings):
        window_counts.append(len(windows[0].bounds) - 1)
        return original_align(windows, spellings)

    monkeypatch.setattr(token_alignment, "_aligned", spy_align)
    aligner = WindowAligner(
        TokenizerPair(*(file.read_bytes() for file in TOKENIZER_FILES))
    )
    for batch in (["one two one", "two"], ["two one"], [None, ""], ["one three"]):
        aligner.align(pa.array(batch, pa.string()))
    assert window_counts == [2, 1]


def test_full_cache_evicts_least_frequently_used_keys():
    cache = LfuCache(pa.binary(), max_bytes=200)
    miss_counts = Counter()
    for n in [*range(50), 0]:
        keys = pa.array([b"often", b"seldom %d" % n])

        def compute(miss_indices):
            miss_counts.update(keys.take(miss_indices).to_pylist())
            return keys.take(miss_indices)

        assert cache.recall(keys, compute) == keys
    assert (miss_counts[b"often"], miss_counts[b"seldom 0"]) == (1, 2)
