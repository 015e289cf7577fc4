from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest

from dialrank.llm import passages
from dialrank.llm.passages import PassageRule, remove_repeated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_document_row,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df


def brute_force_passages(texts, min_words):
    """Yield each text's ID, repeated and removed word counts, their spans, and the remaining text."""
    matches = [list(WORD_PATTERN.finditer(text or "")) for text in texts]
    occurrences_by_ngram = defaultdict(list)
    for doc_id, doc_matches in enumerate(matches):
        for i in range(len(doc_matches) - min_words + 1):
            occurrences_by_ngram[
                tuple(match[0] for match in doc_matches[i : i + min_words])
            ].append((doc_id, i))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_ngram.values():
        for doc_id, i in occurrences if occurrences[0][0] != occurrences[-1][0] else []:
            repeated[doc_id].update(range(i, i + min_words))
            if doc_id > occurrences[0][0]:
                removed[doc_id].update(range(i, i + min_words))

    def to_char_spans(doc_matches, word_indices):
        groups = groupby(range(len(doc_matches)), word_indices.__contains__)
        runs = (list(run) for is_covered, run in groups if is_covered)
        return [
            (doc_matches[run[0]].start(), doc_matches[run[-1]].end()) for run in runs
        ]

    for doc_id, (text, doc_matches) in enumerate(zip(texts, matches)):
        span_lists = to_char_spans(doc_matches, repeated[doc_id]), to_char_spans(
            doc_matches, removed[doc_id]
        )
        for start, end in reversed(span_lists[1]):
            text = text[:start] + text[end:]
        yield doc_id, len(repeated[doc_id]), len(removed[doc_id]), *span_lists, text


def test_passages_of_at_least_fifty_words_are_kept_only_in_first_document(spark):
    rng = Random(1)
    shared_passages = {size: random_text(rng, size, "bb") for size in (49, 50, 51, 300)}
    texts = [
        f"é{n} {random_text(rng, n)} a{n} {passage.replace(' ', separator)} z{n} {random_text(rng, 30)}"
        for passage in shared_passages.values()
        for n, separator in enumerate([" ", "\n ", " "])
    ]
    texts += [*EDGE_CASE_TEXTS * 2, f"{random_text(rng, 60)} " * 2]
    rows = [
        make_document_row(*record)
        for record in [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "id", "matches", "shortened"
    )
    actual = [tuple(row) for row in collect_sorted(remove_repeated_passages(docs_df))]
    assert actual == [*brute_force_passages(texts, 50), (None, 0, 0, [], [], texts[3])]
    assert [row[2] for row in actual[:9]] == [0, 0, 0, 0, 50, 50, 0, 51, 51]


@pytest.mark.parametrize("rule", [PassageRule(8, 2), PassageRule(7, 7)])
def test_overlapping_repeats_match_brute_force_when_seeds_are_split(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(passages, "_PIECE_SUFFIXES", 4)
    monkeypatch.setattr(passages, "_SHARD_SUFFIXES", 50)
    rng = Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    passage = words(rng, 40)
    texts += [
        " ".join(passage[rng.randrange(20) : rng.randrange(20, 41)]) for _ in range(40)
    ]
    actual = collect_sorted(
        remove_repeated_passages(make_documents_df(spark, texts), rule)
    )
    assert [tuple(row) for row in actual] == list(
        brute_force_passages(texts, rule.min_words)
    )
