from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from dialrank.llm import licenses
from dialrank.llm.license_templates import Template, standard_templates
from dialrank.llm.licenses import LONG_GAP, MATCH, local_alignments, scan_licenses
from dialrank.llm.words import Terms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    random_text,
    with_conflicting_columns,
    words,
)


def tokenize(text):
    return re.findall("[a-z0-9]+", text.lower())


MIT = tokenize(standard_templates()[0].text)


def reference_local_alignment(template, text):
    """Return the best local alignment's score and text positions using full dynamic programming."""
    empty = (0, ())
    row, best = [empty] * (len(text) + 1), [empty] * (len(text) + 1)
    for template_word in template:
        prev_row, prev_best, row, best = row, best, [empty], [empty]
        for j, word in enumerate(text):
            candidates = [
                (score - 1, path)
                for score, path in (prev_row[j], prev_row[j + 1], row[j])
            ]
            if word == template_word:
                long_gap = prev_best[j][0] - LONG_GAP, prev_best[j][1]
                candidates += [
                    (score + MATCH, (*path, j))
                    for score, path in (prev_row[j], long_gap)
                ]
            row.append(max(empty, *candidates, key=lambda candidate: candidate[0]))
            best.append(
                max(
                    row[-1],
                    best[j],
                    prev_best[j + 1],
                    key=lambda candidate: candidate[0],
                )
            )
    return best[-1]


def collect_license_matches(spark, texts):
    rows = collect_sorted(scan_licenses(make_documents_df(spark, texts).coalesce(1)))
    return [
        [(match.license, match.coverage) for match in row.license_matches]
        for row in rows
    ]


def test_chaining_all_matches_equals_reference_alignment_score():
    rng = Random(1)
    for n in range(100):
        template = rng.choices(range(9), k=40)
        text = (
            rng.choices(range(9), k=15)
            if n % 2
            else template[:20] + [9] * n + template[18:]
        )
        text_positions, template_positions = np.nonzero(np.equal.outer(text, template))
        assert (
            next(local_alignments(template_positions, text_positions))[0]
            == reference_local_alignment(template, text)[0]
        )


def test_scan_matches_brute_force_alignment(spark):
    rng = Random(4)
    templates = standard_templates()
    token_lists = []
    for template in templates[:7] * 2 + rng.sample(templates[7:], 10):
        tokens = tokenize(template.text)
        for i in rng.sample(range(len(tokens)), len(tokens) // rng.choice([8, 15, 40])):
            tokens[i] = "other"
        if len(tokens) > 50:
            tokens[25:25] = words(rng, rng.choice([5, 25, 60]))
        token_lists.append(words(rng, 5) + tokens + words(rng, 5))

    for text, actual in zip(
        token_lists,
        collect_license_matches(spark, map(" ".join, token_lists)),
        strict=True,
    ):
        expected = []
        for template in templates:
            template_tokens = tokenize(template.text)
            required = set(tokenize(template.required))
            score, path = reference_local_alignment(template_tokens, text)
            if len(path) >= 0.8 * len(template_tokens) and required <= {
                text[i] for i in path
            }:
                expected.append(
                    (score, len(path) / len(template_tokens), template.license)
                )
        assert actual == [
            (name, coverage) for _, coverage, name in sorted(expected)[-1:]
        ]


def test_matches_license_across_gaps_of_any_length(spark):
    rng = Random(5)
    texts = [
        " ".join(MIT[:80] + words(rng, n) + MIT[80:]) for n in (24, 25, 200, 20_000)
    ]
    assert collect_license_matches(spark, texts) == [[("MIT", 1)]] * 4
    nested = " ".join([*MIT[:80], "CC0 1.0", *MIT[80:], *MIT])
    assert collect_license_matches(spark, [nested]) == [
        [("MIT", 1), ("CC0-1.0", 1), ("MIT", 1)]
    ]


def test_matches_are_independent_of_adjacent_rows(spark):
    texts = [" ".join(MIT[:4]), " ".join(MIT[4:]), " ".join(MIT[4:]), "MIT", "License"]
    expected = [[], *[[("MIT", approx(1 - 4 / len(MIT)))]] * 2, [], []]
    assert (
        collect_license_matches(spark, texts)
        == expected
        == collect_license_matches(spark, texts[::-1])[::-1]
    )


def test_breaks_ties_by_template_order(spark):
    duplicate_templates = [
        Template(name, "free for all") for name in ("second", "first")
    ]
    assert scan_licenses(
        make_documents_df(spark, ["Free for all!"]), duplicate_templates
    ).first().licenses == ["second"]


def test_each_template_matches_itself_with_correct_span(spark):
    rng, templates = Random(2), standard_templates()
    prefixes = ["Ünïcödé 😀 " + random_text(rng, 20) + "\n" for _ in templates]
    license_texts = [template.text.strip().rstrip("./") for template in templates]
    texts = [
        f"{prefix}{license_text}. {random_text(rng, 9)}"
        for prefix, license_text in zip(prefixes, license_texts)
    ]
    rows = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    for row, template, prefix, license_text in zip(
        rows, templates, prefixes, license_texts
    ):
        expected = template.license, len(prefix), len(prefix + license_text), 1.0
        assert [tuple(match) for match in row.license_matches] == [expected]


def test_edited_licenses_match_with_expected_coverage(spark):
    rng = Random(3)
    tokens = [f"{word}{i}" for i, word in enumerate(words(rng, 100))]
    texts = []
    coverages = []
    edits = ["", "new", "a b"]
    for n_edits in [*range(21), 30]:
        edit_positions = rng.sample(range(5, 95), n_edits)
        edited = [
            rng.choice(edits) if i in edit_positions else word
            for i, word in enumerate(tokens)
        ]
        texts.append(random_text(rng, 30) + "\n# " + "\n# ".join(edited).upper())
        coverages.append([1 - n_edits / 100] * (n_edits <= 20))
    rows = collect_sorted(
        scan_licenses(
            make_documents_df(spark, texts), [Template("own", " ".join(tokens))]
        )
    )
    for row, expected in zip(rows, coverages):
        assert [match.coverage for match in row.license_matches] == approx(expected)


def test_distinguishes_similar_notices_and_ignores_edge_case_texts(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Released under the XYZ License, Version 2.0. Some rights reserved.": [],
        "MIT License": ["MIT"],
        "all rights": [],
        "reserved": [],
        "All rights reserved. " * 3
        + "The MIT license": ["All-Rights-Reserved"] * 3
        + ["MIT"],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, cases), "licenses", "license_matches"
    ).coalesce(1)
    for row, expected in zip(
        collect_sorted(scan_licenses(docs)), cases.values(), strict=True
    ):
        assert [match.license for match in row.license_matches] == expected
        assert row.licenses == sorted(set(expected))


def test_repeated_template_phrase_does_not_trigger_alignment(monkeypatch):
    monkeypatch.delattr(licenses, "local_alignments")
    index = licenses._TemplateIndex(standard_templates(), min_coverage=0.8, band=24)
    assert not list(index.matches(Terms(pa.array(["of the software " * 20_000]))))


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(make_documents_df(spark, []), [Template("MIT", "MIT")])
