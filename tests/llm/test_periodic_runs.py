from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from dialrank.llm import arrays
from dialrank.llm.grammar import re_pair
from dialrank.llm.periodic_runs import RunRule, find_runs, most_repeated_run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    collect_sorted,
    with_conflicting_columns,
    words,
)


def brute_force_runs(tokens, rule=RunRule()):
    """Find runs by trying periods in ascending order, keeping the smallest period for each span."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(tokens) // rule.min_repeats + 1):
        is_boundary = np.diff(
            token_ids[period:] == token_ids[:-period], prepend=False, append=False
        )
        spans = np.flatnonzero(is_boundary).reshape(-1, 2) + [0, period]
        is_long_enough = spans[:, 1] - spans[:, 0] >= max(
            rule.min_words, rule.min_repeats * period
        )
        for start, stop in spans[is_long_enough].tolist():
            period_by_span.setdefault((start, stop - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(tokens, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_indices)


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    repeated = (unit * 6)[: int(len(unit) * rng.uniform(1, 6))]
    return make_nested_repeats(rng, 0) + repeated + make_nested_repeats(rng, 0)


def make_self_similar_sequence(rules, min_length):
    text = "a"
    while len(text) < min_length:
        text = "".join(rules[letter] for letter in text)
    return list(text)


@pytest.mark.parametrize("rule", [RunRule(), RunRule(min_words=1, min_repeats=3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, rule):
    rng = Random(1)
    word_lists = [make_nested_repeats(rng, depth) for depth in (1, 2, 3, 4) * 100]
    word_lists += [rng.choices("ab", k=length) for length in range(120)]
    word_lists += [
        make_self_similar_sequence({"a": "ab", "b": expansion}, 900)
        for expansion in ("a", "ba", "aaaa")
    ]
    word_lists += [words(rng, 5000) + words(rng, 4999) * 5, ["la"] * 25_000]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a",
        "x X x x\tx\nx  x x",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "runs", "collapsed"
    ).coalesce(2)
    for text, row in zip(texts, collect_sorted(find_runs(docs_df, rule)), strict=True):
        tokens = WORD_PATTERN.findall(text or "")
        expected = brute_force_runs(tokens, rule)
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed == remove_repeats(tokens, expected)


def test_most_repeated_run_ranks_by_repeat_count_then_position(spark):
    cases = {
        "a b " * 6 + "x " + "c " * 6: (0, 12, 2),
        "a b " * 6 + "a x " + "c d e " * 6 + "c d": (14, 20, 3),
        "a b c " * 3 + "a b": None,
        "a " * 5: None,
    }
    runs_df = find_runs(make_documents_df(spark, cases)).withColumn(
        "strongest", most_repeated_run()
    )
    assert [row.strongest for row in collect_sorted(runs_df)] == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert not find_runs(make_documents_df(spark, [])).collect()


def test_re_pair_produces_valid_grammar():
    def replace_pair(text, pair, rule):
        result = []
        for symbol in text:
            if result and (result[-1], symbol) == pair:
                result[-1] = rule
            else:
                result.append(symbol)
        return result

    rng = Random(2)
    for text in (
        [ord(letter) for letter in make_nested_repeats(rng, 3)] for _ in range(60)
    ):
        occurrences = re_pair(
            np.array(text, np.int64), arrays.lengths_to_offsets([len(text)])
        )
        assert len(occurrences.rules) == max(len(text) - 1, 0)
        symbol_by_span = {(i, i + 1): symbol for i, symbol in enumerate(text)}
        pair_by_rule = {}
        for rule, start, boundary, stop in np.transpose(occurrences).tolist():
            pair = symbol_by_span[start, boundary], symbol_by_span[boundary, stop]
            assert pair_by_rule.setdefault(rule, pair) == pair
            symbol_by_span[start, stop] = rule

        for rule, count in sorted(
            Counter(occurrences.rules.tolist()).items(),
            key=lambda item: (-item[1], item[0]),
        ):
            max_count = max(
                len(text) - len(replace_pair(text, bigram, -1))
                for bigram in set(zip(text, text[1:]))
            )
            assert count == max_count
            if count == 1:
                break
            text = replace_pair(text, pair_by_rule[rule], rule)
