from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.words import Terms, Words
from tests.llm.support import WORD_PATTERN, make_documents_df
from tests.support import get_query_plan, values


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(" \n\ta\x00é 漢😀", max_size=12)))
def test_words_and_spans_match_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (n, m[0], *m.span())
        for n, t in enumerate(texts)
        for m in WORD_PATTERN.finditer(t or "")
    ]
    indices = np.arange(len(words.codes))
    decoded_words = words.distinct.take(words.codes).to_pylist()
    assert (
        list(
            zip(
                words.owners,
                decoded_words,
                *words.character_spans(indices, indices + 1),
            )
        )
        == expected
    )


def test_terms_ignore_case_and_punctuation():
    terms = Terms(pa.array(["// “Élan”, élan—V2.0。終"]))
    assert terms.distinct.take(terms.codes).to_pylist() == [
        "élan",
        "élan",
        "v2",
        "0",
        "終",
    ]


def test_minimiser_is_leftmost_minimum_hash_in_window():
    hashes = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64)
    for window in (1, 2, 7, 300):
        expected = [
            start + np.argmin(hashes[start : start + window])
            for start in range(len(hashes))
        ]
        assert arrays.find_minimisers(hashes, window).tolist() == expected


def test_arrow_columns_evaluate_once_and_handle_long_text_and_invalid_utf8(spark):
    def count_words(texts):
        return {"n": Words(texts).counts}

    # The last document deliberately contains invalid UTF-8.
    invalid_utf8_df = spark.range(3, 4).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF2062')")
    )
    docs = make_documents_df(spark, ["w " * 700_000, None, "w " * 600_000]).select(
        "doc_id", "text"
    )
    docs = (
        docs.union(invalid_utf8_df)
        .coalesce(1)
        .withColumns({"N": F.lit("old"), "a.b": F.lit(1)})
    )
    counts_df = with_arrow_columns(
        docs, count_words, "n long", sanitize_utf8("text")
    ).filter("n >= 0")
    assert counts_df.columns == ["doc_id", "text", "a.b", "n"]
    assert get_query_plan(counts_df, "simple").count("ArrowEvalPython") == 1
    assert values(counts_df, "doc_id", "n") == [
        (0, 700_000),
        (1, 0),
        (2, 600_000),
        (3, 2),
    ]
