"""Tests for the corpus pipeline. All insults and credentials are synthetic test data."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import pytest

import corpus_pipeline
from dialrank.llm.mixing import plan_mix
from dialrank.sources.scratch import materialize
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_row,
    collect_sorted,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

N_CLEAN, N_TOXIC = 200, 40
NEAR_COPY, EXACT_COPY, LEAK, FIRST_ODD = range(1000, 1004)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = [random_text(rng, 150) for _ in range(N_CLEAN)]
    texts += [random_text(rng, 100) + " idiot zorb idiot" for _ in range(N_TOXIC)]
    rows = [
        make_document_row(n, text, source="big" if n % 5 else "small")
        for n, text in enumerate(texts)
    ]
    rows += [
        make_document_row(NEAR_COPY, texts[0] + " more"),
        make_document_row(EXACT_COPY, texts[0]),
        rows[1],
    ]
    rows += [
        make_document_row(LEAK, "password: hunter22 " + random_text(rng, 90)),
        make_document_row(None, "no key"),
    ]
    return rows + [
        make_document_row(FIRST_ODD + n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.fixture(scope="module")
def outputs(spark, corpus, tmp_path_factory):
    labels = [(n, int(n >= N_CLEAN)) for n in range(0, N_CLEAN + N_TOXIC, 2)]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), corpus, labels)
    docs_df = make_df(spark, support.DOCUMENTS_SCHEMA, corpus)
    docs_df = with_conflicting_columns(
        docs_df, "is_toxic", "id", "component", "document", "topic", "selected"
    )
    input_columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = collect_sorted(docs_df)
    return rows_by_stage


def keys(rows):
    return [row[0] for row in rows]


def test_toxicity_stage_drops_only_toxic_documents(corpus, outputs):
    dropped_ids = set(keys(corpus)) - set(keys(outputs["toxicity"]))
    assert dropped_ids == set(range(N_CLEAN, N_CLEAN + N_TOXIC))
    assert {row.is_toxic for row in outputs["toxicity"]} == {"clash"}


def test_deduplication_keeps_one_document_per_group(outputs):
    distinct_ids = dict.fromkeys(keys(outputs["toxicity"]))
    assert keys(outputs["near_duplicates"]) == [
        k for k in distinct_ids if k not in (NEAR_COPY, EXACT_COPY)
    ]


def test_redaction_changes_only_the_document_with_a_secret(outputs):
    [redacted_row] = set(outputs["secrets"]) - set(outputs["near_duplicates"])
    assert keys(outputs["secrets"]) == keys(outputs["near_duplicates"])
    assert redacted_row.text.startswith(
        "password: [REDACTED] "
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_mixing_downsamples_large_source_most(outputs):
    def get_retention_rate(source):
        after, before = (
            [row.source for row in outputs[name]] for name in ("mixing", "secrets")
        )
        return after.count(source) / before.count(source)

    assert set(outputs["mixing"]) < set(outputs["secrets"])
    assert 0.3 < get_retention_rate("big") < get_retention_rate("small")


def test_mixing_upweights_rare_topic_in_rare_language(spark):
    # The rare language has 50 synthetic documents of equal length, 6 of them on a separate topic.
    common_df = spark.range(100, 20_100).selectExpr(
        "id", "concat('text ', id)", "'aa'", "'web'", "0"
    )
    rng = Random(3)
    topic_vocabs = ["abcdef"] * 44 + ["uvwxyz"] * 6
    rare_rows = [
        make_document_row(n, " ".join(rng.choices(vocab, k=40)), "bb")
        for n, vocab in enumerate(topic_vocabs)
    ]
    docs_df = make_df(spark, support.DOCUMENTS_SCHEMA, rare_rows).union(common_df)
    with patch("dialrank.llm.corpus.plan_mix", wraps=plan_mix) as spy_plan_mix:
        sampled_df = corpus_pipeline.mix(spark, docs_df, "").filter("lang = 'bb'")
    topic_rows = collect_sorted(spy_plan_mix.call_args.args[0].filter("lang = 'bb'"))
    assert [row.topic for row in topic_rows] == ["bb/0"] * 44 + ["bb/1"] * 6
    assert set(range(44, 50)) <= set(keys(sampled_df.collect()))


def test_every_mixed_document_is_tokenized(outputs):
    assert keys(outputs["sentencepiece"]) == keys(outputs["mixing"])
    assert all(
        row.decodes_exactly and row.token_ids for row in outputs["sentencepiece"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert "token_ids" in tokens_df.columns and tokens_df.count() == 0


def test_tokenize_handles_edge_cases_and_overwrites_existing_token_count(spark):
    docs_df = with_conflicting_columns(
        support.make_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    rows = collect_sorted(corpus_pipeline.tokenize(spark, docs_df, ""))
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert rows[-1].n_tokens > 20_000


def test_missing_vocabulary_raises_before_any_stage_runs(spark, monkeypatch, tmp_path):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="vocabulary not found"):
        corpus_pipeline.run(spark, str(tmp_path))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))
