from __future__ import annotations

import zlib
from functools import partial

import pandas as pd
import pytest
from pytest import approx

from dialrank.catalog import get_public_functions
from dialrank.llm import queries
from dialrank.llm.corpus import MIX_BUDGET_SHARE
from dialrank.session import run_concurrently
from tests.llm.support import write_corpus

DOCUMENT_QUERIES = set(get_public_functions(queries).values()) - {
    queries.nearest_embeddings
}


@pytest.fixture
def on_sample(spark, samples):
    """Return a query runner that joins results to the sample documents and labels, one row per document."""
    data_dir = samples / "sf0.01"
    docs_pdf, labels_pdf = (
        pd.read_parquet(data_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    )

    def run_query(query):
        result_pdf = query(spark, str(data_dir)).toArrow().to_pandas()
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return result_pdf.merge(
            docs_pdf.merge(labels_pdf, "left"), on="doc_id", suffixes=("_result", "")
        )

    return run_query


def test_document_queries_handle_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])

    def collect(query):
        return query(spark, data_dir).collect()

    assert not any(
        run_concurrently(spark, [partial(collect, query) for query in DOCUMENT_QUERIES])
    )


def test_language_predictions_are_accurate_on_held_out_documents(on_sample):
    pdf = on_sample(queries.language_predictions)
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98 < pdf.accepted.mean()


def test_quality_rules_keep_good_documents_and_drop_bad_ones_missed_by_base_rules(
    on_sample,
):
    pdf = on_sample(queries.quality_verdicts).query("not base_failed")
    assert pdf.kept[pdf.quality == 1].mean() > 0.99
    assert pdf.kept[pdf.quality == 0].mean() < 0.4


def test_license_scan_flags_exactly_the_documents_with_a_notice(on_sample):
    pdf = on_sample(queries.license_scan)
    assert list(pdf.n_matches > 0) == list(
        pdf.text.str.contains("(?i)license|rights reserved")
    )


def test_source_mix_meets_token_budget_and_upweights_rare_languages(on_sample):
    pdf = on_sample(queries.source_mix)
    expected_tokens = (pdf.n_tokens * pdf.probability).groupby(pdf.lang).sum()
    available_tokens = pdf.n_tokens.groupby(pdf.lang).sum()
    assert expected_tokens.sum() == approx(MIX_BUDGET_SHARE * available_tokens.sum())
    assert list(expected_tokens / expected_tokens.sum()) == approx(
        list(available_tokens**0.7 / (available_tokens**0.7).sum())
    )
