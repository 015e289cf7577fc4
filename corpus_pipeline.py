"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input schema, including any extra columns. All stages handle
null, empty and very long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.llm.corpus import (
    read_table,
    sample_standard_mix,
    train_corpus_toxicity_model,
)
from dialrank.llm.near_duplicates import drop_near_duplicates
from dialrank.llm.secrets import redact_secrets
from dialrank.llm.tokenizing import encode
from dialrank.llm.toxicity import score_toxicity
from dialrank.llm.vocabularies import PIECE_MODEL, vocabulary_path
from dialrank.sources.files import Location
from dialrank.sources.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    Documents with no words are kept.
    """
    scored = score_toxicity(
        _nest_document(docs, "text"), train_corpus_toxicity_model(spark, sf_dir)
    )
    return scored.filter("NOT is_toxic").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, if present, for changed texts. Drops no rows."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic mix. Documents with no words are dropped."""
    nested_docs = _nest_document(docs, "doc_id", "text", "source", "lang")
    return (
        sample_standard_mix(nested_docs, vocabulary_path(PIECE_MODEL))
        .filter("selected")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and a flag for whether they round-trip to the original text.

    Overwrites any existing ``token_ids``, ``n_tokens`` and ``decodes_exactly`` columns.
    ``token_ids`` is empty for empty text and null for null text.
    """
    return encode(docs, vocabulary_path(PIECE_MODEL))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    Location(spark, vocabulary_path(PIECE_MODEL)).require("vocabulary")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, to avoid name collisions."""
    return docs.select(F.struct("*").alias("document"), *columns)
