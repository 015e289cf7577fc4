"""Corpus table readers and settings shared by the named queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.llm.mixing import NestedTarget, sample_mix, plan_mix
from dialrank.llm.topics import fit_topics, with_size_and_topic
from dialrank.llm.toxicity import ToxicityModel, train_toxicity
from dialrank.sources.scratch import materialize

# Smoothing exponents for the current shares; they downweight large sources, languages and topics.
MIX_TARGETS = {"source": 0.7, "lang": 0.7, "topic": NestedTarget("lang", 0.7)}
MIX_BUDGET_SHARE = 0.6


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_corpus_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier chain on the labelled documents in ``folder``."""
    return train_toxicity(
        *(read_table(spark, folder, name) for name in ("documents", "labels"))
    )


def sample_standard_mix(docs: DataFrame, tokenizer_model: str) -> DataFrame:
    """Sample documents to the standard mix targets, measured in ``tokenizer_model`` tokens.

    Topics are fitted on all texts, and the other columns are materialized with each text's size
    and topic. The result drops ``text`` and adds the plan's ``largest_miss`` to every row.
    """
    annotated = with_size_and_topic(docs, fit_topics(docs), tokenizer_model)
    annotated = materialize(annotated.withColumn("text", F.xxhash64("text")))
    plan = plan_mix(annotated, MIX_TARGETS, MIX_BUDGET_SHARE)
    sampled = sample_mix(annotated, plan).drop("text")
    return sampled.withColumn("largest_miss", F.lit(plan.largest_miss))
