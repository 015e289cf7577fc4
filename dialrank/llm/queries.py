"""Queries that run each corpus operator on a full table, given a session and the table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.llm.corpus import (
    read_table,
    sample_standard_mix,
    train_corpus_toxicity_model,
)
from dialrank.llm.language import identify_language, train_language_model
from dialrank.llm.licenses import scan_licenses
from dialrank.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from dialrank.llm.passages import remove_repeated_passages
from dialrank.llm.quality import evaluate_quality
from dialrank.llm.search import quantize_embeddings, top_k_search
from dialrank.llm.secrets import PATTERN_KINDS, scan_secrets
from dialrank.llm.simhash import simhash_groups
from dialrank.llm.token_alignment import align_tokens, with_link_support
from dialrank.llm.tokenizing import encode
from dialrank.llm.toxicity import score_toxicity
from dialrank.llm.vocabularies import (
    BYTE_MERGES,
    MULTILINGUAL_RANKS,
    PIECE_MODEL,
    vocabulary_path,
)


def sentencepiece_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, vocabulary_path(PIECE_MODEL, tokenizers)).drop("text")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and coverage of each match."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "licenses",
        F.size("license_matches").alias("n_matches"),
        F.array_max("license_matches.coverage").alias("best_coverage"),
        "license_matches",
    )


def quality_verdicts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's repetition and fertility metrics and its quality filter result."""
    vocabularies = {
        "piece": vocabulary_path(PIECE_MODEL, tokenizers),
        "byte": vocabulary_path(MULTILINGUAL_RANKS, tokenizers),
    }
    return evaluate_quality(read_table(spark, folder, "documents"), vocabularies)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans and counts of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(F.array_compact("secrets.format")).cast("long").alias("n_confirmed"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches by exact inner product for every fiftieth embedding."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=256)
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return sampling probabilities and outcomes, balanced by source, language and topic."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return sample_standard_mix(docs, vocabulary_path(PIECE_MODEL, tokenizers))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word bigram similarity and flag the ones to keep."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words and its deduplicated text."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability per toxicity category and its overall classification."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_corpus_toxicity_model(spark, folder)).drop("text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and group, linking pairs within Hamming distance 3."""
    groups = simhash_groups(read_table(spark, folder, "documents"), max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignment(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and report link frequency statistics."""
    paths = (vocabulary_path(name, tokenizers) for name in (BYTE_MERGES, PIECE_MODEL))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read_table(spark, folder, "documents"), *paths).select(
        "doc_id",
        F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        F.size("link_a").cast("long").alias("n_links"),
        digest.alias("groups_sha256"),
        "id_pairs",
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return with_link_support(aligned).select("doc_id", *count_cols, "groups_sha256")
