"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic model whose inputs are a passage's words and word stems, plus the
probabilities of all earlier categories. Training uses out-of-fold probabilities, so later
classifiers do not rely on them more than their accuracy on unseen text justifies.

A text is split into overlapping passages and takes the maximum passage score, so surrounding benign
text cannot dilute abuse. The chain is fitted on the highest-scoring passage of each example,
including non-toxic ones, so its probabilities are calibrated for a text's most toxic passage.

Spark counts hashed features over a bounded sample and selects all informative ones; the resulting
small table is fitted in NumPy. Scoring broadcasts the chain and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import (
    bottom_k_prefilter,
    deduplicate_by_key,
    uniform,
    sanitize_utf8,
    with_arrow_columns,
)
from dialrank.llm.chain import (
    MIN_EVIDENCE,
    ChainClassifier,
    SparseRows,
    compute_evidence,
    fit_chain,
    fit_classifier,
    predict_chain,
)
from dialrank.llm.clusters import fit_spherical_kmeans
from dialrank.llm.words import Terms
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import materialize, temporary_scratch

_STEM_LENGTHS = (4, 5, 7)
_FEATURE_BITS = 24
_MIN_KIND_EXAMPLES = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain (learned kinds first, then ``categories``) and its feature vocabulary."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    passage_words: int
    links: list[ChainClassifier]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    kinds: int = 4,
    max_examples: int = 20_000,
    passage_words: int = 200,
    n_folds: int = 4,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a classifier chain on at most ``max_examples`` labelled documents, sampled by key hash.

    ``categories`` are 0/1 columns of ``labels``; the last is the overall toxicity label. Up to
    ``kinds`` additional categories, clusters of co-occurring abusive features, are learned and
    prepended to the chain. Use ``kinds=0`` if the labels already have fine-grained categories.

    Rows with a null key, text or label are ignored. Duplicate keys resolve to the highest label and
    the text that sorts first. A model trained on no examples classifies nothing as toxic.
    """
    if (
        not categories
        or len(set(categories)) < len(categories)
        or min(n_folds, passage_words) < 2
    ):
        raise ValueError(
            "give a category, none twice, and at least two folds and passage words"
        )
    with temporary_scratch():
        examples = materialize(
            _sample_examples(docs, labels, categories, max_examples, key_col, text_col)
        )
        vocabulary, feature_scores = _select_features(examples, len(categories))
        passages, table = _select_most_toxic_passages(
            examples, vocabulary, feature_scores, passage_words, n_folds
        )

    targets = np.array(arrays.from_arrow_lists(table["targets"])[0], bool).reshape(
        -1, len(categories)
    )
    targets = np.column_stack(
        [
            *_cluster_abuse_kinds(passages, len(vocabulary), targets[:, -1], kinds),
            targets,
        ]
    )
    classifiers = fit_chain(
        passages, len(vocabulary), targets, table["fold"].to_numpy()
    )
    is_used = np.any([clf.weights for clf in classifiers], axis=0)
    classifiers = [clf._replace(weights=clf.weights[is_used]) for clf in classifiers]
    return ToxicityModel(
        tuple(categories), vocabulary[is_used], passage_words, classifiers
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``p_<category>`` scores per text, and ``is_toxic`` if the last exceeds ``threshold``.

    ``p_kinds`` holds one probability per learned kind. Each probability is the maximum over all
    passages of a text of any length, or 0 if the text is null or has no words. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prob_cols = [f"p_{category}" for category in model.categories]

    def score_batch(texts: pa.Array) -> Columns:
        kind_probs, category_probs = np.hsplit(
            _predict_probabilities(broadcast_model.value, texts), [-len(prob_cols)]
        )
        offsets = np.arange(len(texts) + 1) * kind_probs.shape[1]
        return {
            "p_kinds": arrays.to_arrow_lists(kind_probs.ravel(), offsets),
            **dict(zip(prob_cols, category_probs.T)),
            "is_toxic": category_probs[:, -1] > threshold,
        }

    fields = (
        "p_kinds array<double>",
        *(f"`{name}` double" for name in prob_cols),
        "is_toxic boolean",
    )
    return with_arrow_columns(
        docs, score_batch, ", ".join(fields), sanitize_utf8(text_col)
    )


def _predict_probabilities(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    has_words = np.array(
        pc.match_substring_regex(texts, r"[\pL\pN]").fill_null(False), bool
    )
    passages, offsets = _vectorize_passages(
        texts, model.vocabulary, model.passage_words
    )
    return (
        np.maximum.reduceat(predict_chain(model.links, passages), offsets[:-1])
        * has_words[:, None]
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(F.col(key_col).alias("id"), F.col(text_col).alias("text"))
    targets = F.array(
        *(F.max(F.col(name).cast("double")) >= 0.5 for name in categories)
    )
    labelled = labels.dropna(subset=[key_col, *categories]).groupBy(
        F.col(key_col).alias("id")
    )
    labelled = labelled.agg(targets.alias("targets")).join(
        texts.select("id"), "id", "semi"
    )
    labelled = materialize(labelled)
    sample_key = uniform("id")
    candidates = labelled.filter(
        bottom_k_prefilter(sample_key, limit, labelled.count())
    )
    sampled = candidates.orderBy(sample_key, "id").limit(limit)
    examples = texts.filter("text IS NOT NULL").join(F.broadcast(sampled), "id")
    return deduplicate_by_key(examples, "id", "text").withColumn(
        "text", sanitize_utf8("text")
    )


def _term_features(terms: Terms) -> np.ndarray:
    """Hash each distinct word and its stems, using 0 where the word is shorter than the stem."""
    lengths = pc.utf8_length(terms.distinct).to_numpy()
    features = [arrays.hash_strings(terms.distinct)]
    for stem_length in _STEM_LENGTHS:
        codes, stems = arrays.factorize(
            pc.utf8_slice_codeunits(terms.distinct, 0, stem_length)
        )
        features.append(
            arrays.mix64(arrays.hash_strings(stems))[codes] * (lengths >= stem_length)
        )
    return (np.column_stack(features) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)


def _gather_word_features(
    terms: Terms, features: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features selected by ``mask`` for each word occurrence, and per-word offsets."""
    return arrays.take_rows(
        features[mask], arrays.lengths_to_offsets(mask.sum(1)), terms.codes
    )


def _vectorize_passages(
    texts: pa.Array, vocabulary: np.ndarray, passage_words: int
) -> tuple[SparseRows, np.ndarray]:
    """Return log-scaled feature counts for passages with 50% overlap, and per-text offsets."""
    terms, stride = Terms(texts), passage_words // 2
    features = _term_features(terms)
    vocab_indices = np.searchsorted(vocabulary, features)
    vocab_indices, word_offsets = _gather_word_features(
        terms, vocab_indices, np.append(vocabulary, -1)[vocab_indices] == features
    )

    offsets = arrays.lengths_to_offsets(
        1 + np.maximum(terms.counts - passage_words + stride - 1, 0) // stride
    )
    text_indices = arrays.offsets_to_row_indices(offsets)
    starts = (
        terms.bounds[text_indices]
        + (np.arange(len(text_indices)) - offsets[text_indices]) * stride
    )
    lengths = (
        word_offsets[np.minimum(starts + passage_words, terms.bounds[text_indices + 1])]
        - word_offsets[starts]
    )
    passage_features = vocab_indices[
        arrays.concat_ranges(word_offsets[starts], lengths)
    ]
    columns, counts, row_offsets = arrays.count_values_per_row(
        passage_features, arrays.lengths_to_offsets(lengths)
    )
    values = np.log1p(counts).astype(np.float32)
    return SparseRows(columns.astype(np.int32), values, row_offsets), offsets


def _select_features(
    examples: DataFrame, n_categories: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features strongly overrepresented in any category, and their evidence scores."""

    def extract_features(texts: pa.Array) -> Columns:
        terms = Terms(texts)
        features = _term_features(terms)
        features, word_offsets = _gather_word_features(terms, features, features > 0)
        distinct, _, offsets = arrays.count_values_per_row(
            features, word_offsets[terms.bounds]
        )
        return {"features": arrays.to_arrow_lists(distinct, offsets)}

    positive_counts = [F.count_if(F.col("targets")[i]) for i in range(n_categories)]
    n_texts = F.count("*")
    base_rates = examples.agg(
        *(count / (n_texts + 1) for count in positive_counts)
    ).first()
    scores = [
        compute_evidence(count, n_texts, rate, F.log)
        for count, rate in zip(positive_counts, base_rates)
        if rate
    ]
    if not scores:
        return np.zeros(0, np.int64), np.zeros(0)
    selected = (
        with_arrow_columns(examples, extract_features, "features array<long>", "text")
        .select(F.explode("features").alias("feature"), "targets")
        .groupBy("feature")
        .agg(F.array_max(F.array(*scores)).alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _select_most_toxic_passages(
    examples: DataFrame,
    vocabulary: np.ndarray,
    feature_scores: np.ndarray,
    passage_words: int,
    n_folds: int,
) -> tuple[SparseRows, pa.Table]:
    """Return each example's highest-scoring passage, along with its targets and fold."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(
        (vocabulary, feature_scores)
    )

    def select_top_passages(texts: pa.Array) -> Columns:
        features, weights = broadcast_features.value
        passages, offsets = _vectorize_passages(texts, features, passage_words)
        top_passages = passages.take(
            np.lexsort(
                (-passages.times(weights), arrays.offsets_to_row_indices(offsets))
            )[offsets[:-1]]
        )
        return {
            "columns": arrays.to_arrow_lists(top_passages.columns, top_passages.bounds),
            "values": arrays.to_arrow_lists(top_passages.values, top_passages.bounds),
        }

    # Assign duplicate texts to the same fold to prevent leakage across folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold")
    passages_df = with_arrow_columns(
        examples, select_top_passages, "columns array<int>, values array<float>", "text"
    )
    table = (
        passages_df.select("id", "targets", "columns", "values", fold)
        .toArrow()
        .sort_by("id")
    )
    (columns, offsets), (values, _) = (
        arrays.from_arrow_lists(table[name]) for name in ("columns", "values")
    )
    return SparseRows(columns.to_numpy(), values.to_numpy(), offsets), table


def _cluster_abuse_kinds(
    passages: SparseRows, n_features: int, is_toxic: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return an example membership mask for each kind of abuse that has enough examples.

    Toxic passages are clustered on their positively weighted features. Each feature is assigned to
    the cluster where its weight is highest, and each toxic example to the kinds of all its features.
    """
    if not k:
        return []
    weights = fit_classifier(
        passages, n_features, np.zeros((len(is_toxic), 0)), is_toxic
    ).weights
    toxic_features = passages._replace(
        values=passages.values * weights[passages.columns]
    ).only(weights > 0)
    centroids = fit_spherical_kmeans(
        toxic_features.take(np.flatnonzero(is_toxic)), n_features, k
    )
    kind_masks = (
        is_toxic & (toxic_features.times(centroid == centroids.max(axis=0)) > 0)
        for centroid in centroids
    )
    return [mask for mask in kind_masks if mask.sum() >= _MIN_KIND_EXAMPLES]
