"""Language identification with averaged subword embeddings (Joulin et al., 2017).

Each word is split into byte n-grams, which are hashed into an embedding table. A text is
represented by its mean embedding and classified by a linear softmax layer. Spark draws a bounded,
stratified sample and counts its subwords, and stochastic gradient descent fits both layers in NumPy.
Inference broadcasts the fixed-size model and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise, product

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
from dialrank.llm.words import Terms
from dialrank.operators.groups import top_per_group
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import materialize, temporary_scratch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 4)
_NUM_BUCKETS = 1 << 17
_EMBEDDING_DIM = 16
_EPOCHS = 4
_LEARNING_RATE = 0.3
# Excerpt lengths in words. Full texts are augmented with excerpts so the model handles short texts.
_EXCERPT_WORDS = (2, 6, 20)
_CALIBRATION_EVERY = 5

_SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Embedding and output weights, with calibration parameters fitted on a holdout set.

    The softmax temperature is ``temperature + short_text_heat / n_subwords``, which keeps scores
    calibrated at every text length. ``min_margin`` is the minimum gap between the top two logits,
    used to reject mixed-language texts and unknown languages.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    short_text_heat: float = 0.0
    min_margin: float = 0.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        temperatures = self.temperature + self.short_text_heat / np.maximum(
            n_subwords, 1
        )
        return _softmax(logits / temperatures[:, None])


def train_language_model(
    docs: DataFrame,
    max_examples: int = 3000,
    max_per_language: int = 600,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Train on up to ``max_examples`` documents, sampled round-robin across languages by key hash.

    Each language is capped at ``max_per_language``, which is the effective limit when there are few
    languages. Every fifth document is held out for calibration. Rows with a null key, a null
    language or no letters are ignored, and rows are deduplicated by key. If there are no examples,
    the model has no languages.
    """
    with temporary_scratch():
        table = _sample_training_examples(
            docs, max_examples, max_per_language, key, text, language
        ).toArrow()
    table = table.sort_by([("id", "ascending"), ("length", "ascending")])
    languages, labels = np.unique(table["language"].to_numpy(), return_inverse=True)
    buckets, offsets = arrays.from_arrow_lists(table["buckets"])
    buckets, counts = (
        buckets.to_numpy(),
        arrays.from_arrow_lists(table["counts"])[0].to_numpy(),
    )
    n_subwords = arrays.sum_per_row(counts, offsets)
    bags = [
        (buckets[start:stop], (counts[start:stop] / total).astype(np.float32))
        for (start, stop), total in zip(pairwise(offsets), n_subwords)
    ]

    is_holdout = table["place"].to_numpy() % _CALIBRATION_EVERY == 0
    layers = _fit_sgd(
        bags, labels, np.flatnonzero(~is_holdout & (n_subwords > 0)), len(languages)
    )
    model = LanguageModel(tuple(languages), *layers)
    holdout_indices = np.flatnonzero(is_holdout)
    if not len(holdout_indices):
        return model
    logits = (
        np.array([bags[i][1] @ model.embeddings[bags[i][0]] for i in holdout_indices])
        @ model.output
    )
    is_full_text = table["length"].to_numpy()[holdout_indices] == 0
    return _calibrate(
        model,
        logits,
        n_subwords[holdout_indices],
        labels[holdout_indices],
        is_full_text,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6, text: str = "text"
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``score`` and ``accepted`` columns.

    A prediction is rejected if its score (a probability) is below ``min_score`` or its logit margin
    is below the model's ``min_margin``. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties are broken by language sort order.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        local_model = broadcast_model.value
        has_letter = np.array(
            pc.match_substring_regex(texts, _LETTER).fill_null(False), bool
        )
        is_classifiable = has_letter & bool(local_model.languages)
        means, n_subwords = _mean_embeddings(local_model.embeddings, Terms(texts))
        logits = means @ local_model.output
        scores = (
            local_model.probabilities(logits, n_subwords).max(axis=1) * is_classifiable
        )
        languages = pa.array([UNDETERMINED, *local_model.languages])
        return {
            "lang_pred": languages.take((logits.argmax(axis=1) + 1) * is_classifiable),
            "score": scores,
            "accepted": is_classifiable
            & (scores >= min_score)
            & (_margins(logits) >= local_model.min_margin),
        }

    schema = "lang_pred string, score double, accepted boolean"
    return with_arrow_columns(docs, predict_batch, schema, sanitize_utf8(text))


def _sample_training_examples(
    docs: DataFrame,
    max_examples: int,
    max_per_language: int,
    key: str,
    text: str,
    language: str,
) -> DataFrame:
    """Return subword counts for the sampled full texts (``length`` 0) and their excerpts."""
    labelled = docs.select(
        F.col(key).alias("id"),
        F.col(language).cast("string").alias("language"),
        F.col(text).alias("text"),
    ).dropna(subset=["id", "language"])
    language_counts = materialize(labelled.groupBy("language").count())
    sample_key = uniform("id")
    candidates = labelled.drop("text").join(language_counts, "language")
    candidates = candidates.filter(
        bottom_k_prefilter(sample_key, max_per_language, F.col("count"))
    ).distinct()
    sampled_ids = top_per_group(
        candidates, ["language"], [sample_key, "id"], max_per_language
    ).drop("count")
    sampled_ids = sampled_ids.orderBy("place", "language").limit(max_examples)
    sample = labelled.join(F.broadcast(sampled_ids), ["id", "language"])
    sample = deduplicate_by_key(
        sample.filter(F.col("text").rlike(_LETTER)), "id", "text"
    )

    words, length = F.col("words"), F.col("length")
    start = (
        F.pmod(F.hash("id", length), F.greatest(F.size(words) - length + 1, F.lit(1)))
        + 1
    )
    excerpt = F.array_join(
        F.when(length > 0, F.slice(words, start, length)).otherwise(words), " "
    )
    excerpts = sample.withColumn(
        "words", F.split(sanitize_utf8("text"), r"\s+")
    ).withColumn("length", F.explode(F.lit([0, *_EXCERPT_WORDS])))

    def count_subwords(texts: pa.Array) -> Columns:
        terms = Terms(texts)
        codes, term_freqs, text_offsets = arrays.count_values_per_row(
            terms.codes, terms.bounds
        )
        buckets, word_offsets = arrays.take_rows(*_hash_subwords(terms), codes)
        term_freqs = np.repeat(term_freqs, np.diff(word_offsets))
        buckets, counts, offsets = arrays.count_values_per_row(
            buckets, word_offsets[text_offsets], term_freqs
        )
        return {
            "buckets": arrays.to_arrow_lists(buckets, offsets),
            "counts": arrays.to_arrow_lists(counts, offsets),
        }

    features = with_arrow_columns(
        excerpts, count_subwords, "buckets array<int>, counts array<int>", excerpt
    )
    return features.drop("text", "words")


def _hash_subwords(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets and offsets for each distinct word, wrapped in angle brackets."""
    data, offsets = arrays.from_arrow_strings(
        pc.binary_join_element_wise("<", terms.distinct, ">", "")
    )
    hashes = np.column_stack(
        [arrays.hash_ngrams(data, size) for size in _SUBWORD_BYTES]
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    buckets = (
        hashes.view(np.int64)[remaining_bytes[:, None] >= _SUBWORD_BYTES]
        & _NUM_BUCKETS - 1
    )
    counts = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in _SUBWORD_BYTES)
    return buckets, arrays.lengths_to_offsets(counts)


def _mean_embeddings(
    embeddings: np.ndarray, terms: Terms
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean embedding and subword count, summing each distinct word only once."""
    buckets, word_offsets = _hash_subwords(terms)
    n_subwords = arrays.sum_per_row(np.diff(word_offsets)[terms.codes], terms.bounds)
    text_sums = []
    for dimension in embeddings.T:
        word_sums = arrays.sum_per_row(
            dimension.take(buckets), word_offsets, np.float32
        )
        text_sums.append(
            arrays.sum_per_row(word_sums.take(terms.codes), terms.bounds, np.float64)
        )
    return np.column_stack(text_sums) / np.maximum(n_subwords, 1)[:, None], n_subwords


def _fit_sgd(
    bags: list[_SubwordBag],
    labels: np.ndarray,
    train_indices: np.ndarray,
    n_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embedding and output weights by SGD on cross-entropy, with linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    shape = _EMBEDDING_DIM, max(n_languages, 1)
    output_weights = rng.normal(0, _EMBEDDING_DIM**-0.5, shape).astype(np.float32)
    train_order = np.concatenate(
        [rng.permutation(train_indices) for _ in range(_EPOCHS)]
    )
    for step, example in enumerate(train_order):
        lr = _LEARNING_RATE * (1 - step / len(train_order))
        buckets, freqs = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output_weights)
        error[labels[example]] -= 1
        # Normalize the update so the mean embedding moves equally for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= np.outer(mean, error * (lr / (_EMBEDDING_DIM + mean @ mean)))
    return np.asfortranarray(embeddings), output_weights


def _calibrate(
    model: LanguageModel,
    logits: np.ndarray,
    n_subwords: np.ndarray,
    labels: np.ndarray,
    is_full_text: np.ndarray,
) -> LanguageModel:
    """Grid-search the temperature parameters to minimize log loss, and set ``min_margin``.

    ``min_margin`` is half the 5th percentile margin of correctly classified full texts. As in Platt
    scaling, labels are smoothed to account for the small sample size.
    """
    smoothing = 1 / (len(labels) + 2)
    soft_labels = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            soft_labels * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        ).sum()

    grid = product(np.geomspace(0.05, 20, 27), [0, *np.geomspace(0.5, 500, 16)])
    best_model = min(
        (replace(model, temperature=t, short_text_heat=h) for t, h in grid),
        key=log_loss,
    )
    margins = _margins(logits[is_full_text & (logits.argmax(axis=1) == labels)])
    return replace(
        best_model, min_margin=np.quantile(margins, 0.05) / 2 if len(margins) else 0.0
    )


def _margins(logits: np.ndarray) -> np.ndarray:
    top_two = np.sort(logits, axis=1)[:, -2:]
    return top_two[:, -1] - top_two[:, 0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
