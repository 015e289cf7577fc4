"""Document quality filters based on tokeniser fertility metrics from public tokenisers.

Prose in a given language has a stable characters-per-token ratio, a low byte fallback rate and high
token entropy. Markup, all-caps text, mojibake and repetition do not. Normal values vary by
language, so the acceptable ranges (bands) are computed from all documents in the corpus that pass
the base rules: per language, or per script when the language is missing or rare. Short texts have
higher variance and lower entropy, so bands are computed per power-of-two length bucket. Buckets
with too few documents fall back to the all-lengths band, and then to fixed defaults.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.text_measures import (
    COUNTS,
    FertilityMeter,
    detect_dominant_scripts,
    compute_text_counts,
)
from dialrank.llm.vocabularies import broadcast_vocabulary
from dialrank.llm.words import Words
from dialrank.operators.tasks import Columns
from dialrank.sources.scratch import materialize


class _MetricSpec(NamedTuple):
    """A metric's minimum interquartile range, which bounds are enforced, and default bounds."""

    min_spread: float
    rejects_low: bool
    rejects_high: bool
    default: tuple[float, float]
    grows_with_length: bool = False


_METRIC_SPECS = {
    "chars_per_token": _MetricSpec(
        0.08, rejects_low=True, rejects_high=True, default=(0.4, 8)
    ),
    "fallback_share": _MetricSpec(
        0.02, rejects_low=False, rejects_high=True, default=(0, 0.75)
    ),
    "token_entropy": _MetricSpec(
        0.2,
        rejects_low=True,
        rejects_high=False,
        default=(3.5, inf),
        grows_with_length=True,
    ),
}
# Rounding keeps the percentile histogram small regardless of how many documents a language has.
_DECIMALS = 3
_ANY_LENGTH = "any"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for computing bands.

    A band extends ``fence`` interquartile ranges beyond the quartiles (Tukey's fences). It requires
    at least ``min_band_documents`` documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_band_documents: int = 20


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, str],
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return each row's ``key``, metrics, ``base_failed``, ``kept`` and rejection reasons.

    ``vocabularies`` maps short names to the paths of SentencePiece models or ``.tiktoken`` files.
    ``band`` names the group a document was compared with, and ``out_of_band`` lists the metrics it
    failed. The first available band is used: language and length, script and length, language,
    script, then ``default``, which allows 0.4 to 8 characters per token, up to 75% fallback tokens
    and at least 3.5 bits of entropy. Every document is evaluated, and no words are truncated.

    Null and empty texts have no words and fail the base rules. Each row gets its own result, even
    with a null or duplicate key. Duplicates count once towards the bands, so a single text cannot
    skew the bounds for its language. Other columns are ignored, and empty input returns no rows.
    """
    language_col = F.col(language) if language else F.lit(None)
    texts = docs.select(
        F.col(key).alias("id"),
        language_col.cast("string").alias("language"),
        F.col(text).alias("text"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    metrics_df = with_text_metrics(texts, vocabularies).drop("text")
    metrics_df = materialize(metrics_df.withColumn("base_failed", base_failed))

    specs = _build_metric_specs(vocabularies)
    bands = materialize(_compute_bands(metrics_df, specs, rules))
    for n, band_key in enumerate(_band_keys()):
        band_lookup = bands.select(F.struct("*").alias(f"choice_{n}"))
        metrics_df = metrics_df.join(
            band_lookup, band_key == F.col(f"choice_{n}.band"), "left"
        )
    defaults = (
        _bounds_struct(*spec.default).alias(name) for name, spec in specs.items()
    )
    candidate_cols = (name for name in metrics_df.columns if name.startswith("choice_"))
    band = F.coalesce(
        *candidate_cols, F.struct(F.lit("default").alias("band"), *defaults)
    )
    violations = [
        F.when(~F.col(name).between(band[name]["low"], band[name]["high"]), name)
        for name in specs
    ]
    evaluated_df = metrics_df.withColumn(
        "out_of_band", F.array_compact(F.array(*violations))
    )
    return evaluated_df.select(
        F.col("id").alias(key),
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & (F.size("out_of_band") == 0)).alias("kept"),
        "script",
        band["band"].alias("band"),
        "out_of_band",
        *specs,
    )


def with_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, str], text: str = "text"
) -> DataFrame:
    """Add metrics computed over each full text, replacing any columns with the same names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated trigrams. Each vocabulary adds
    ``<name>_chars_per_token``, ``<name>_fallback_share`` and ``<name>_token_entropy``.
    """
    if not vocabularies:
        raise ValueError("name at least one vocabulary")
    vocab_broadcasts = {
        name: (
            broadcast_vocabulary(docs.sparkSession, path),
            path.endswith(".tiktoken"),
        )
        for name, path in vocabularies.items()
    }

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Words(texts)
        columns = compute_text_counts(texts, words) | {
            "script": detect_dominant_scripts(words)
        }
        for name, (content, is_rank_file) in vocab_broadcasts.items():
            fertility = _load_fertility_meter(content.value, is_rank_file).measure(
                words, columns["word_chars"]
            )
            columns |= {
                f"{name}_{metric}": values for metric, values in fertility.items()
            }
        return columns

    fields = [f"{name} long" for name in COUNTS] + [
        f"{m} double" for m in _build_metric_specs(vocabularies)
    ]
    return with_arrow_columns(
        docs,
        compute_metrics,
        ", ".join([*fields, "script string"]),
        sanitize_utf8(text),
    )


@lru_cache(maxsize=4)
def _load_fertility_meter(content: bytes, is_rank_file: bool) -> FertilityMeter:
    """Load a fertility meter, cached so that each worker parses a vocabulary once."""
    return FertilityMeter(content, is_rank_file)


def _build_metric_specs(vocabularies: Mapping[str, str]) -> dict[str, _MetricSpec]:
    return {
        f"{name}_{metric}": spec
        for name in vocabularies
        for metric, spec in _METRIC_SPECS.items()
    }


def _band_keys() -> list[Column]:
    """Return band join keys, most specific first. ``language:de:128`` covers 128 to 255 words."""
    length_bucket = (
        F.pow(F.lit(2), F.length(F.bin("n_words")) - 1).cast("long").cast("string")
    )
    return [
        F.concat(F.lit(f"{scope}:"), scope, F.lit(":"), length)
        for length in (length_bucket, F.lit(_ANY_LENGTH))
        for scope in ("language", "script")
    ]


def _bounds_struct(low: Column | float, high: Column | float) -> Column:
    return F.struct(F.lit(low), F.lit(high)).cast("struct<low: double, high: double>")


def _compute_bands(
    metrics_df: DataFrame, specs: Mapping[str, _MetricSpec], rules: QualityRules
) -> DataFrame:
    """Return one row per band, with the ``low`` and ``high`` bounds of each metric."""
    valid_df = metrics_df.filter("NOT base_failed").drop("id").distinct()
    quartiles = (
        valid_df.withColumn("band", F.explode(F.array_compact(F.array(*_band_keys()))))
        .groupBy("band")
        .agg(
            F.count("*").alias("n_documents"),
            *(
                F.percentile(F.round(m, _DECIMALS), [0.25, 0.75]).alias(m)
                for m in specs
            ),
        )
        .filter(F.col("n_documents") >= rules.min_band_documents)
    )

    def compute_bounds(name: str, spec: _MetricSpec) -> Column:
        q1, q3 = F.col(name)[0], F.col(name)[1]
        margin = F.greatest(q3 - q1, F.lit(spec.min_spread)) * rules.fence
        low = q1 - margin if spec.rejects_low else -inf
        high = q3 + margin if spec.rejects_high else inf
        use_default = F.col("band").endswith(f":{_ANY_LENGTH}") & spec.grows_with_length
        return (
            F.when(use_default, _bounds_struct(*spec.default))
            .otherwise(_bounds_struct(low, high))
            .alias(name)
        )

    return quartiles.select(
        "band", *(compute_bounds(name, spec) for name, spec in specs.items())
    )
