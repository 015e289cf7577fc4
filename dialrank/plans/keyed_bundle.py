"""Publish the monthly extract with keyed pseudonyms and rotate its key."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.functions.keyed import KeyedPseudonymizer
from dialrank.functions.measures import sum_measures
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.reports.monthly import BY_LANGUAGE, Extract


class KeyedBundle:
    """A ``MonthlyBundle`` tokenized with one key. Its files hold no rep id, name, key or mapping."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, extract: Extract = BY_LANGUAGE
    ) -> None:
        self._spark = spark
        self._tokens = KeyedPseudonymizer(spark, key)
        self.bundle = MonthlyBundle(
            spark, path, replace(extract, pseudonyms=self._tokens)
        )

    def publish(self, kpi: DataFrame, generated_at: datetime | None = None) -> None:
        """Overwrite the bundle with the extract built from ``kpi``."""
        self.bundle.publish(kpi, generated_at)

    def rotate(self, path: str, key: str) -> KeyedBundle:
        """Republish the data at ``path`` with a new key, reading only this bundle's files.

        All tokens are re-keyed before anything is written, so an incorrect old key changes nothing.
        """
        rotated = KeyedBundle(self._spark, path, key, self.bundle.extract)
        if rotated._tokens == self._tokens:
            raise ValueError("the new key must differ from the old one")
        rotated.bundle.publish_renamed(
            self.bundle, rotated._tokens.of(self._tokens.rep_id("rep"))
        )
        return rotated

    def audit(self) -> DataFrame:
        """Return each published token ``r`` with its rep id and control totals (key holder only)."""
        by_token = self.bundle.records().groupBy(F.col("rep").alias("r"))
        totals = by_token.agg(
            F.count("*").alias("n_records"), *sum_measures("calls", "revenue")
        )
        return totals.select(self._tokens.rep_id("r").alias("rep_id"), "*")
