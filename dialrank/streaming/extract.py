"""Incrementally update the published monthly extract as new KPI rows arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialrank.operators.joins import union_by_name
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.reports.monthly import (
    BY_LANGUAGE,
    Extract,
    coverage,
    labelled_monthly_totals,
    sum_records,
)
from dialrank.reports.rows import date_bounds
from dialrank.sources.merging import BatchMerger
from dialrank.streaming.feeds import start_foreach_batch

_PREVIOUSLY_PUBLISHED = -1


class LiveMonthlyExtract:
    """Maintain a ``MonthlyBundle`` by republishing only the months affected by each batch.

    Each batch also logs the coverage of those months, so bundle metadata is derived from this small
    log without scanning all published records. If a bundle already exists, its records seed the
    log, and the stream must contain only rows that the bundle does not already include.
    """

    def __init__(
        self, spark: SparkSession, path: str, extract: Extract = BY_LANGUAGE
    ) -> None:
        self._path = path
        self._extract = extract
        self._bundle = MonthlyBundle(spark, path, extract)
        compute_coverage = partial(coverage, filters=extract.filters)
        self._merger = BatchMerger(self._bundle.facts, log=compute_coverage)

    def start(self, kpi: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start updating the extract from a stream of KPI rows."""
        filtered_kpi = kpi.filter(self._extract.uses()).drop("rep_name")
        return start_foreach_batch(filtered_kpi, self._republish, self._path, interval)

    def read(self) -> DataFrame:
        return self._bundle.read()

    def _republish(self, kpi: DataFrame, batch_id: int) -> None:
        self._merger.adopt(_PREVIOUSLY_PUBLISHED, self._bundle.published_coverage)
        self._merger.merge(
            batch_id, labelled_monthly_totals(kpi, self._extract), self._added
        )
        latest_count = F.max_by("n_records", "batch").alias("n_records")
        coverage_log = self._merger.logged()
        current_coverage = coverage_log.groupBy(*self._extract.filters).agg(
            latest_count, *date_bounds()
        )
        self._bundle.write_meta(current_coverage)

    def _added(self, published: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = union_by_name([self._bundle.with_long_names(published), incoming])
        return self._bundle.with_short_keys(sum_records(combined, self._extract.labels))
