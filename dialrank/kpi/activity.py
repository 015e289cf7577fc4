"""Daily totals and weekly ranks from a single scan of each fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import BASES, OTHER_SEGMENT, WINDOW_WEEKS, Period
from dialrank.functions.dates import week_start
from dialrank.functions.labels import segment_key
from dialrank.functions.measures import sum_measures
from dialrank.kpi.daily import (
    DAILY_KEY,
    KPI_FACTS,
    any_nonzero,
    sum_by_day,
    with_qualification,
)
from dialrank.operators.joins import union_by_name
from dialrank.operators.windows import Span, date_bucket_start
from dialrank.ranking.counts import (
    COUNTS,
    category_courses,
    is_quality_contact,
    rostered_window_sums,
    trailing,
    with_categories,
)
from dialrank.ranking.history import (
    PEER_GROUP_KEY,
    category_ranks,
    with_conversion_ranks,
)
from dialrank.session import run_concurrently
from dialrank.sources.schemas import DAILY_MEASURES, DAILY_TOTALS
from dialrank.sources.scratch import materialize
from dialrank.sources.warehouse import Warehouse


class DailyActivity:
    """Facts aggregated by day, category, language and rep, for jobs that need totals and ranks.

    Ranks use row counts and totals sum measure columns, each with different filters, so the
    aggregate includes both. It is materialized on first use.
    """

    def __init__(self, warehouse: Warehouse, period: Period) -> None:
        self._warehouse = warehouse
        self._period = period

    def totals(self) -> DataFrame:
        """Return the same rows as ``compute_daily_totals``.

        Only categories that share the ``OTHER_SEGMENT`` key are re-aggregated.
        """
        daily_df = self._days.filter(
            F.col("activity_date").between(*self._period.kpi_days)
        )
        is_named_segment = F.col("segment_key") != OTHER_SEGMENT
        named_segments = daily_df.filter(is_named_segment).withColumn(
            "rank_date", week_start("activity_date")
        )
        totals = union_by_name(
            [
                named_segments.select(DAILY_TOTALS.names),
                sum_by_day(daily_df.filter(~is_named_segment)),
            ]
        )
        return totals.filter(any_nonzero())

    def ranks(self) -> DataFrame:
        """Return the same rows as ``rank_history`` for the period's Sundays."""
        counts = self._window_counts(self._days, "category_id")
        return category_ranks(with_categories(counts, self._warehouse))

    def segment_ranks(self, bases: Sequence[str] = BASES) -> DataFrame:
        """Return the same rows as the ``segment_ranks`` function for the period's Sundays."""
        named_segments = self._days.filter(F.col("segment_key") != OTHER_SEGMENT)
        return with_conversion_ranks(
            self._window_counts(named_segments, "segment_key"), PEER_GROUP_KEY, bases
        )

    def _window_counts(self, daily_df: DataFrame, group_col: str) -> DataFrame:
        date_bucket = date_bucket_start("activity_date").alias("stretch")
        bucket_counts = (
            daily_df.filter(
                any_nonzero(COUNTS) & F.isnotnull("language_id") & F.isnotnull("rep_id")
            )
            .repartition("rep_id")
            .groupBy("rep_id", group_col, "language_id", date_bucket)
            .agg(*sum_measures(*COUNTS))
        )
        snapshot_dates = self._period.sundays
        return rostered_window_sums(
            bucket_counts,
            self._warehouse,
            snapshot_dates,
            trailing(*COUNTS),
            [group_col],
        )

    @cached_property
    def _days(self) -> DataFrame:
        courses = category_courses(self._warehouse)
        # Open the tables concurrently, since each needs a file listing and a footer read.
        load_tasks = (partial(self._facts, table) for table in KPI_FACTS)
        return materialize(
            union_by_name(run_concurrently(courses.sparkSession, load_tasks))
            .join(
                courses.withColumn("segment_key", segment_key("category")),
                "semester_key",
            )
            .groupBy(*DAILY_KEY, "category_id")
            .agg(*sum_measures(*DAILY_MEASURES, *COUNTS))
        )

    def _facts(self, table: str) -> DataFrame:
        """Select the rows used by totals or ranks, with null for measures that do not apply."""
        count_rules = {
            "fact_calls": ("n_calls", F.lit(True)),
            "fact_leads": ("n_contacted", is_quality_contact()),
            "fact_orders": ("n_reg", F.lit(True)),
        }
        date_bounds, row_filter = self._period.kpi_days, F.col("qualifies")
        measures = {
            target: F.when(row_filter, F.col(source))
            for target, source in KPI_FACTS[table].measures.items()
        }
        if table in count_rules:
            count_col, is_counted = count_rules[table]
            measures[count_col] = F.when(is_counted, 1)
            row_filter |= is_counted
            date_bounds += Span.trailing(WINDOW_WEEKS).dates(self._period.sundays)
        facts = with_qualification(
            self._warehouse.during(min(date_bounds), max(date_bounds)), table
        )
        return facts.filter(row_filter).select(
            F.to_date("activity_ts").alias("activity_date"),
            "semester_key",
            "language_id",
            "rep_id",
            *(expr.alias(name) for name, expr in measures.items()),
        )
