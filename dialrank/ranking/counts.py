"""Windowed activity counts used to compute the weekly ranks.

Ranks count fact *rows* of every order type, whereas the daily KPIs sum new-business counters, so
neither can be derived from the other.

Each fact table is scanned once, regardless of the number of Sundays. Facts are pre-aggregated
map-side by rep and date bucket (``stretch``), which also reduces skew from high-volume reps. Only
these partial sums are replicated across the snapshots whose windows include them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import CONTACT_ACTION, QUALITY_LEAD_FLAG, WINDOW_WEEKS
from dialrank.functions.measures import sum_measures
from dialrank.operators.groups import repartition_by_key
from dialrank.operators.joins import union_by_name
from dialrank.operators.windows import (
    Span,
    WindowedSum,
    date_bucket_start,
    windowed_sums,
)
from dialrank.ranking.team import filter_to_roster, rostered_sundays, with_tenure
from dialrank.sources.warehouse import Warehouse

COUNTS = ("n_calls", "n_contacted", "n_reg")


def trailing(*measures: str, weeks: int = WINDOW_WEEKS) -> dict[str, WindowedSum]:
    """Return a trailing ``WindowedSum`` for each measure, keyed by measure name."""
    return {measure: WindowedSum(measure, Span.trailing(weeks)) for measure in measures}


def is_quality_contact() -> Column:
    """Return whether a lead event is a contact with a quality lead. Requires the status join."""
    return (F.col("action_id") == CONTACT_ACTION) & (
        F.col("is_quality_lead") == QUALITY_LEAD_FLAG
    )


def quality_contacts(warehouse: Warehouse) -> DataFrame:
    """Return the lead events that count as quality contacts for ranking."""
    leads = warehouse["fact_leads"].join(warehouse["dim_lead_status"], "status_id")
    return leads.filter(is_quality_contact())


def select_measure_facts(warehouse: Warehouse, measures: Iterable[str]) -> DataFrame:
    """Return one row per fact that contributes to the measures. Other fact tables are not read.

    Supported measures are ``n_calls``, ``n_contacted``, ``n_reg`` (orders), ``revenue`` (as booked)
    and ``n_acq`` (first-time orders).
    """
    requested, one = set(measures), F.lit(1)
    keys = ["activity_ts", "semester_key", "language_id", "rep_id"]
    fact_dfs = []
    if "n_calls" in requested:
        fact_dfs.append(warehouse["fact_calls"].select(*keys, one.alias("n_calls")))
    if "n_contacted" in requested:
        fact_dfs.append(
            quality_contacts(warehouse).select(*keys, one.alias("n_contacted"))
        )
    if requested & {"n_reg", "revenue"}:
        revenue = F.col("stat_revenue").alias("revenue")
        fact_dfs.append(
            warehouse["fact_orders"].select(*keys, one.alias("n_reg"), revenue)
        )
    if "n_acq" in requested:
        fact_dfs.append(
            warehouse["fact_acquisitions"].select(*keys, one.alias("n_acq"))
        )
    return union_by_name(fact_dfs)


def activity_in_date_range(
    warehouse: Warehouse,
    measures: Iterable[str],
    date_range: tuple[date, date],
    courses: DataFrame,
) -> DataFrame:
    """Return the facts in the inclusive ``date_range``, with date bucket and course columns.

    ``courses`` has one row per ``semester_key``; its other columns are the course grouping keys.
    Facts with no matching course, a null language or a null rep are dropped. Also supports
    streaming DataFrames.
    """
    return (
        select_measure_facts(warehouse.during(*date_range), measures)
        .filter("language_id IS NOT NULL AND rep_id IS NOT NULL")
        .join(courses, "semester_key")
        .withColumn("stretch", date_bucket_start(F.to_date("activity_ts")))
        .drop("activity_ts", "semester_key")
    )


def rostered_window_sums(
    bucket_sums: DataFrame,
    warehouse: Warehouse,
    sundays: Sequence[date],
    window_sums: Mapping[str, WindowedSum],
    group_keys: Sequence[str],
) -> DataFrame:
    """Roll date bucket sums up to window sums per Sunday, for known reps rostered on that day."""
    by_rep = repartition_by_key(bucket_sums, "rep_id")
    window_totals = windowed_sums(
        by_rep, ["rep_id", *group_keys, "language_id"], window_sums, sundays
    )
    roster = rostered_sundays(warehouse, min(sundays), max(sundays))
    return with_tenure(
        filter_to_roster(window_totals, roster, "snapshot_date"), warehouse["dim_rep"]
    )


def activity_window_sums(
    warehouse: Warehouse,
    sundays: Sequence[date],
    window_sums: Mapping[str, WindowedSum],
    courses: DataFrame,
) -> DataFrame:
    """Return window sums and tenure per Sunday, rostered rep, course group and language."""
    group_keys = [column for column in courses.columns if column != "semester_key"]
    measures = dict.fromkeys(spec.measure for spec in window_sums.values())
    date_range = Span.covering(spec.span for spec in window_sums.values()).dates(
        sundays
    )
    activity = activity_in_date_range(warehouse, measures, date_range, courses)
    bucket_sums = activity.groupBy("rep_id", *group_keys, "language_id", "stretch").agg(
        *sum_measures(*measures)
    )
    return rostered_window_sums(
        bucket_sums, warehouse, sundays, window_sums, group_keys
    )


def category_courses(warehouse: Warehouse) -> DataFrame:
    """Return every course with a ``category_id``, the lowest course key in its category.

    Grouping and sorting by a numeric key is about 25% faster than by a string.
    """
    category_id = F.min("semester_key").over(Window.partitionBy("category"))
    return warehouse["dim_semester"].withColumn("category_id", category_id)


def with_categories(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the ``category`` for each ``category_id`` and zero the uncategorised counts."""
    category_lookup = warehouse["dim_semester"].withColumnRenamed(
        "semester_key", "category_id"
    )
    return zero_uncategorised(counts.join(category_lookup, "category_id"))


def zero_uncategorised(counts: DataFrame) -> DataFrame:
    """Keep rows with a null ``category`` but set their counts to 0, as they have no peer group."""
    zeroed = {
        name: F.when(F.isnull("category"), 0).otherwise(F.col(name)) for name in COUNTS
    }
    return counts.withColumns(zeroed)


def category_counts(
    warehouse: Warehouse, sundays: Sequence[date], weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Count calls, quality contacts and registrations per Sunday, rep, category and language."""
    courses = category_courses(warehouse).drop("category")
    counts = activity_window_sums(
        warehouse, sundays, trailing(*COUNTS, weeks=weeks), courses
    )
    return with_categories(counts, warehouse)
