"""Named queries on the daily KPIs. Each takes a session and the folder of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialrank.config import DEFAULT_PERIOD, Period
from dialrank.kpi import feed_health, reconciliation
from dialrank.kpi.activity import DailyActivity
from dialrank.kpi.daily import compute_daily_totals
from dialrank.kpi.view import (
    build_kpi_view,
    filter_to_market,
    compute_rank_conversion,
    register_kpi_view,
)
from dialrank.sources.warehouse import Warehouse


def daily_activity_totals(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate the five fact tables to one row per day, segment, language and rep."""
    return compute_daily_totals(Warehouse.from_parquet(spark, folder), period)


def kpi_daily_view(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    name: str = "kpi_daily",
) -> DataFrame:
    """Return the daily KPI view with names and ranks, and register it as temp view ``name``."""
    return register_kpi_view(
        build_kpi_view(Warehouse.from_parquet(spark, folder), period), name
    )


def conversion_by_rank(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    segment: str = "Hebrew Related",
    language: str = "Spanish",
) -> DataFrame:
    """Compute orders per 100 calls and per 100 contacts by call rank, for one segment and language."""
    market = filter_to_market(Warehouse.from_parquet(spark, folder), segment, language)
    return compute_rank_conversion(build_kpi_view(market, period))


def conversion_by_market_and_rank(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute conversion rates by segment, language and call rank."""
    view = build_kpi_view(Warehouse.from_parquet(spark, folder), period)
    return compute_rank_conversion(view, ["segment", "language_name"])


def fact_to_view_reconciliation(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count fact rows by outcome: included in the KPI view, or excluded by a named rule."""
    return reconciliation.count_fact_outcomes(
        Warehouse.from_parquet(spark, folder), period
    )


def rank_and_view_measure_gap(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the volumes used for ranking with those reported by the KPI view."""
    return reconciliation.reconcile_measures(
        Warehouse.from_parquet(spark, folder), period
    )


def unranked_activity_causes(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return activity without a call rank, along with the cause and the rep's last rank."""
    warehouse = Warehouse.from_parquet(spark, folder)
    activity = DailyActivity(warehouse, period)
    ranks = activity.segment_ranks(["calls"])
    return reconciliation.explain_unranked_activity(
        warehouse, period, activity.totals(), ranks
    )


def roster_coverage(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find, per week, rostered reps with no calls and unrostered callers excluded from reports."""
    return feed_health.find_roster_gaps(Warehouse.from_parquet(spark, folder), period)


def fact_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fact load lag in weeks, which determines how long weekly ranks stay provisional."""
    return feed_health.compute_load_lag(Warehouse.from_parquet(spark, folder))
