"""Named ranking queries. Each takes a SparkSession and the folder containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialrank.config import DEFAULT_PERIOD, Period
from dialrank.ranking import audits, movement, variants
from dialrank.ranking.counts import COUNTS, category_counts
from dialrank.ranking.history import caller_ranks, segment_ranks
from dialrank.ranking.period import period_quartiles
from dialrank.ranking.team import tenure_by_week
from dialrank.sources.exports import read_kpi_input
from dialrank.sources.warehouse import Warehouse


def rank_window_counts(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each rostered rep's calls, quality contacts and registrations per Sunday's window."""
    counts = category_counts(Warehouse.from_parquet(spark, folder), period.sundays)
    return counts.select("snapshot_date", "rep_id", "category", "language_id", *COUNTS)


def rep_tenure_by_week(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each rostered rep's tenure and new-hire flag as of each Sunday."""
    return tenure_by_week(Warehouse.from_parquet(spark, folder), period.sundays)


def quartile_cut_points(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each rank's conversion rate range and its share of volume and headcount."""
    return audits.cut_points(
        segment_ranks(Warehouse.from_parquet(spark, folder), period.sundays)
    )


def period_weighted_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each segment's reps to volume-weighted quartiles over the whole KPI export."""
    return period_quartiles(read_kpi_input(spark, folder))


def rank_with_volume_floor(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the weekly ranks, suppressing those based on too few calls or contacts."""
    ranks = segment_ranks(Warehouse.from_parquet(spark, folder), period.sundays)
    return variants.with_volume_floor(ranks)


def rank_by_revenue(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank reps weekly by revenue per call, alongside the standard call rank."""
    return variants.revenue_ranks(Warehouse.from_parquet(spark, folder), period.sundays)


def rank_by_blended_score(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    order_weight: float = 0.5,
    revenue_weight: float = 0.5,
) -> DataFrame:
    """Rank reps weekly by a weighted blend of orders per call and revenue per call."""
    warehouse = Warehouse.from_parquet(spark, folder)
    return variants.blended_ranks(
        warehouse, period.sundays, order_weight, revenue_weight
    )


def rank_by_price_band(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the weekly call rank separately for each course price band in a segment."""
    return variants.price_band_ranks(
        Warehouse.from_parquet(spark, folder), period.sundays
    )


def rank_window_sensitivity(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure how many call ranks would change with a 4-week or 13-week window."""
    return audits.window_sensitivity(
        Warehouse.from_parquet(spark, folder), period.sundays
    )


def acquisition_rank_agreement(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the call rank with a rank based only on first-time orders."""
    return audits.acquisition_agreement(
        Warehouse.from_parquet(spark, folder), period.sundays
    )


def rank_forward_backtest(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backtest whether a Sunday's call rank predicts conversion over the next four weeks."""
    return audits.forward_backtest(
        Warehouse.from_parquet(spark, folder), period.sundays
    )


def new_hire_rank_bias(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarise call ranks and conversion rates by tenure."""
    ranks = segment_ranks(
        Warehouse.from_parquet(spark, folder), period.sundays, ["calls"]
    )
    return audits.tenure_bias(ranks)


def rank_transition_matrix(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return week-over-week transition counts and probabilities between call ranks."""
    ranks = segment_ranks(
        Warehouse.from_parquet(spark, folder), period.sundays, ["calls"]
    )
    return movement.transition_matrix(ranks, period.last_sunday)


def rank_spells(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Collapse consecutive weeks at the same call rank into spells, to show how long ranks last."""
    ranks = segment_ranks(
        Warehouse.from_parquet(spark, folder), period.sundays, ["calls"]
    )
    return movement.find_rank_spells(ranks, period.last_sunday)


def rank_mobility_outlook(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast rank probabilities, assuming the observed weekly transition rates continue."""
    ranks = caller_ranks(Warehouse.from_parquet(spark, folder), period.sundays)
    return movement.forecast_rank_probabilities(
        movement.transition_matrix(ranks, period.last_sunday)
    )
