"""Named report queries over the KPI export. Each takes a Spark session and the export directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialrank.config import MEDIUM_CONFIDENCE
from dialrank.functions.labels import HIGH, MEDIUM
from dialrank.reports import monthly, quality, scorecard, summary
from dialrank.reports.cube import build_filter_cube
from dialrank.reports.rows import report_rows
from dialrank.sources.exports import read_kpi_input


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grand totals of the six measures, the distinct rep count and the date range."""
    return summary.compute_grand_totals(report_rows(read_kpi_input(spark, folder)))


def segment_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's totals, shares of the grand totals and confidence tier."""
    return summary.compare_segments(report_rows(read_kpi_input(spark, folder)))


def segment_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rank's share of a segment's activity with its share of the results."""
    return summary.build_rank_report(report_rows(read_kpi_input(spark, folder)))


def rank_efficiency_and_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return calls per contact, revenue per call and order rate for each rank."""
    return summary.compute_rank_workload(report_rows(read_kpi_input(spark, folder)))


def rank_basis_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare call rank with contact rank, giving volume and revenue rates per combination."""
    return summary.compute_basis_agreement(report_rows(read_kpi_input(spark, folder)))


def rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return efficiency, mean ranks, confidence tier and lift per segment and rep."""
    scorecard_df = scorecard.scorecard(report_rows(read_kpi_input(spark, folder)))
    return scorecard_df.select(scorecard.SCORECARD_COLUMNS)


def published_rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorecard for external use, pseudonymised and rounded to three decimals."""
    return scorecard.to_published_scorecard(
        scorecard.scorecard(report_rows(read_kpi_input(spark, folder)))
    )


def get_segment_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's baseline rates and the share of its calls that they cover."""
    return scorecard.compute_baselines(report_rows(read_kpi_input(spark, folder)))


def get_top_and_bottom_reps(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return each segment's top and bottom ``k`` high-confidence reps by revenue per call."""
    reps_df = scorecard.compute_rep_efficiency(
        report_rows(read_kpi_input(spark, folder))
    )
    return scorecard.select_top_and_bottom_reps(reps_df, k)


def get_top_reps_by_order_rate(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    segments: Sequence[str] | None = None,
    min_calls: int = MEDIUM_CONFIDENCE.calls,
    confidences: Sequence[str] | None = (MEDIUM, HIGH),
) -> DataFrame:
    """Return the top ``k`` reps by orders per call, among those with at least ``min_calls``."""
    reps_df = scorecard.compute_rep_efficiency(
        report_rows(read_kpi_input(spark, folder))
    )
    return scorecard.select_top_by_order_rate(
        reps_df, k, segments, min_calls, confidences
    )


def monthly_bundle_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage and row retention metadata for each variant of the monthly extract."""
    return monthly.describe_extracts(read_kpi_input(spark, folder))


def export_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the export's size, cardinality and rows missing a segment, language or rank."""
    return quality.quality_profile(read_kpi_input(spark, folder))


def duplicate_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The days that the export lists more than once for a rep, language and segment."""
    return quality.find_duplicate_keys(read_kpi_input(spark, folder))


def revenue_measure_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether booked and realised revenue put each segment's call ranks in the same order."""
    return quality.revenue_comparison(report_rows(read_kpi_input(spark, folder)))


def dashboard_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's tile metrics for every combination of its four filters."""
    return build_filter_cube(read_kpi_input(spark, folder))
