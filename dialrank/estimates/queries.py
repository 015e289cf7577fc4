"""Named estimation queries. Each takes a SparkSession and the folder containing input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dialrank.config import DEFAULT_PERIOD, WINDOW_WEEKS, Period
from dialrank.estimates import forecasts, sketches, skill
from dialrank.estimates.bootstrap import bootstrap_rate_difference
from dialrank.estimates.discontinuity import estimate_rank_cutoff_effects
from dialrank.estimates.response import fit_response_curves
from dialrank.estimates.styles import cluster_selling_styles
from dialrank.operators.windows import Span
from dialrank.reports.rows import report_rows
from dialrank.sources.exports import read_kpi_input, write_dataset
from dialrank.sources.scratch import new_scratch_folder
from dialrank.sources.warehouse import Warehouse


def approx_active_reps(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct callers per lookback window, using sketches written to ``target``."""
    target = target or new_scratch_folder(spark, "caller-sketches")
    start_date, end_date = Span.trailing(WINDOW_WEEKS).dates(period.sundays)
    sketches_df = sketches.build_caller_sketches(
        Warehouse.from_parquet(spark, folder), start_date, end_date
    )
    write_dataset(sketches_df, target)
    return sketches.active_reps(
        spark.read.schema(sketches_df.schema).parquet(target), period.sundays
    )


def approx_rep_efficiency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of weekly revenue per call by rank, to show how the ranks overlap."""
    return sketches.estimate_weekly_efficiency_quantiles(
        report_rows(read_kpi_input(spark, folder))
    )


def approx_quartile_thresholds(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the conversion rate thresholds between adjacent call ranks."""
    return sketches.estimate_quartile_thresholds(
        Warehouse.from_parquet(spark, folder), period.sundays
    )


def rank_advantage_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate R4 minus R1 revenue per call, with a 95% bootstrap confidence interval."""
    return bootstrap_rate_difference(report_rows(read_kpi_input(spark, folder)))


def shrunk_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Shrink order rates toward the segment rate, with more shrinkage at lower call volumes."""
    return skill.estimate_shrunk_rates(report_rows(read_kpi_input(spark, folder)))


def mix_adjusted_rep_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each rep's skill, controlling for segment, language and month."""
    return skill.estimate_mix_adjusted_skill(report_rows(read_kpi_input(spark, folder)))


def expected_orders_model(
    spark: SparkSession, folder: str, forecast_from: date = date(2025, 1, 5)
) -> DataFrame:
    """Forecast each rep's weekly orders from call volume, alongside actual orders."""
    return forecasts.forecast_orders(
        report_rows(read_kpi_input(spark, folder)), forecast_from
    )


def upper_rank_forecast(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    train_until: date = date(2024, 3, 17),
) -> DataFrame:
    """Predict each rep's probability of being in the top two call ranks in four weeks."""
    warehouse = Warehouse.from_parquet(spark, folder)
    return forecasts.predict_upper_rank_probability(
        warehouse, period.sundays, train_until
    )


def rep_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reps with a sufficient sample size into four selling styles."""
    return cluster_selling_styles(report_rows(read_kpi_input(spark, folder)))


def rank_cut_call_effect(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the causal effect of rank on next week's call share at each quartile cutoff."""
    return estimate_rank_cutoff_effects(Warehouse.from_parquet(spark, folder), period)


def call_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit rep revenue against call volume and value a ten-point reallocation at marginal yield."""
    return fit_response_curves(report_rows(read_kpi_input(spark, folder)))
