"""Job entry points. Each reads the input tables in ``folder``, writes output and reads it back.

If ``target`` is omitted, the output goes to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import DEFAULT_PERIOD, LIVE_LANGUAGES, LIVE_SEGMENTS, Period
from dialrank.kpi.view import build_kpi_view
from dialrank.operators.joins import union_by_name
from dialrank.plans.keyed_bundle import KeyedBundle
from dialrank.plans.monthly_bundle import MonthlyBundle
from dialrank.plans.pseudonyms import build_pseudonym_directory
from dialrank.plans.rank_table import RankTable
from dialrank.plans.refresh import refresh_dashboard
from dialrank.plans.store import WarehouseStore, weekly_audit
from dialrank.plans.summary_bundle import SummaryBundle
from dialrank.plans.transfer import export_control_totals, export_formats
from dialrank.plans.validation import validate_warehouse
from dialrank.reports.monthly import BY_LANGUAGE, BY_SEGMENT, Extract, live_extract
from dialrank.reports.reslice import (
    DashboardFilters,
    build_rank_report_from_extract,
    build_rep_report_from_extract,
    build_summary_from_extract,
)
from dialrank.reports.summary import RANK_GROUP_KEYS
from dialrank.sources.exports import read_kpi_input, write_dataset
from dialrank.sources.scratch import new_scratch_folder, temporary_scratch
from dialrank.sources.warehouse import Warehouse

DEFAULT_SELECTION = DashboardFilters("2024-04", "2025-03", languages=LIVE_LANGUAGES)


def warehouse_load_validate(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count duplicate, null-key and orphaned rows in each input, and quarantine invalid rows."""
    quarantine_path = target or new_scratch_folder(spark, "quarantine")
    return validate_warehouse(
        spark, Warehouse.from_parquet(spark, folder, strict=True), quarantine_path
    )


def rank_history_backfill(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Backfill the rank table for every Sunday in the period."""
    table = RankTable(spark, target or new_scratch_folder(spark, "ranks"))
    table.backfill(Warehouse.from_parquet(spark, folder), period)
    return table.read()


def warehouse_colocated_store(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write facts, roster and ranks as tables co-located by week and rep, and audit each week."""
    target = target or new_scratch_folder(spark, "store")
    store = WarehouseStore(spark, database or f"store_{uuid4().hex}", target)
    store.replace(Warehouse.from_parquet(spark, folder, strict=True), period)
    return weekly_audit(store)


def kpi_view_export(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Export the KPI view as CSV, JSON Lines and Parquet, and return control totals for each."""
    target = target or new_scratch_folder(spark, "kpi-export")
    with temporary_scratch():
        export_formats(
            build_kpi_view(Warehouse.from_parquet(spark, folder), period), target
        )
    return export_control_totals(spark, target)


def pseudonym_directory(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the private pseudonym-to-rep lookup table, separately from any published output."""
    target = target or new_scratch_folder(spark, "private-pseudonyms")
    lookup = build_pseudonym_directory(Warehouse.from_parquet(spark, folder)["dim_rep"])
    write_dataset(lookup, target)
    return spark.read.schema(lookup.schema).parquet(target)


def keyed_pseudonym_rotation(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    old_key: str = "first-example-key",
    new_key: str = "second-example-key",
) -> DataFrame:
    """Publish the monthly extract with keyed pseudonyms, rotate the key, and audit both bundles."""
    target = target or new_scratch_folder(spark, "keyed")
    old_bundle = KeyedBundle(spark, f"{target}/old", old_key)
    old_bundle.publish(read_kpi_input(spark, folder))
    bundles = {"old": old_bundle, "new": old_bundle.rotate(f"{target}/new", new_key)}
    return union_by_name(
        b.audit().select(F.lit(name).alias("edition"), "*")
        for name, b in bundles.items()
    )


def summary_bundle_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the five-section summary of the KPI export, and return control totals per section."""
    bundle = SummaryBundle(spark, target or new_scratch_folder(spark, "summary"))
    bundle.publish(read_kpi_input(spark, folder))
    return bundle.control_totals()


def _publish_monthly_bundle(
    spark: SparkSession, folder: str, extract: Extract, target: str | None
) -> MonthlyBundle:
    bundle = MonthlyBundle(
        spark, target or new_scratch_folder(spark, "monthly"), extract
    )
    bundle.publish(read_kpi_input(spark, folder))
    return bundle


def monthly_bundle_by_segment(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the monthly extract by segment, aggregated across languages."""
    return _publish_monthly_bundle(spark, folder, BY_SEGMENT, target).read()


def monthly_bundle_by_language(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the monthly extract by segment and language."""
    return _publish_monthly_bundle(spark, folder, BY_LANGUAGE, target).read()


def monthly_bundle_live(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    segments: Sequence[str] = LIVE_SEGMENTS,
    languages: Sequence[str] = LIVE_LANGUAGES,
) -> DataFrame:
    """Publish the monthly extract and row retention for currently sold segments and languages."""
    return _publish_monthly_bundle(
        spark, folder, live_extract(segments, languages), target
    ).read()


def monthly_reslice_ranks(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: DashboardFilters = DEFAULT_SELECTION,
) -> DataFrame:
    """Publish the monthly extract, then build a filtered rank report using only that extract."""
    records = _publish_monthly_bundle(spark, folder, BY_LANGUAGE, target).records()
    return build_rank_report_from_extract(selection.of(records))


def monthly_reslice_reps(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: DashboardFilters = DEFAULT_SELECTION,
) -> DataFrame:
    """Publish the monthly extract, then build a filtered rep report using only that extract."""
    records = _publish_monthly_bundle(spark, folder, BY_LANGUAGE, target).records()
    return build_rep_report_from_extract(selection.of(records))


def monthly_reslice_summary(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    selection: DashboardFilters = DEFAULT_SELECTION,
) -> DataFrame:
    """Publish the monthly extract, then build filtered totals and rank reports from it."""
    records = _publish_monthly_bundle(spark, folder, BY_LANGUAGE, target).records()
    return build_summary_from_extract(selection.of(records))


def dashboard_refresh_summary(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Refresh the summary dashboard from the warehouse, and return its rank sections."""
    target = target or new_scratch_folder(spark, "dashboard")
    bundle = refresh_dashboard(spark, folder, period, target, "summary")
    return bundle.rank_sections().select(
        *RANK_GROUP_KEYS,
        "calls",
        "contacted",
        "orders",
        "revenue",
        "n_reps",
        "call_share",
        "revenue_share",
        "revenue_per_call",
        "orders_per_100_calls",
    )
