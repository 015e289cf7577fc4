"""Export the KPI dataset to files and ingest KPI exports from other call centres."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.functions.dates import month_label, month_start
from dialrank.functions.measures import count_sum, sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.session import run_concurrently
from dialrank.sources.checking import schema_errors
from dialrank.sources.exports import (
    FORMATS,
    sort_by_date,
    read_kpi_export,
    write_dataset,
)
from dialrank.sources.schemas import KPI, TEXT, extend_schema
from dialrank.sources.scratch import materialize, temporary_scratch

QUARANTINED_KPI = extend_schema(KPI, reject_reason=TEXT)


def export_formats(
    kpi: DataFrame, target: str, formats: Sequence[str] = FORMATS
) -> None:
    """Write the KPIs in date order to ``<target>/<format>``, computing and sorting them once."""
    sorted_df = sort_by_date(kpi).persist(StorageLevel.DISK_ONLY)
    writes = [
        partial(write_dataset, sorted_df, f"{target}/{fmt}", fmt) for fmt in formats
    ]
    try:
        run_concurrently(kpi.sparkSession, writes)
    finally:
        sorted_df.unpersist()


def export_control_totals(
    spark: SparkSession, target: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Compute monthly control totals from each export. Lossless formats match exactly."""
    exports = union_by_name(
        read_kpi_export(spark, f"{target}/{fmt}", fmt).withColumn(
            "file_format", F.lit(fmt)
        )
        for fmt in formats
    )
    totals = exports.groupBy(
        "file_format", month_start("activity_date").alias("month_label")
    ).agg(
        F.count("*").alias("n_rows"),
        *sum_measures("calls", "contacted", "orders", "stat_revenue", "upsales"),
        F.count_if(F.isnull("segment")).alias("n_null_segment"),
        F.count_if(F.isnull("rep_name")).alias("n_null_name"),
        F.count_if(F.isnull("rank_calls")).alias("n_null_rank"),
        count_sum(F.length("rep_name")).alias("name_chars"),
    )
    return totals.withColumn("month_label", month_label("month_label"))


def ingest_export(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    file_format: str = "csv",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load an export into a Parquet table, quarantining rows with a null segment or language.

    The source is fully parsed before either target is written, so a malformed file or a missing
    column leaves the last successful load intact. Returns the union of both outputs as stored, with
    a ``reject_reason`` that is null for valid rows.
    """
    no_segment = F.isnull("segment")
    no_language = F.isnull("language_name")
    reason = F.when(no_segment, "no_segment").when(no_language, "no_language")
    with temporary_scratch():
        with schema_errors():
            df = materialize(
                read_kpi_export(spark, source_path, file_format, columns, strict=True)
            )
        rejected_df = df.withColumn("reject_reason", reason).filter(
            "reject_reason IS NOT NULL"
        )
        writes = [
            partial(write_dataset, df.filter(reason.isNull()), table_path),
            partial(write_dataset, rejected_df, quarantine_path),
        ]
        run_concurrently(spark, writes)
    valid_df = spark.read.schema(KPI).parquet(str(table_path))
    return union_by_name(
        [valid_df, spark.read.schema(QUARANTINED_KPI).parquet(str(quarantine_path))]
    )
