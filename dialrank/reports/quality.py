"""Data quality checks to run on a KPI export before relying on its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import BASES, UNRANKED
from dialrank.functions.exact import ratio_sort_key
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import percent, sum_measures, zero_if_null
from dialrank.operators.joins import join_null_safe
from dialrank.reports.rows import RANK_COLUMNS
from dialrank.sources.scratch import materialize

GRAIN = ["activity_date", "rep_id", "language_name", "segment"]


def quality_profile(kpi_df: DataFrame) -> DataFrame:
    """Profile the export in one row: size, date range, and distinct, null and unranked counts."""
    null_segment_count = F.count_if(F.isnull("segment"))
    # Three distinct counts triple their input, so pre-aggregate by rep, segment and language.
    grouped_df = kpi_df.groupBy("rep_id", "segment", "language_name").agg(
        F.count("*").alias("n_rows"),
        F.min("activity_date").alias("date_min"),
        F.max("activity_date").alias("date_max"),
        null_segment_count.alias("n_null_segment"),
        F.count_if(F.isnull("language_name")).alias("n_null_language"),
        *(F.count_if(F.isnull(f"rank_{b}")).alias(f"n_null_rank_{b}") for b in BASES),
        *(
            F.count_if(F.col(f"rank_{b}") == UNRANKED).alias(f"n_unranked_{b}")
            for b in BASES
        ),
    )
    return grouped_df.agg(
        *sum_measures("n_rows"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        F.count_distinct("rep_id").alias("n_reps"),
        F.count_distinct("segment").alias("n_segments"),
        F.count_distinct("language_name").alias("n_languages"),
        *sum_measures("n_null_segment", "n_null_language"),
        percent(F.sum("n_null_segment"), F.sum("n_rows")).alias("null_segment_percent"),
        *sum_measures(
            *(f"n_null_rank_{b}" for b in BASES), *(f"n_unranked_{b}" for b in BASES)
        ),
    )


def find_duplicate_keys(kpi_df: DataFrame) -> DataFrame:
    """Find duplicate ``GRAIN`` keys and report whether their rows are identical or conflicting.

    Duplicates are detected on the key columns first; full rows are compared only for those keys.
    """
    duplicate_keys_df = (
        kpi_df.groupBy(*GRAIN).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    duplicate_rows_df = join_null_safe(
        kpi_df, materialize(duplicate_keys_df.select(GRAIN)), GRAIN, "left_semi"
    )
    versions_df = duplicate_rows_df.groupBy(*kpi_df.columns).agg(
        F.count("*").alias("copies")
    )
    ranks = F.struct(*RANK_COLUMNS)
    return versions_df.groupBy(*GRAIN).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        (F.min(ranks) != F.max(ranks)).alias("ranks_differ"),
        F.sum(zero_if_null("calls") * F.col("copies")).alias("calls"),
    )


def revenue_comparison(df: DataFrame) -> DataFrame:
    """Check whether booked and realised revenue put each segment's call ranks in the same order."""
    revenue_differs = zero_if_null("stat_revenue") != zero_if_null("actual_revenue")
    shortfall = percent(F.col("stat_revenue") - F.col("actual_revenue"), "stat_revenue")
    positions_match = F.col("stat_place").eqNullSafe(F.col("actual_place"))
    return (
        df.filter(is_ranked("rank_calls"))
        .groupBy("segment", "rank_calls")
        .agg(
            *sum_measures("calls", "stat_revenue", "actual_revenue", "n_rows"),
            F.count_if(revenue_differs).alias("n_differing"),
        )
        .withColumns(
            {
                "shortfall_percent": shortfall,
                "stat_place": _position_by_revenue("stat_revenue"),
                "actual_place": _position_by_revenue("actual_revenue"),
            }
        )
        .withColumn(
            "same_order",
            F.bool_and(positions_match).over(Window.partitionBy("segment")),
        )
        .drop("calls")
    )


def _position_by_revenue(revenue_column: str) -> Column:
    """Return a rank's position by revenue per call. Ranks without calls sort last and get null."""
    has_calls = F.col("calls") > 0
    rate = F.when(has_calls, ratio_sort_key(revenue_column, "calls"))
    window = Window.partitionBy("segment").orderBy(
        rate.desc_nulls_last(), F.desc("rank_calls")
    )
    return F.when(has_calls, F.row_number().over(window))
