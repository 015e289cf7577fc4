"""Precompute dashboard metrics for every combination of filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.functions.dates import month_label, month_start
from dialrank.functions.labels import rank_label
from dialrank.functions.measures import rate_columns, sum_measures
from dialrank.operators.groups import repartition_by_key
from dialrank.reports.rows import report_rows

_DIMENSIONS = ["month", "segment", "language_name", "rank_label"]
_SUM_COLUMNS = ("calls", "contacted", "orders", "acquisitions", "revenue")


def build_filter_cube(kpi: DataFrame) -> DataFrame:
    """Build a cube of totals and exact rep counts by month, segment, language and call rank.

    A null dimension means all values. ``cube`` with a distinct count would shuffle every rep once
    per cell they belong to. Instead, each rep's cube is built within their partition, and only the
    cell totals are shuffled.
    """
    monthly_totals = (
        report_rows(kpi, revenue="actual_revenue")
        .filter("language_name IS NOT NULL")
        .withColumn("month", month_start("activity_date"))
        .groupBy("rep_id", "month", "segment", "language_name", "rank_calls")
        .agg(*sum_measures(*_SUM_COLUMNS))
    )
    expanded_df = repartition_by_key(monthly_totals, "rep_id").withColumn(
        "rank_label", rank_label("rank_calls")
    )
    for name in _DIMENSIONS:
        expanded_df = expanded_df.withColumn(
            name, F.explode(F.array(name, F.lit(None)))
        )
    rep_cubes = expanded_df.groupBy("rep_id", *_DIMENSIONS).agg(
        *sum_measures(*_SUM_COLUMNS)
    )
    cells = rep_cubes.groupBy(*_DIMENSIONS).agg(
        *sum_measures(*_SUM_COLUMNS), F.count("*").alias("n_reps")
    )
    month = month_label("month").alias("month_label")
    return cells.select(month, *cells.columns[1:], *rate_columns("revenue_per_call"))
