"""Decompose the gap in revenue per contact between each rank and its segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import OTHER_SEGMENT, Period
from dialrank.functions.dates import week_start
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import ratio, sum_measures, zero_if_null
from dialrank.kpi.daily import build_kpi_activity
from dialrank.kpi.view import WEEKLY_KEY
from dialrank.ranking.history import SERIES_KEY
from dialrank.sources.warehouse import Warehouse

_MEASURES = ("contacted", "orders", "revenue")


def decompose_yield_gap(
    warehouse: Warehouse, period: Period, ranks: DataFrame
) -> DataFrame:
    """Decompose each call rank's revenue per contact, relative to its segment, into three factors.

    ``closing_index`` compares orders per contact, ``mix_index`` compares the baseline price of the
    courses sold, and ``price_index`` compares the price paid with that baseline (the course's mean
    price across all four ranks). Their product is ``yield_index``. A low closing rate calls for
    coaching, whereas a low-priced course mix only reflects the leads a rank was assigned.
    """
    # Only orders need the course key, so a rep's contacts aggregate to one row per week.
    is_order = F.isnotnull("orders") | F.isnotnull("revenue")
    weekly_totals = (
        build_kpi_activity(warehouse, period, ["fact_leads", "fact_orders"])
        .filter(F.col("segment_key") != OTHER_SEGMENT)
        .join(warehouse["dim_language"], "language_id", "left_semi")
        .withColumns(
            {"rank_date": week_start("activity_date"), "revenue": F.col("stat_revenue")}
        )
        .groupBy(*WEEKLY_KEY, F.when(is_order, F.col("semester_key")).alias("course"))
        .agg(*sum_measures(*_MEASURES))
    )
    # A rank row exists only for a known rep on that week's roster.
    weekly_ranks = ranks.filter(is_ranked("rank_calls"))
    weekly_ranks = weekly_ranks.selectExpr(
        "snapshot_date AS rank_date", *SERIES_KEY, "rank_calls"
    )
    baseline_price = zero_if_null(_rate_within("revenue", "orders", "course"))
    rank_totals = (
        weekly_totals.join(weekly_ranks, WEEKLY_KEY)
        .groupBy("segment_key", "course", "rank_calls")
        .agg(*sum_measures(*_MEASURES))
        .withColumn("usual_revenue", F.col("orders") * baseline_price)
        .groupBy("segment_key", "rank_calls")
        .agg(*sum_measures(*_MEASURES), F.sum("usual_revenue").alias("usual_revenue"))
    )
    index_operands = {
        "yield_index": (
            ratio("revenue", "contacted"),
            _rate_within("revenue", "contacted"),
        ),
        "closing_index": (
            ratio("orders", "contacted"),
            _rate_within("orders", "contacted"),
        ),
        "mix_index": (
            ratio("usual_revenue", "orders"),
            _rate_within("revenue", "orders"),
        ),
        "price_index": ("revenue", "usual_revenue"),
    }
    return rank_totals.withColumns(
        {name: ratio(*operands) for name, operands in index_operands.items()}
    )


def _rate_within(numerator: str, denominator: str, *partition_keys: str) -> Column:
    """Compute a ratio of sums across all four ranks, per segment and any ``partition_keys``."""
    window = Window.partitionBy("segment_key", *partition_keys)
    return ratio(F.sum(numerator).over(window), F.sum(denominator).over(window))
