"""Compute the gap between each rank's revenue share and call share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import TOLERANCE_POINTS
from dialrank.functions.exact import Quotient, to_exact_fraction
from dialrank.functions.measures import percent, shares_within
from dialrank.operators.series import WeeklySeries
from dialrank.reports.rows import aggregate_by_call_rank
from dialrank.reports.summary import RANK_GROUP_KEYS

UNDER_ALLOCATED = "under_allocated"
OVER_ALLOCATED = "over_allocated"
BALANCED = "balanced"


def with_call_gap(
    rank_totals: DataFrame,
    group_keys: Sequence[str],
    tolerance: float = TOLERANCE_POINTS,
) -> DataFrame:
    """Add each rank's call and revenue shares within its group, ``call_gap`` and ``verdict``.

    The gap is revenue share minus call share, in percentage points. A rank is under-allocated if
    its gap exceeds ``tolerance``. The gap and verdict are null if the group has no calls or no
    revenue.
    """
    group_window = Window.partitionBy(*group_keys)
    gap = Quotient.of("revenue", "all_revenue") - Quotient.of("calls", "all_calls")
    verdict = (
        F.when(gap > to_exact_fraction(tolerance), UNDER_ALLOCATED)
        .when(gap < to_exact_fraction(-tolerance), OVER_ALLOCATED)
        .when(F.isnotnull("call_gap"), BALANCED)
    )
    return (
        rank_totals.withColumns(
            {f"all_{m}": F.sum(m).over(group_window) for m in ("calls", "revenue")}
        )
        .withColumn("call_share", percent("calls", "all_calls"))
        .withColumn("revenue_share", percent("revenue", "all_revenue"))
        .withColumn("call_gap", F.col("revenue_share") - F.col("call_share"))
        .withColumn("verdict", verdict)
    )


def compute_rank_gaps(
    rank_totals: DataFrame, tolerance: float = TOLERANCE_POINTS
) -> DataFrame:
    """Compute the call gap, contact gap and verdict for each row from ``compute_rank_totals``."""
    group_keys = ["basis", "segment"]
    return (
        with_call_gap(
            rank_totals.select("*", *shares_within(group_keys, "contact_share")),
            group_keys,
            tolerance,
        )
        .withColumn("contact_gap", F.col("revenue_share") - F.col("contact_share"))
        .select(
            *RANK_GROUP_KEYS,
            "call_share",
            "contact_share",
            "revenue_share",
            "call_gap",
            "contact_gap",
            "verdict",
        )
    )


def compute_weekly_gaps(
    report_rows: DataFrame, tolerance: float = TOLERANCE_POINTS
) -> DataFrame:
    """Compute the call gap and consecutive weeks in alert per week, segment and call rank."""
    weekly_totals = aggregate_by_call_rank(
        report_rows, ["calls", "revenue"], ["rank_date", "segment"]
    )
    weekly_gaps = with_call_gap(weekly_totals, ["rank_date", "segment"], tolerance)
    series = WeeklySeries(["segment", "rank_calls"], "rank_date")
    runs = series.with_run_start(weekly_gaps, "verdict", "since")
    duration = F.when(
        F.col("verdict") != BALANCED, F.datediff("rank_date", "since") / 7 + 1
    )
    alert_weeks = duration.otherwise(0).cast("long").alias("alert_weeks")
    return runs.select(*weekly_totals.columns, "call_gap", "verdict", alert_weeks)
