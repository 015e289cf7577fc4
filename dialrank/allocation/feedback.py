"""Measure an allocation policy's effects over time: rank feedback loops and trial results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import LIVE_SEGMENTS, OTHER_SEGMENT, Period
from dialrank.functions.dates import period_start
from dialrank.functions.labels import is_allowed
from dialrank.functions.measures import lift, measure_sum, percent, ratio, sum_measures
from dialrank.kpi.view import WEEKLY_KEY
from dialrank.operators.groups import with_group_totals
from dialrank.operators.series import WeeklySeries
from dialrank.ranking.history import SERIES_KEY
from dialrank.ranking.team import filter_to_roster, rostered_sundays
from dialrank.sources.warehouse import Warehouse

ARMS = ("experiment", "control")

_WEEKLY_GROUP_KEY = ["rank_date", "segment_key", "language_id"]


def compute_weekly_call_shares(
    warehouse: Warehouse, period: Period, totals: DataFrame
) -> DataFrame:
    """Compute each rostered rep's ``calls`` and ``call_share`` per week, segment and language."""
    filtered_totals = totals.filter(
        (F.col("segment_key") != OTHER_SEGMENT) & F.isnotnull("language_id")
    )
    weekly_calls = filtered_totals.groupBy(*WEEKLY_KEY).agg(*sum_measures("calls"))
    rostered_calls = filter_to_roster(
        weekly_calls, rostered_sundays(warehouse, *period.kpi_days), "rank_date"
    )
    with_totals = with_group_totals(
        rostered_calls, _WEEKLY_GROUP_KEY, {"all_calls": F.sum("calls")}
    )
    return with_totals.withColumn("call_share", percent("calls", "all_calls"))


def compute_rank_feedback(
    warehouse: Warehouse, period: Period, totals: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return each rostered rep's weekly call share with their prior week's rank and share."""
    prior_ranks = ranks.selectExpr(
        "date_add(snapshot_date, 7) AS rank_date",
        *SERIES_KEY,
        "rank_calls AS prior_rank",
    )
    return (
        compute_weekly_call_shares(warehouse, period, totals)
        .withColumn(
            "prior_share", WeeklySeries(SERIES_KEY, "rank_date").at(-1, "call_share")
        )
        .join(prior_ranks, WEEKLY_KEY, "left")
        .select(
            *_WEEKLY_GROUP_KEY,
            "rep_id",
            "calls",
            "call_share",
            "prior_rank",
            "prior_share",
        )
    )


def compare_arms(
    report_rows: DataFrame,
    assignment: DataFrame,
    anchor: date,
    segments: Sequence[str] | None = LIVE_SEGMENTS,
    period_days: int = 14,
) -> DataFrame:
    """Compute each trial arm's rep count, calls and revenue, plus lifts, per segment and period.

    ``assignment`` has one row per ``rep_id``, with ``arm`` set to ``experiment`` or ``control``.
    Unassigned reps are excluded. Periods are ``period_days`` long and aligned to start on ``anchor``.
    """
    group_keys = ["segment", "period_start"]
    rep_totals = (
        report_rows.filter(is_allowed("segment", segments))
        .withColumn("period_start", period_start("activity_date", anchor, period_days))
        .groupBy(*group_keys, "rep_id")
        .agg(*sum_measures("calls", "revenue"))
        .join(assignment.select("rep_id", "arm"), "rep_id")
    )
    arm_filters = {arm: F.col("arm") == arm for arm in ARMS}
    arm_totals = rep_totals.groupBy(*group_keys).agg(
        *(F.count_if(arm_filters[arm]).alias(f"{arm}_reps") for arm in ARMS),
        *(measure_sum("calls", arm_filters[arm]).alias(f"{arm}_calls") for arm in ARMS),
        *(
            measure_sum("revenue", arm_filters[arm]).alias(f"{arm}_revenue")
            for arm in ARMS
        ),
    )
    revenue_per_call = [ratio(f"{arm}_revenue", f"{arm}_calls") for arm in ARMS]
    revenue_columns = [f"{arm}_revenue" for arm in ARMS]
    return arm_totals.withColumns(
        {
            "revenue_lift": lift(*revenue_columns),
            "per_call_lift": lift(*revenue_per_call),
        }
    )
