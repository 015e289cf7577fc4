"""Identify reps whose call volume should be increased, reduced or reviewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import HIGH_CONFIDENCE, LIVE_SEGMENTS, REP_CAP_PERCENT
from dialrank.functions.exact import Quotient, to_exact_fraction, ratio_sort_key
from dialrank.functions.labels import HIGH, is_allowed, meets_threshold
from dialrank.functions.measures import (
    clip_at_zero,
    percent,
    rate_columns,
    ratio,
    sum_measures,
)
from dialrank.operators.groups import exact_median, top_per_group
from dialrank.reports.scorecard import revenue_ratio_to_baseline
from dialrank.sources.scratch import materialize


def find_opportunities(scores: DataFrame, lift: float = 20) -> DataFrame:
    """Return high-confidence ``scorecard`` rows whose call volume does not match performance.

    ``high_potential`` reps have a revenue lift above ``lift`` and fewer calls than the segment
    median. ``over_exposed`` reps have a lift below ``-lift`` and more calls than the median.
    """
    medians = materialize(exact_median(scores, ["segment"], "calls", "median_calls"))
    revenue_ratio = revenue_ratio_to_baseline()
    calls = F.col("calls")
    median = F.col("median_calls")
    opportunity = F.when(
        (revenue_ratio > 1 + to_exact_fraction(lift)) & (calls < median),
        "high_potential",
    ).when(
        (revenue_ratio < 1 - to_exact_fraction(lift)) & (calls > median), "over_exposed"
    )
    return (
        scores.filter(F.col("confidence") == HIGH)
        .join(medians, "segment")
        .withColumn("opportunity", opportunity)
        .filter("opportunity IS NOT NULL")
        .select(
            "segment",
            "rep_id",
            "rep",
            "opportunity",
            "calls",
            "median_calls",
            "revenue_per_call",
            "revenue_lift",
        )
    )


def is_top_performer(exempt_lift: float) -> Column:
    """Flag scorecard rows with high confidence and a revenue lift of at least ``exempt_lift``."""
    qualifies = (F.col("confidence") == HIGH) & (
        revenue_ratio_to_baseline() >= 1 + to_exact_fraction(exempt_lift)
    )
    return qualifies.eqNullSafe(True)


def check_share_cap(
    scores: DataFrame, cap: float = REP_CAP_PERCENT, exempt_lift: float = 50
) -> DataFrame:
    """Check a ``scorecard`` for reps with over ``cap`` percent of their segment's calls.

    High-confidence reps with a revenue lift of at least ``exempt_lift`` are exempt from the cap.
    """
    exceeds_cap = Quotient.of("calls", "segment_calls") > to_exact_fraction(cap)
    excess_calls = F.col("calls") - F.col("segment_calls") * cap / 100
    return (
        scores.withColumn("exempt", is_top_performer(exempt_lift))
        .withColumn("over_cap", exceeds_cap.eqNullSafe(True) & ~F.col("exempt"))
        .select(
            "segment",
            "rep_id",
            "calls",
            "confidence",
            "revenue_lift",
            percent("calls", "segment_calls").alias("call_share"),
            "exempt",
            "over_cap",
            F.when(F.col("over_cap"), excess_calls)
            .otherwise(0.0)
            .alias("excess_calls"),
        )
    )


def match_redirect_pairs(
    df: DataFrame, segments: Sequence[str] | None = LIVE_SEGMENTS, max_pairs: int = 5
) -> DataFrame:
    """Pair each segment's nth worst high-confidence rep with its nth best, by revenue per call.

    ``weekly_gain`` is the additional revenue the bottom rep's weekly calls would earn at the top
    rep's rate.
    """
    rate_sort_key = ratio_sort_key(-F.col("revenue"), "calls").alias("rate")
    reps = materialize(
        df.filter(is_allowed("segment", segments))
        .groupBy("segment", "rep_id")
        .agg(
            *sum_measures("calls", "contacted", "revenue"),
            F.count_distinct("rank_date").alias("n_weeks"),
        )
        .filter(meets_threshold(HIGH_CONFIDENCE))
        .select(
            "segment",
            F.struct(rate_sort_key, "rep_id").alias("key"),
            ratio("calls", "n_weeks").alias("weekly_calls"),
            *rate_columns("revenue_per_call"),
        )
    )
    top_reps = top_per_group(
        reps, ["segment"], [F.asc("key")], max_pairs, "pair_no"
    ).alias("strong")
    bottom_reps = top_per_group(
        reps, ["segment"], [F.desc("key")], max_pairs, "pair_no"
    ).alias("weak")
    gain_per_call = clip_at_zero(
        F.col("strong.revenue_per_call") - F.col("weak.revenue_per_call")
    )
    # The top and bottom lists overlap in small segments, so drop pairs that would use a rep twice.
    return (
        bottom_reps.join(top_reps, ["segment", "pair_no"])
        .filter(F.col("strong.key") < F.col("weak.key"))
        .select(
            "segment",
            "pair_no",
            F.col("weak.key.rep_id").alias("from_rep_id"),
            F.col("strong.key.rep_id").alias("to_rep_id"),
            "weak.weekly_calls",
            (F.col("weak.weekly_calls") * gain_per_call).alias("weekly_gain"),
        )
    )


def find_zero_revenue_streaks(df: DataFrame, min_calls: int = 1000) -> DataFrame:
    """Find streaks of no-revenue days totalling at least ``min_calls`` calls, per segment and rep.

    Only a day with positive revenue ends a streak. ``is_open`` marks streaks that include the rep's
    latest activity date in the segment.
    """
    rep_keys = ["segment", "rep_id"]
    has_revenue = F.col("revenue") > 0
    running_window = Window.partitionBy(*rep_keys).orderBy("activity_date")
    daily_totals = (
        df.groupBy(*rep_keys, "activity_date")
        .agg(*sum_measures("calls", "revenue"))
        .withColumns(
            {
                "spell_no": F.count_if(has_revenue).over(running_window),
                "latest_day": F.max("activity_date").over(
                    Window.partitionBy(*rep_keys)
                ),
            }
        )
    )
    streaks = daily_totals.filter(~has_revenue).groupBy(*rep_keys, "spell_no")
    return (
        streaks.agg(
            F.min("activity_date").alias("first_day"),
            F.max("activity_date").alias("last_day"),
            F.count("*").alias("n_days"),
            *sum_measures("calls"),
            (F.max("activity_date") == F.max("latest_day")).alias("is_open"),
        )
        .filter(F.col("calls") >= min_calls)
        .drop("spell_no")
    )
