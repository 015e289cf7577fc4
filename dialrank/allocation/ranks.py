"""Rank validity checks, call share limits, and revenue uplift estimates for reallocating calls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from math import inf
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import (
    EXEMPT_LIFT_PERCENT,
    RANK_CAP_PERCENT,
    RANK_FLOOR_PERCENT,
    RANKS,
    STRONGEST,
    WEAKEST,
)
from dialrank.functions.exact import Quotient, to_exact_fraction, ratio_sort_key
from dialrank.functions.labels import is_ranked, rank_label
from dialrank.functions.measures import (
    RATES,
    measure_sum,
    percent,
    rate_columns,
    ratio,
    sum_measures,
)
from dialrank.operators.joins import fan_out
from dialrank.reports.rows import aggregate_by_call_rank

VALIDITY_METRICS = (
    "revenue_per_call",
    "revenue_per_contact",
    "orders_per_100_calls",
    "acq_per_100_calls",
)


class CallShift(NamedTuple):
    """Calls to move: a percentage of the segment's ranked calls, plus a fixed count."""

    percentage: float = 0
    calls: float = 0


# Shifts are capped at the source rank's call count, so ``inf`` moves all of its calls.
SCENARIOS = {
    "ten_points": CallShift(percentage=10),
    "fixed_700": CallShift(calls=700),
    "all_r1": CallShift(calls=inf),
}


def check_rank_validity(
    rank_totals: DataFrame, metrics: Sequence[str] = VALIDITY_METRICS
) -> DataFrame:
    """Check whether each metric strictly increases from R1 to R4, per basis and segment.

    Expects the output of ``compute_rank_totals``.
    """
    metric_values = fan_out(
        rank_totals, ({"metric": m, "value": _comparable_rate(m)} for m in metrics)
    )
    rank_cols = [f"r{rank}" for rank in RANKS]
    pivoted = metric_values.groupBy("basis", "segment", "metric").agg(
        *(
            F.max(F.when(F.col("rank_label") == c.upper(), F.col("value"))).alias(c)
            for c in rank_cols
        )
    )
    is_increasing = reduce(
        and_, (F.col(lower) < F.col(upper) for lower, upper in pairwise(rank_cols))
    )
    best_rank = F.array_position(F.array(*rank_cols), F.greatest(*rank_cols))
    return pivoted.withColumns(
        {
            "is_monotonic": is_increasing.eqNullSafe(True),
            "best_rank": F.when(best_rank.isNotNull(), rank_label(best_rank)),
            "top_multiple": ratio(rank_cols[-1], rank_cols[0]),
        }
    )


def _comparable_rate(metric: str) -> Column:
    """Compute a rate with one division of whole numbers, so equal rates give identical doubles."""
    numerator, denominator, scale = RATES[metric]
    return ratio(F.col(numerator) * (100 * scale), F.col(denominator) * 100)


def estimate_uplift(
    df: DataFrame,
    scenarios: Mapping[str, CallShift] = SCENARIOS,
    source_rank: int = WEAKEST,
    target_rank: int = STRONGEST,
) -> DataFrame:
    """Estimate the revenue uplift per segment and scenario from moving calls between two ranks.

    Assumes each rank's revenue per call stays constant.
    """
    rank_by_role = {"giver": source_rank, "taker": target_rank}
    segment_totals = (
        df.filter(is_ranked("rank_calls"))
        .groupBy("segment")
        .agg(
            *sum_measures("calls"),
            *(
                measure_sum(measure, F.col("rank_calls") == rank).alias(
                    f"{role}_{measure}"
                )
                for role, rank in rank_by_role.items()
                for measure in ("calls", "revenue")
            ),
        )
        .filter("giver_calls > 0 AND taker_calls > 0")
    )
    scenario_cols = (
        {
            "scenario": name,
            "wanted": F.col("calls") * shift.percentage / 100 + shift.calls,
        }
        for name, shift in scenarios.items()
    )
    calls_moved = F.least("wanted", "giver_calls")
    source_rate, target_rate = (
        ratio(f"{role}_revenue", f"{role}_calls") for role in rank_by_role
    )
    return fan_out(segment_totals, scenario_cols).select(
        "segment",
        "scenario",
        calls_moved.alias("calls_moved"),
        source_rate.alias(f"r{source_rank}_revenue_per_call"),
        target_rate.alias(f"r{target_rank}_revenue_per_call"),
        (calls_moved * (target_rate - source_rate)).alias("uplift"),
    )


def aggregate_all_call_ranks(
    df: DataFrame, measures: Sequence[str] = ("calls", "revenue")
) -> DataFrame:
    """Sum measures per segment for all four call ranks, filling missing ranks with zeros."""
    matches_rank = F.col("rank") == F.col("rank_calls")
    return (
        aggregate_by_call_rank(df, measures)
        .withColumn("rank", F.explode(F.lit(list(RANKS))))
        .groupBy("segment", "rank")
        .agg(
            *(measure_sum(measure, matches_rank).alias(measure) for measure in measures)
        )
        .withColumnRenamed("rank", "rank_calls")
    )


def check_share_limits(
    df: DataFrame,
    floor: float = RANK_FLOOR_PERCENT,
    cap: float = RANK_CAP_PERCENT,
    exempt_lift: float = EXEMPT_LIFT_PERCENT,
) -> DataFrame:
    """Check each call rank's percentage of its segment's calls against a floor and a cap.

    The floor ensures every rank can still be evaluated. A rank may exceed the cap only if its
    revenue per call is positive and at least ``exempt_lift`` percent above the next best rank's.
    """
    call_share = Quotient.of("calls", "all_calls")
    rank_totals = with_cap_exemption(aggregate_all_call_ranks(df), exempt_lift)
    return rank_totals.filter("all_calls > 0").select(
        "segment",
        "rank_calls",
        "calls",
        percent("calls", "all_calls").alias("call_share"),
        *rate_columns("revenue_per_call"),
        ratio("next_revenue", "next_calls").alias("next_best"),
        (call_share < to_exact_fraction(floor)).alias("under_floor"),
        ((call_share > to_exact_fraction(cap)) & ~F.col("is_exempt")).alias("over_cap"),
    )


def with_cap_exemption(
    rank_totals: DataFrame, exempt_lift: float = EXEMPT_LIFT_PERCENT
) -> DataFrame:
    """Add ``all_calls``, the next best rank's totals and the ``is_exempt`` flag.

    Expects the output of ``aggregate_all_call_ranks``.
    """
    calls, revenue = F.col("calls"), F.col("revenue")
    rate_sort_key = ratio_sort_key(
        F.when(calls > 0, revenue).otherwise(-revenue), F.abs(calls)
    )
    rate_desc_window = Window.partitionBy("segment").orderBy(
        F.when(calls != 0, rate_sort_key).desc_nulls_last(), F.desc("rank_calls")
    )
    with_next_best = rank_totals.withColumns(
        {
            "all_calls": F.sum(calls).over(Window.partitionBy("segment")),
            "next_calls": F.lead(calls).over(rate_desc_window),
            "next_revenue": F.lead(revenue).over(rate_desc_window),
        }
    )
    rate = Quotient.of(revenue, calls)
    threshold = Quotient.of("next_revenue", "next_calls") * (
        1 + to_exact_fraction(exempt_lift)
    )
    is_exempt = (rate > Fraction(0)) & (rate - threshold >= Fraction(0))
    return with_next_best.withColumn("is_exempt", is_exempt.eqNullSafe(True))


def compare_adjacent_ranks(df: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Test, per segment and language, whether each call rank converts better than the one below.

    Uses a z-test that models orders as Poisson counts with calls as the exposure. Ranks that are
    not ``separated`` are best treated as one tier.
    """
    group_keys = ["segment", "language_name"]
    next_rank_window = (
        Window.partitionBy(*group_keys).orderBy("lower_rank").rangeBetween(1, 1)
    )
    rank_pairs = (
        aggregate_by_call_rank(df, ["calls", "orders"], group_keys)
        .toDF(*group_keys, "lower_rank", "lower_calls", "lower_orders")
        .withColumn("upper_calls", F.first("lower_calls").over(next_rank_window))
        .withColumn("upper_orders", F.first("lower_orders").over(next_rank_window))
        .filter("lower_calls > 0 AND upper_calls > 0")
    )
    lower_calls = F.col("lower_calls")
    upper_calls = F.col("upper_calls")
    lower_rate = ratio("lower_orders", lower_calls)
    upper_rate = ratio("upper_orders", upper_calls)
    pooled_rate = ratio(
        F.col("lower_orders") + F.col("upper_orders"), lower_calls + upper_calls
    )
    standard_error = F.sqrt(pooled_rate * (1 / lower_calls + 1 / upper_calls))
    z_score = F.when(pooled_rate > 0, (upper_rate - lower_rate) / standard_error)
    return rank_pairs.select(
        *group_keys,
        "lower_rank",
        "lower_calls",
        "upper_calls",
        lower_rate.alias("lower_rate"),
        upper_rate.alias("upper_rate"),
        z_score.alias("z_score"),
        (z_score > critical_z).eqNullSafe(True).alias("separated"),
    )
