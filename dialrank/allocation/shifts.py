"""Assess whether a segment's ranks are reliable enough to reallocate calls, and plan the shifts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.allocation.buckets import is_proven
from dialrank.allocation.ranks import (
    CallShift,
    aggregate_all_call_ranks,
    with_cap_exemption,
)
from dialrank.config import (
    HIGH_CONFIDENCE,
    RANK_CAP_PERCENT,
    RANK_FLOOR_PERCENT,
    RANKS,
    STRONGEST,
)
from dialrank.functions.exact import Quotient
from dialrank.functions.labels import is_ranked, meets_threshold
from dialrank.functions.measures import (
    clip_at_zero,
    measure_sum,
    percent,
    ratio,
    zero_if_null,
)
from dialrank.operators.groups import with_group_totals
from dialrank.operators.joins import fan_out
from dialrank.reports.rows import aggregate_by_call_rank, pre_aggregate, report_rows
from dialrank.reports.scorecard import scorecard
from dialrank.sources.scratch import materialize

SHIFT = "shift"
INVESTIGATE = "investigate"
TOO_SMALL = "too_small"

_MEASURES = ("calls", "contacted", "revenue")
# R1 and R2 are rarely distinguishable, so they are evaluated as one tier.
_TIERS = {"lower": (1, 2), "r3": (3,), "r4": (4,)}
_WEEKS_PER_YEAR = 52


class Transfer(NamedTuple):
    """Weekly calls to move, and the source ranks to take them from, in priority order."""

    move: CallShift
    givers: Sequence[int]


TRANSFERS = {
    "fixed_700": Transfer(CallShift(calls=700), (1,)),
    "ten_points": Transfer(CallShift(percentage=10), (1, 2)),
}


def assess_shift_readiness(df: DataFrame) -> DataFrame:
    """Return each segment's shift ``decision``, supporting metrics and priority.

    The decision is ``too_small`` unless every rank has a high-confidence sample. It is ``shift`` if
    revenue per call and per contact both increase from the lower tier to R3 to R4, and otherwise
    ``investigate``. Segments ready to shift are prioritised by R4's revenue share minus its call
    share, largest first.
    """
    r4_gap = Quotient.of("r4_revenue", "all_revenue") - Quotient.of(
        "r4_calls", "all_calls"
    )
    priority_window = Window.partitionBy("decision").orderBy(
        r4_gap.sort_key().desc_nulls_last(), "segment"
    )
    return _compute_shift_decisions(df).select(
        "segment",
        "min_calls",
        "min_contacted",
        "per_call_rises",
        "per_contact_rises",
        "decision",
        (percent("r4_revenue", "all_revenue") - percent("r4_calls", "all_calls")).alias(
            "r4_gap"
        ),
        F.when(F.col("decision") == SHIFT, F.row_number().over(priority_window)).alias(
            "shift_priority"
        ),
    )


def _compute_shift_decisions(df: DataFrame) -> DataFrame:
    def sum_for_ranks(measure: str, ranks: Sequence[int]) -> Column:
        return measure_sum(measure, F.col("rank_calls").isin(*ranks))

    def is_rate_increasing(volume_measure: str) -> Column:
        divisors = {tier: clip_at_zero(f"{tier}_{volume_measure}") for tier in _TIERS}
        rates = [
            Quotient.of(f"{tier}_revenue", divisor)
            for tier, divisor in divisors.items()
        ]
        comparisons = (upper - lower > Fraction(0) for lower, upper in pairwise(rates))
        return reduce(and_, comparisons).eqNullSafe(True)

    tiers = {**_TIERS, "all": RANKS}.items()
    tier_sums = [
        sum_for_ranks(m, ranks).alias(f"{tier}_{m}")
        for tier, ranks in tiers
        for m in _MEASURES
    ]
    min_volumes = [
        F.least(*(sum_for_ranks(m, [r]) for r in RANKS)).alias(f"min_{m}")
        for m in _MEASURES[:2]
    ]
    decision = (
        F.when(
            ~meets_threshold(HIGH_CONFIDENCE, "min_calls", "min_contacted"), TOO_SMALL
        )
        .when(F.col("per_call_rises") & F.col("per_contact_rises"), SHIFT)
        .otherwise(INVESTIGATE)
    )
    return (
        aggregate_by_call_rank(df, _MEASURES)
        .groupBy("segment")
        .agg(*tier_sums, *min_volumes)
        .withColumns(
            {
                "per_call_rises": is_rate_increasing("calls"),
                "per_contact_rises": is_rate_increasing("contacted"),
            }
        )
        .withColumn("decision", decision)
    )


def build_shift_plan(
    df: DataFrame,
    step_points: float = 10,
    floor: float = RANK_FLOOR_PERCENT,
    cap: float = RANK_CAP_PERCENT,
) -> DataFrame:
    """Compute the call shift, revenue effect and action for all four call ranks of each segment.

    Limit violations are fully corrected first: every rank is raised to ``floor`` percent of calls
    and, unless exempt, reduced to ``cap``. The remainder of ``step_points`` (in percentage points)
    then moves ranks toward their revenue share, within those limits. Adjustments are proportional
    to how far each rank can move, and a segment's shifts sum to 0.

    If ``assess_shift_readiness`` does not allow a shift, only violations are corrected, and R4
    receives only what it needs to reach the floor.
    """
    if not 0 <= floor <= 100 / len(RANKS) or cap < 100 / (len(RANKS) - 1):
        raise ValueError(
            "all calls must fit above the floor, and under the cap even without R4"
        )
    rank_totals = materialize(aggregate_by_call_rank(df, _MEASURES))
    segment_window = Window.partitionBy("segment")
    rank_shares = (
        with_cap_exemption(aggregate_all_call_ranks(rank_totals))
        .join(
            _compute_shift_decisions(rank_totals).select("segment", "decision"),
            "segment",
        )
        .withColumn(
            "revenue_share", percent("revenue", F.sum("revenue").over(segment_window))
        )
        .withColumn("is_earning", F.sum("revenue").over(segment_window) > 0)
        .withColumn("call_share", percent("calls", "all_calls"))
        .filter("all_calls > 0")
    )
    call_share = F.col("call_share")
    target_share = F.col("target_share")
    min_share = F.lit(floor)
    max_share = F.when(F.col("is_exempt"), 100).otherwise(cap)
    can_shift = F.col("decision") == SHIFT

    def normalize(weight: Column) -> Column:
        return zero_if_null(ratio(weight, F.sum(weight).over(segment_window)))

    residual = F.sum(call_share - target_share).over(segment_window)
    headroom = F.when(
        can_shift | (F.col("rank_calls") != STRONGEST), max_share - target_share
    )
    residual_weight = F.when(residual > 0, normalize(headroom)).otherwise(
        normalize(target_share - min_share)
    )

    clamped_revenue_share = F.least(F.greatest("revenue_share", min_share), max_share)
    desired_shift = F.when(
        can_shift & F.col("is_earning"), clamped_revenue_share - target_share
    )
    increase = clip_at_zero(desired_shift)
    decrease = clip_at_zero(-desired_shift)
    remaining_points = clip_at_zero(
        step_points
        - F.sum(clip_at_zero(target_share - call_share)).over(segment_window)
    )
    points_moved = F.least(
        remaining_points,
        F.sum(increase).over(segment_window),
        F.sum(decrease).over(segment_window),
    )

    calls_to_move = (target_share - call_share) * F.col("all_calls") / 100
    action = F.when(calls_to_move >= 0.5, "increase").when(
        calls_to_move <= -0.5, "reduce"
    )
    return (
        rank_shares.withColumn(
            "target_share", F.least(F.greatest(call_share, min_share), max_share)
        )
        .withColumn("target_share", target_share + residual * residual_weight)
        .withColumn(
            "target_share",
            target_share + points_moved * (normalize(increase) - normalize(decrease)),
        )
        .select(
            "segment",
            "rank_calls",
            "decision",
            "calls",
            "call_share",
            "revenue_share",
            "target_share",
            (target_share - call_share).alias("shift_points"),
            calls_to_move.alias("calls_to_move"),
            zero_if_null(calls_to_move * ratio("revenue", "calls")).alias(
                "revenue_effect"
            ),
            action.otherwise("hold").alias("action"),
        )
    )


def plan_call_transfers(
    kpi: DataFrame,
    transfers: Mapping[str, Transfer] = TRANSFERS,
    floor: float = RANK_FLOOR_PERCENT,
) -> DataFrame:
    """Compute the change in weekly calls and revenue per scenario and currently ranked rep.

    In segments ready to shift, calls move from the source ranks to proven R3 and R4 reps. No rank
    is reduced below ``floor`` percent of weekly calls. Transfers are prorated by weekly calls, both
    within each source rank and among recipients. Assumes each rep's revenue per call is constant.
    """
    weekly_totals = materialize(
        pre_aggregate(report_rows(kpi), ["segment", "rep_id", "rank_date"])
    )
    latest_rank_date = kpi.agg(F.max("rank_date")).first()[0]
    rank = F.col("rank_calls")
    weekly_calls = F.col("weekly_calls")
    is_recipient = F.col("is_taker")
    reps = (
        scorecard(weekly_totals)
        .filter("calls > 0")
        .join(
            _get_current_ranks(weekly_totals, latest_rank_date), ["segment", "rep_id"]
        )
        .withColumns(
            {"weekly_calls": ratio("calls", "n_weeks"), "is_taker": is_proven()}
        )
    )
    group_filters = {"all": F.lit(True), "takers": is_recipient} | {
        f"r{r}": rank == r for r in RANKS
    }
    call_sums = {
        f"held_by_{name}": F.sum(F.when(condition, weekly_calls))
        for name, condition in group_filters.items()
    }
    decisions = materialize(
        _compute_shift_decisions(weekly_totals).select("segment", "decision")
    )
    reps = with_group_totals(reps, ["segment"], call_sums).join(decisions, "segment")

    def compute_calls_moved(transfer: Transfer) -> Column:
        segment_calls = F.col("held_by_all")
        requested_calls = (
            segment_calls * transfer.move.percentage / 100 + transfer.move.calls
        )
        total_outflow = F.lit(0.0)
        loss_fraction = F.lit(0.0)
        for source_rank in transfer.givers:
            source_calls = F.col(f"held_by_r{source_rank}")
            outflow = F.least(
                requested_calls - total_outflow,
                clip_at_zero(source_calls - segment_calls * floor / 100),
            )
            total_outflow = total_outflow + outflow
            loss_fraction = F.when(
                rank == source_rank, outflow / source_calls
            ).otherwise(loss_fraction)
        gain_fraction = F.when(
            is_recipient, total_outflow / F.col("held_by_takers")
        ).otherwise(0)
        can_transfer = (F.col("decision") == SHIFT) & F.isnotnull("held_by_takers")
        return F.when(
            can_transfer, (gain_fraction - loss_fraction) * weekly_calls
        ).otherwise(0.0)

    scenario_cols = (
        {"scenario": n, "calls_moved": compute_calls_moved(t)}
        for n, t in transfers.items()
    )
    weekly_gain = F.col("calls_moved") * F.col("revenue_per_call")
    return fan_out(reps, scenario_cols).select(
        "scenario",
        "segment",
        "rep_id",
        "rank_calls",
        "is_taker",
        "weekly_calls",
        "calls_moved",
        weekly_gain.alias("weekly_gain"),
        (weekly_gain * _WEEKS_PER_YEAR).alias("yearly_gain"),
    )


def _get_current_ranks(
    weekly_totals: DataFrame, latest_rank_date: date | None
) -> DataFrame:
    """Return the week count and the latest week's highest-volume call rank, per segment and rep."""
    is_current = (F.col("rank_date") == F.lit(latest_rank_date)) & is_ranked(
        "rank_calls"
    )
    primary_rank = F.min(F.when(is_current, F.struct(-F.col("calls"), "rank_calls")))
    return (
        weekly_totals.groupBy("segment", "rep_id", "rank_date", "rank_calls")
        .agg(measure_sum("calls").alias("calls"))
        .groupBy("segment", "rep_id")
        .agg(
            F.size(F.collect_set("rank_date")).alias("n_weeks"),
            primary_rank.alias("busiest"),
        )
        .filter("busiest IS NOT NULL")
        .select("segment", "rep_id", "n_weeks", "busiest.rank_calls")
    )
