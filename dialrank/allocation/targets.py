"""Allocate a segment's calls in proportion to revenue, subject to a per-rep floor and cap."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import MEDIUM_CONFIDENCE, REP_CAP_PERCENT
from dialrank.functions.measures import clip_at_zero, ratio, zero_if_null
from dialrank.operators.groups import with_group_totals, with_running_totals
from dialrank.operators.joins import fan_out
from dialrank.reports.rows import aggregate_by_rep
from dialrank.sources.scratch import materialize


def compute_call_targets(
    df: DataFrame,
    floor: int = MEDIUM_CONFIDENCE.calls,
    cap: float = REP_CAP_PERCENT,
    max_growth: float = 1.5,
) -> DataFrame:
    """Compute ``target_calls`` by redistributing each segment's calls among its reps with calls.

    A target is the rep's revenue times a per-segment scaling factor, clamped to the rep's bounds.
    No rep is reduced below ``floor`` calls. Subject to that, no rep exceeds ``cap`` percent of the
    segment or ``max_growth`` times their current calls. Calls that do not fit within the upper
    bounds remain unallocated.
    """
    active_reps = aggregate_by_rep(df, "calls", "revenue").filter("calls > 0")
    weighted_reps = active_reps.withColumns(
        {"weight": clip_at_zero("revenue"), "min_calls": F.least("calls", F.lit(floor))}
    )
    call_sums = {
        "budget": F.sum("calls"),
        "spare": F.sum(F.col("calls") - F.col("min_calls")),
    }
    upper_bound = F.least(
        F.col("budget") * (Decimal(str(cap)) / 100),
        F.col("calls") * Decimal(str(max_growth)),
    )
    reps = with_group_totals(weighted_reps, ["segment"], call_sums).withColumn(
        "max_calls", F.greatest(upper_bound, "min_calls")
    )
    unclamped_target = F.col("weight") * zero_if_null("factor")
    return reps.join(
        materialize(_solve_scaling_factors(reps)), "segment", "left"
    ).select(
        "segment",
        "rep_id",
        "calls",
        F.col("min_calls").cast("double"),
        F.col("max_calls").cast("double"),
        F.least(F.greatest(unclamped_target, "min_calls"), "max_calls").alias(
            "target_calls"
        ),
    )


def _solve_scaling_factors(reps: DataFrame) -> DataFrame:
    """Solve for each segment's scaling factor in a single pass, avoiding an iterative search.

    The calls allocated above the floors are a non-decreasing, piecewise linear function of the
    factor, with a breakpoint wherever a rep leaves their floor or reaches their cap. Running totals
    over the breakpoints give each piece's slope and intercept. The solution lies on the last piece
    whose starting allocation does not exceed the ``spare`` calls.
    """
    weight = F.col("weight")
    min_calls = F.col("min_calls")
    max_calls = F.col("max_calls")
    breakpoints = fan_out(
        reps.filter(weight > 0),
        [
            {
                "bend": ratio(min_calls, weight),
                "is_cap": 0,
                "slope": weight,
                "intercept": -min_calls,
            },
            {
                "bend": ratio(max_calls, weight),
                "is_cap": 1,
                "slope": -weight,
                "intercept": max_calls,
            },
        ],
    )
    sort_cols = ["bend", "is_cap", "rep_id"]
    coefficient_cols = ["slope", "intercept"]
    linear_pieces = with_running_totals(
        breakpoints.select("segment", "spare", *sort_cols, *coefficient_cols),
        ["segment"],
        sort_cols,
        coefficient_cols,
    )
    allocated_calls = F.col("running_slope") * F.col("bend") + F.col(
        "running_intercept"
    )
    solution = ratio(F.col("spare") - F.col("running_intercept"), "running_slope")
    return (
        linear_pieces.filter(allocated_calls <= F.col("spare"))
        .groupBy("segment")
        .agg(
            F.max_by(F.coalesce(solution, "bend"), F.struct(*sort_cols)).alias("factor")
        )
    )
