"""Regression discontinuity estimates of the effect of rank on call share at quartile cutoffs.

Better reps may receive more calls for many reasons. However, reps just above and below a cutoff
have comparable conversion rates and differ only in rank, so a discontinuity in next week's call
share at the cutoff can be attributed to rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.allocation.feedback import compute_weekly_call_shares
from dialrank.config import RANKS, Period
from dialrank.functions.exact import truncated_ratio
from dialrank.functions.measures import count_sum, zero_if_null
from dialrank.kpi.daily import compute_daily_totals
from dialrank.operators.groups import with_running_totals
from dialrank.ranking.counts import trailing
from dialrank.ranking.history import (
    PEER_GROUP_KEY,
    RANK_KEY,
    SERIES_KEY,
    ranking_by,
    segment_window_sums,
)
from dialrank.sources.scratch import materialize
from dialrank.sources.warehouse import Warehouse

_CUTOFF_KEY = ["segment_key", "lower_rank"]
# Sufficient statistics for a weighted least squares linear fit.
_MOMENTS = {
    "s0": "w",
    "s1": "w * x",
    "s2": "w * x * x",
    "t0": "w * y",
    "t1": "w * x * y",
}


def estimate_rank_cutoff_effects(
    warehouse: Warehouse, period: Period, bandwidth: float = 0.125
) -> DataFrame:
    """Estimate the jump in next week's call share, in percentage points, per segment and cutoff.

    As in ranking, distance from a cutoff is measured in cumulative share of the peer group's calls.
    Reps with over a quarter of those calls are excluded because they are not local to one cutoff.
    """
    shares = compute_weekly_call_shares(
        warehouse, period, compute_daily_totals(warehouse, period, ["fact_calls"])
    )
    next_week_shares = shares.selectExpr(
        "date_sub(rank_date, 7) AS snapshot_date", *SERIES_KEY, "call_share"
    )
    reps = materialize(
        _compute_call_positions(warehouse, period).join(
            next_week_shares, RANK_KEY, "left"
        )
    )
    points = reps.withColumn(
        "lower_rank", F.explode(F.lit(list(RANKS[:-1])))
    ).withColumns(
        {
            "x": F.col("position") - F.col("lower_rank") / 4,
            "y": zero_if_null("call_share"),
        }
    )
    estimates = estimate_discontinuities(points, _CUTOFF_KEY, "rep_id", bandwidth)
    all_cutoffs = (
        points.select(_CUTOFF_KEY).distinct().join(estimates, _CUTOFF_KEY, "left")
    )
    result = all_cutoffs.withColumnsRenamed(
        {"y_below": "share_below", "y_above": "share_above"}
    )
    return result.fillna(0, ["n_below", "n_above"])


def estimate_discontinuities(
    df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    bandwidth: float,
    min_distinct: int = 5,
) -> DataFrame:
    """Estimate the discontinuity in ``y`` at ``x = 0`` per group, treating 0 as below the cutoff.

    Fits a local linear regression on each side, using a triangular kernel with ``bandwidth``.
    ``std_error`` is the cluster-robust sandwich estimate; a cluster can span both sides.
    Estimates are null unless each side has at least ``min_distinct`` distinct clusters and values
    of ``x``. Groups with no points within the bandwidth are omitted. Inputs must be non-null.

    The fit uses only sums with map-side aggregation, so it scales to groups of any size.
    """
    side_keys = [*group_cols, "is_above"]
    weighted_df = df.filter(F.abs("x") < bandwidth).withColumns(
        {"is_above": F.col("x") > 0, "w": 1 - F.abs("x") / bandwidth}
    )
    moments = (F.expr(f"sum({term})").alias(name) for name, term in _MOMENTS.items())
    n_distinct = F.least(F.count_distinct(cluster_col), F.count_distinct("x"))
    side_stats = weighted_df.groupBy(*side_keys).agg(
        F.count("*").alias("n"), n_distinct.alias("variety"), *moments
    )
    fits = materialize(
        side_stats.selectExpr("*", "nullif(s0 * s2 - s1 * s1, 0) AS det").selectExpr(
            "*",
            "(s2 * t0 - s1 * t1) / det AS at_cut",
            "(s0 * t1 - s1 * t0) / det AS slope",
        )
    )

    # Each residual's contribution to the error of the discontinuity estimate.
    influence = (
        "if(is_above, 1, -1) * w * (s2 - s1 * x) / det * (y - at_cut - slope * x)"
    )
    cluster_sums = (
        weighted_df.join(fits, side_keys)
        .groupBy(*group_cols, cluster_col)
        .agg(F.expr(f"sum({influence}) AS u"))
    )
    std_errors = cluster_sums.groupBy(*group_cols).agg(
        F.expr("sqrt(sum(u * u)) AS std_error")
    )

    def mask_by_side(side: str, column: str) -> Column:
        return F.when(F.col("is_above") == (side == "above"), F.col(column))

    sides = "below", "above"
    has_enough_data = F.count_if(F.col("variety") >= min_distinct) == len(sides)
    cutoff_stats = fits.groupBy(*group_cols).agg(
        *(count_sum(mask_by_side(side, "n")).alias(f"n_{side}") for side in sides),
        *(
            F.when(has_enough_data, F.max(mask_by_side(side, "at_cut"))).alias(
                f"y_{side}"
            )
            for side in sides
        ),
    )
    jump = F.col("y_above") - F.col("y_below")
    std_error = F.when(jump.isNotNull(), F.col("std_error"))
    return cutoff_stats.join(std_errors, list(group_cols)).select(
        *cutoff_stats.columns, jump.alias("jump"), std_error.alias("std_error")
    )


def _compute_call_positions(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute each caller's call-weighted percentile among peers for all snapshots but the last."""
    callers = (
        segment_window_sums(warehouse, period.sundays, trailing("n_calls", "n_reg"))
        .filter((F.col("n_calls") > 0) & (F.col("snapshot_date") < period.last_sunday))
        .select(
            *RANK_KEY,
            "n_calls",
            "n_reg",
            truncated_ratio("n_reg", "n_calls").alias("rate"),
        )
    )
    order_by = ranking_by("rank_calls", "rate").order
    return (
        with_running_totals(materialize(callers), PEER_GROUP_KEY, order_by, ["n_calls"])
        .filter("4 * n_calls <= total_n_calls")
        .selectExpr(
            *RANK_KEY, "(running_n_calls - n_calls / 2) / total_n_calls AS position"
        )
    )
