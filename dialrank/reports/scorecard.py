"""Rep performance scorecards by segment, and leaderboards of the top and bottom reps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import MEDIUM_CONFIDENCE
from dialrank.functions.exact import Quotient, ratio_sort_key
from dialrank.functions.labels import (
    HIGH,
    MEDIUM,
    Pseudonymizer,
    confidence_tier,
    is_allowed,
    is_ranked,
)
from dialrank.functions.measures import (
    lift,
    measure_sum,
    percent,
    rate_columns,
    ratio,
    round_half_even,
    sum_measures,
)
from dialrank.operators.groups import top_per_group, with_group_totals
from dialrank.operators.joins import fan_out
from dialrank.reports.rows import RANK_COLUMNS

_SUM_COLUMNS = ("calls", "contacted", "orders", "acquisitions", "revenue")
_MEAN_RANK_COLUMNS = ("avg_rank_calls", "avg_rank_contacted")
_RATE_COLUMNS = (
    "revenue_per_call",
    "revenue_per_contact",
    "orders_per_100_calls",
    "orders_per_100_contacts",
    "acq_per_100_calls",
)
_COMPARISON_COLUMNS = (
    "baseline_revenue_per_call",
    "baseline_orders_per_100_calls",
    "revenue_lift",
    "order_lift",
)
_BASELINE_SUM_COLUMNS = ("calls", "orders", "revenue")
_PUBLISHED_DECIMALS = 3

SCORECARD_COLUMNS = [
    "segment",
    "rep_id",
    "rep",
    *_SUM_COLUMNS,
    *_MEAN_RANK_COLUMNS,
    *_RATE_COLUMNS,
    "confidence",
    *_COMPARISON_COLUMNS,
]
PUBLISHED_COLUMNS = [column for column in SCORECARD_COLUMNS if column != "rep_id"]


def ranked_sum_exprs(has_call_rank: Column) -> list[Column]:
    """Return sums over call-ranked rows, the only rows that count toward the baseline."""
    return [
        measure_sum(name, has_call_rank).alias(f"ranked_{name}")
        for name in _BASELINE_SUM_COLUMNS
    ]


def compute_rep_efficiency(
    rows: DataFrame, pseudonyms: Pseudonymizer = Pseudonymizer()
) -> DataFrame:
    """Compute totals, mean ranks, rates and confidence per segment and rep from report rows."""
    reps_df = rows.groupBy("segment", "rep_id").agg(
        *sum_measures(*_SUM_COLUMNS),
        *(_mean_rank(rank).alias(f"avg_{rank}") for rank in RANK_COLUMNS),
        *ranked_sum_exprs(is_ranked("rank_calls")),
    )
    return reps_df.select(
        "*",
        pseudonyms.of("rep_id").alias("rep"),
        *rate_columns(*_RATE_COLUMNS),
        confidence_tier().alias("confidence"),
    )


def _mean_rank(rank_column: str) -> Column:
    """Average the rank over daily rows. Ignores nulls but includes -1, so it can fall below 1."""
    weight = F.when(F.isnotnull(rank_column), F.col("n_rows"))
    return ratio(F.sum(F.col(rank_column) * weight), F.sum(weight))


def _baseline_rates(column_prefix: str) -> dict[str, Column]:
    calls, orders, revenue = (
        f"{column_prefix}_{name}" for name in _BASELINE_SUM_COLUMNS
    )
    return {
        "baseline_revenue_per_call": ratio(revenue, calls),
        "baseline_orders_per_100_calls": percent(orders, calls),
    }


def compute_baselines(rows: DataFrame) -> DataFrame:
    """Compute the totals, rates and share of calls for each segment's call-ranked rows."""
    segments_df = rows.groupBy("segment").agg(
        *sum_measures("calls"), *ranked_sum_exprs(is_ranked("rank_calls"))
    )
    coverage = {"ranked_call_share": percent("ranked_calls", "calls")}
    return segments_df.withColumns(coverage | _baseline_rates("ranked"))


def with_baseline(reps_df: DataFrame) -> DataFrame:
    """Add the segment's baseline totals and rates, each rep's lift, and total segment volumes.

    The baseline covers call-ranked rows only. ``reps_df`` needs the ``ranked_sum_exprs`` columns.
    """
    totals = {
        f"baseline_{name}": F.sum(f"ranked_{name}") for name in _BASELINE_SUM_COLUMNS
    }
    totals |= {f"segment_{name}": F.sum(name) for name in ("calls", "contacted")}
    lifts = {
        "revenue_lift": lift(ratio("revenue", "calls"), "baseline_revenue_per_call"),
        "order_lift": lift(percent("orders", "calls"), "baseline_orders_per_100_calls"),
    }
    with_totals_df = with_group_totals(reps_df, ["segment"], totals)
    return with_totals_df.withColumns(_baseline_rates("baseline")).withColumns(lifts)


def scorecard(
    rows: DataFrame, pseudonyms: Pseudonymizer = Pseudonymizer()
) -> DataFrame:
    """Return one row per segment and rep with ``SCORECARD_COLUMNS`` and the baseline totals."""
    return with_baseline(compute_rep_efficiency(rows, pseudonyms))


def revenue_ratio_to_baseline() -> Quotient:
    """Return the ratio of a rep's revenue per call to the baseline, for exact lift comparisons."""
    return Quotient.of("revenue", "calls") / Quotient.of(
        "baseline_revenue", "baseline_calls"
    )


def to_published_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Prepare the scorecard for external use: drop rep ids and round metrics to three decimals."""
    metric_columns = (*_MEAN_RANK_COLUMNS, *_RATE_COLUMNS, *_COMPARISON_COLUMNS)
    rounded_df = scorecard_df.withColumns(
        {c: round_half_even(c, _PUBLISHED_DECIMALS) for c in metric_columns}
    )
    return rounded_df.select(PUBLISHED_COLUMNS)


def select_top_and_bottom_reps(reps_df: DataFrame, k: int = 3) -> DataFrame:
    """Select each segment's top and bottom ``k`` high-confidence reps by revenue per call."""
    candidates_df = fan_out(
        reps_df.filter(F.col("confidence") == HIGH),
        [
            {"list_name": "best", "direction": -1},
            {"list_name": "worst", "direction": 1},
        ],
    )
    sort_keys = [
        ratio_sort_key(F.col("revenue") * F.col("direction"), "calls"),
        "rep_id",
    ]
    return top_per_group(candidates_df, ["segment", "list_name"], sort_keys, k).select(
        "segment",
        "list_name",
        "place",
        "rep_id",
        "rep",
        "calls",
        "revenue_per_call",
        "avg_rank_calls",
    )


def select_top_by_order_rate(
    reps_df: DataFrame,
    k: int = 20,
    segments: Sequence[str] | None = None,
    min_calls: int = MEDIUM_CONFIDENCE.calls,
    confidences: Sequence[str] | None = (MEDIUM, HIGH),
) -> DataFrame:
    """Select the top ``k`` by order rate across ``segments``; a rep can appear once per segment."""
    eligible_df = reps_df.filter(
        is_allowed("segment", segments)
        & is_allowed("confidence", confidences)
        & (F.col("calls") >= max(min_calls, 1))
    )
    sort_keys = [F.desc("rate"), "rep_id", "segment"]
    with_rate_df = eligible_df.withColumn("rate", ratio_sort_key("orders", "calls"))
    top_df = with_rate_df.orderBy(*sort_keys).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "segment",
        "rep_id",
        "rep",
        "calls",
        "orders",
        "orders_per_100_calls",
        "confidence",
    )
