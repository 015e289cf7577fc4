"""Alternative ranking methods, each addressing a limitation of the standard rank."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import BASES, UNRANKED, SampleThreshold
from dialrank.functions.exact import ratio_sort_key, truncated_ratio
from dialrank.functions.labels import meets_threshold
from dialrank.functions.measures import money_sum, ratio
from dialrank.operators.groups import with_group_totals
from dialrank.ranking.counts import COUNTS, trailing, activity_window_sums
from dialrank.ranking.history import (
    PEER_GROUP_KEY,
    RANK_KEY,
    ranking_by,
    segment_courses,
    segment_window_sums,
    with_conversion_ranks,
)
from dialrank.sources.scratch import materialize
from dialrank.sources.warehouse import Warehouse

VOLUME_FLOOR = SampleThreshold(calls=100, contacted=20)

# Round blended scores to this many decimals so floating-point error cannot affect the sort order.
_SCORE_DECIMALS = 9


def with_volume_floor(
    ranks: DataFrame, threshold: SampleThreshold = VOLUME_FLOOR
) -> DataFrame:
    """Suppress both ranks for reps below ``threshold``, keeping the originals as ``raw_rank_*``.

    The threshold is applied after quartiles are assigned, so other reps' ranks are unaffected.
    """
    below_floor = ~meets_threshold(threshold, "n_calls", "n_contacted")
    rank_columns = [f"rank_{basis}" for basis in BASES]
    return ranks.select(
        *RANK_KEY,
        "n_calls",
        "n_contacted",
        below_floor.alias("below_floor"),
        *(F.col(rank).alias(f"raw_{rank}") for rank in rank_columns),
        *(
            F.when(below_floor, UNRANKED).otherwise(F.col(rank)).alias(rank)
            for rank in rank_columns
        ),
    )


def revenue_ranks(warehouse: Warehouse, sundays: Sequence[date]) -> DataFrame:
    """Rank by booked revenue per call, alongside the call rank, which ignores order value."""
    counts = segment_window_sums(warehouse, sundays, trailing(*COUNTS, "revenue"))
    rates_df = counts.withColumn(
        "revenue_per_call", truncated_ratio("revenue", "n_calls", 28)
    )
    revenue_ranking = ranking_by("rank_revenue", "revenue_per_call")
    ranked = with_conversion_ranks(
        rates_df, PEER_GROUP_KEY, ["calls"], [revenue_ranking]
    )
    return ranked.select(
        *RANK_KEY,
        "n_calls",
        "n_reg",
        "revenue",
        "revenue_per_call",
        "rank_calls",
        "rank_revenue",
    )


def blended_ranks(
    warehouse: Warehouse,
    sundays: Sequence[date],
    order_weight: float = 0.5,
    revenue_weight: float = 0.5,
) -> DataFrame:
    """Rank by a weighted blend of orders and revenue per call, each normalised by the peer rate."""
    counts = segment_window_sums(warehouse, sundays, trailing(*COUNTS, "revenue"))
    totals = {
        f"peer_{measure}": F.sum(measure) for measure in ("n_calls", "n_reg", "revenue")
    }
    score = (
        _peer_rate_index("n_reg") * order_weight
        + _peer_rate_index("revenue") * revenue_weight
    )
    scored = (
        with_group_totals(counts, PEER_GROUP_KEY, totals)
        .withColumn("blended_score", score)
        .withColumn("rounded_score", F.round("blended_score", _SCORE_DECIMALS))
    )
    blended_ranking = ranking_by("rank_blended", "rounded_score")
    ranked = with_conversion_ranks(scored, PEER_GROUP_KEY, ["calls"], [blended_ranking])
    return ranked.select(*RANK_KEY, "blended_score", "rank_calls", "rank_blended")


def _peer_rate_index(measure: str) -> Column:
    """Return the rep's per-call rate for ``measure`` divided by the peer group's rate.

    Returns 0 if the rep has no calls or the peer rate is not positive.
    """
    is_comparable = (F.col("n_calls") > 0) & (F.col(f"peer_{measure}") > 0)
    rep_rate = ratio(measure, "n_calls")
    peer_rate = ratio(f"peer_{measure}", "peer_n_calls")
    return F.when(is_comparable, ratio(rep_rate, peer_rate)).otherwise(0.0)


def price_bands(warehouse: Warehouse) -> DataFrame:
    """Assign each course in the named segments a price band: ``high``, ``low`` or ``unpriced``.

    A course's price is the mean of its positive booked revenues. The band is ``high`` if that price
    exceeds the segment mean.
    """
    sales = (
        warehouse["fact_orders"]
        .filter("stat_revenue > 0")
        .groupBy("semester_key")
        .agg(money_sum("stat_revenue").alias("takings"), F.count("*").alias("n_sales"))
    )
    segment_window = Window.partitionBy("segment_key")
    course_price = ratio_sort_key("takings", "n_sales")
    band = F.when(
        course_price > ratio_sort_key("all_takings", "all_sales"), "high"
    ).otherwise("low")
    return (
        segment_courses(warehouse)
        .join(sales, "semester_key", "left")
        .withColumn("all_takings", F.sum("takings").over(segment_window))
        .withColumn("all_sales", F.sum("n_sales").over(segment_window))
        .select(
            "semester_key",
            "segment_key",
            F.when(F.col("n_sales").isNull(), "unpriced")
            .otherwise(band)
            .alias("price_band"),
        )
    )


def price_band_ranks(warehouse: Warehouse, sundays: Sequence[date]) -> DataFrame:
    """Compute the call rank per price band, so reps are compared on similarly priced courses."""
    courses = materialize(price_bands(warehouse))
    counts = activity_window_sums(
        warehouse, sundays, trailing("n_calls", "n_reg"), courses
    )
    ranked = with_conversion_ranks(counts, [*PEER_GROUP_KEY, "price_band"], ["calls"])
    return ranked.select(*RANK_KEY, "price_band", "n_calls", "n_reg", "rank_calls")
