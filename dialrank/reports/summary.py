"""Grand totals and breakdowns by segment and rank, computed from ``report_rows`` output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.functions.labels import confidence_tier, rank_label
from dialrank.functions.measures import (
    SHARES,
    rate_columns,
    shares_within,
    sum_measures,
)
from dialrank.reports.rows import (
    MEASURES,
    RANK_COLUMNS,
    pre_aggregate,
    date_bounds,
    explode_by_rank_basis,
)

RANK_GROUP_KEYS = ["basis", "segment", "rank_label"]

RANK_RATES = (
    "revenue_per_call",
    "revenue_per_contact",
    "orders_per_100_calls",
    "orders_per_100_contacts",
    "acq_per_100_calls",
    "acq_per_100_contacts",
)
RANK_REPORT_COLUMNS = [*RANK_GROUP_KEYS, *MEASURES, "n_reps", *SHARES, *RANK_RATES]


def _count_distinct_reps() -> Column:
    return F.count_distinct("rep_id").alias("n_reps")


def compute_grand_totals(df: DataFrame) -> DataFrame:
    """Return one row with the six measure totals, the distinct rep count and the date range."""
    return df.agg(*sum_measures(*MEASURES), _count_distinct_reps(), *date_bounds())


def compute_segment_totals(df: DataFrame) -> DataFrame:
    """Sum the measures and count distinct reps per segment, including unranked rows."""
    return df.groupBy("segment").agg(*sum_measures(*MEASURES), _count_distinct_reps())


def compare_segments(df: DataFrame) -> DataFrame:
    """Extend ``compute_segment_totals`` with shares of the grand totals and a confidence tier."""
    shares = shares_within(
        [], "call_share", "contact_share", "order_share", "revenue_share"
    )
    return compute_segment_totals(df).select(
        "*", *shares, confidence_tier().alias("confidence")
    )


def compute_rank_totals(df: DataFrame) -> DataFrame:
    """Sum the measures by basis, segment and rank. Omitting rep counts avoids most shuffling."""
    return (
        explode_by_rank_basis(pre_aggregate(df, ["segment"]))
        .groupBy(*RANK_GROUP_KEYS)
        .agg(*sum_measures(*MEASURES))
    )


def build_rank_report(df: DataFrame) -> DataFrame:
    """Compute totals, rep counts, shares and rates per basis, segment and rank.

    Shares are relative to the segment's ranked total. A rep counts under every rank they held.
    """
    totals_df = (
        explode_by_rank_basis(pre_aggregate(df))
        .groupBy(*RANK_GROUP_KEYS)
        .agg(*sum_measures(*MEASURES), _count_distinct_reps())
    )
    return totals_df.select(
        "*", *shares_within(["basis", "segment"], *SHARES), *rate_columns(*RANK_RATES)
    )


def compute_rank_workload(df: DataFrame) -> DataFrame:
    """Compute calls per contact and per-call rates by rank. A null segment means all segments."""
    return (
        explode_by_rank_basis(pre_aggregate(df, ["segment"]))
        .groupingSets([RANK_GROUP_KEYS, ["basis", "rank_label"]], *RANK_GROUP_KEYS)
        .agg(*sum_measures("calls", "contacted", "orders", "revenue"))
        .select(
            *RANK_GROUP_KEYS,
            "calls",
            "contacted",
            *rate_columns(
                "calls_per_contact", "revenue_per_call", "orders_per_100_calls"
            ),
        )
    )


def compute_basis_agreement(df: DataFrame) -> DataFrame:
    """Compute volume and revenue rates per segment, call rank and contact rank."""
    rank_pairs_df = df.groupBy("segment", *RANK_COLUMNS).agg(
        *sum_measures("n_rows", "calls", "contacted", "orders", "revenue"),
        _count_distinct_reps(),
    )
    return rank_pairs_df.select(
        "segment",
        rank_label("rank_calls").alias("call_label"),
        rank_label("rank_contacted").alias("contact_label"),
        "n_rows",
        "n_reps",
        "calls",
        *shares_within(["segment"], "call_share"),
        *rate_columns("revenue_per_call", "revenue_per_contact", "revenue_per_order"),
    )
