"""70/20/10 allocation buckets: exploit (proven reps), develop (promising reps), explore (others)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import (
    HIGH_CONFIDENCE,
    MEDIUM_CONFIDENCE,
    OTHER_SEGMENT,
    UNRANKED,
    UPPER_RANKS,
    WEAKEST,
    Period,
    SampleThreshold,
)
from dialrank.functions.exact import to_exact_fraction
from dialrank.functions.labels import HIGH, meets_threshold
from dialrank.functions.measures import (
    MONEY,
    clip_at_zero,
    count_sum,
    percent,
    ratio,
    sum_measures,
)
from dialrank.kpi.view import keyed_kpi_view
from dialrank.operators.groups import with_group_totals
from dialrank.operators.joins import fan_out
from dialrank.ranking.history import RANK_KEY
from dialrank.reports.rows import report_rows
from dialrank.reports.scorecard import revenue_ratio_to_baseline, scorecard
from dialrank.sources.warehouse import Warehouse

EXPLOIT = "exploit"
DEVELOP = "develop"
EXPLORE = "explore"
TARGET_SHARES = {EXPLOIT: 70, DEVELOP: 20, EXPLORE: 10}

# The sums that revenue lift is derived from, used to evaluate lift thresholds with exact arithmetic.
LIFT_SUMS = ("revenue", "baseline_revenue", "baseline_calls")


def _is_explore() -> Column:
    return F.col("rank_calls").isin(WEAKEST, UNRANKED) | (F.col("is_new_hire") == 1)


def is_proven() -> Column:
    """Check whether a ranked scorecard row is R3 or R4 with high confidence and positive revenue lift."""
    is_upper_rank = F.col("rank_calls").isin(*UPPER_RANKS)
    is_high_confidence = F.col("confidence") == HIGH
    return (
        is_upper_rank
        & is_high_confidence
        & (revenue_ratio_to_baseline() > to_exact_fraction(100))
    ).eqNullSafe(True)


def find_exposure_shortfalls(
    ranks: DataFrame, threshold: SampleThreshold = MEDIUM_CONFIDENCE
) -> DataFrame:
    """Return the rank rows with too little volume for a reliable next rank, with their shortfalls.

    The contact threshold applies to all reps; the call threshold applies only to explore reps.
    """
    calls_short = F.when(
        _is_explore(), clip_at_zero(threshold.calls - F.col("n_calls"))
    ).otherwise(0)
    shortfalls = ranks.select(
        *RANK_KEY,
        _is_explore().alias("is_explore"),
        "n_calls",
        "n_contacted",
        calls_short.alias("calls_short"),
        clip_at_zero(threshold.contacted - F.col("n_contacted")).alias(
            "contacts_short"
        ),
    )
    return shortfalls.filter("calls_short > 0 OR contacts_short > 0")


def assign_buckets(
    warehouse: Warehouse, period: Period, totals: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Assign a bucket to each rep ranked on the period's last Sunday, per high-confidence segment.

    Uses the rank for the language in which the rep has the most calls. ``n_contacted`` is summed
    across all languages for that Sunday's ranking window.
    """
    call_ranks = ranks.withColumn("rank_contacted", F.lit(None).cast("int"))
    view = keyed_kpi_view(warehouse, period, totals, call_ranks)
    view = view.withColumn("segment", F.col("segment_key"))
    scores = (
        scorecard(report_rows(view.filter(F.col("segment_key") != OTHER_SEGMENT)))
        .filter(meets_threshold(HIGH_CONFIDENCE, "segment_calls", "segment_contacted"))
        .withColumnRenamed("segment", "segment_key")
    )
    main_language_columns = ["language_id", "rank_calls", "is_new_hire"]
    calls_desc_key = F.struct(-F.col("n_calls"), *main_language_columns)
    current_ranks = (
        ranks.filter(F.col("snapshot_date") == period.last_sunday)
        .groupBy("segment_key", "rep_id")
        .agg(F.min(calls_desc_key).alias("main"), *sum_measures("n_contacted"))
        .select(
            "segment_key",
            "rep_id",
            *(f"main.{column}" for column in main_language_columns),
            "n_contacted",
        )
    )
    bucket = (
        F.when(_is_explore(), EXPLORE).when(is_proven(), EXPLOIT).otherwise(DEVELOP)
    )
    return current_ranks.join(scores, ["segment_key", "rep_id"]).select(
        *current_ranks.columns,
        "calls",
        "confidence",
        "revenue_lift",
        bucket.alias("bucket_name"),
        *LIFT_SUMS,
    )


def build_bucket_plan(
    buckets: DataFrame, target_shares: Mapping[str, int] = TARGET_SHARES
) -> DataFrame:
    """Compare actual and target calls per segment and bucket. Empty buckets keep their targets."""
    bucket_filters = {name: F.col("bucket_name") == name for name in target_shares}
    segments = buckets.groupBy("segment_key").agg(
        count_sum("calls").alias("all_calls"),
        *(
            F.struct(
                F.count_if(in_bucket).alias("n_reps"),
                count_sum(F.when(in_bucket, F.col("calls"))).alias("calls"),
            ).alias(name)
            for name, in_bucket in bucket_filters.items()
        ),
    )
    variants = (
        {"bucket_name": name, "target_share": share, "actual": F.col(name)}
        for name, share in target_shares.items()
    )
    bucket_totals = fan_out(segments, variants)
    target_calls = (
        F.col("all_calls").cast("decimal(20,0)") * F.col("target_share") / 100
    ).cast(MONEY)
    return bucket_totals.select(
        "segment_key",
        "bucket_name",
        "actual.n_reps",
        "actual.calls",
        percent("actual.calls", "all_calls").alias("actual_share"),
        "target_share",
        target_calls.alias("target_calls"),
        (target_calls - F.col("actual.calls")).cast(MONEY).alias("calls_to_move"),
    )


def compute_contact_quotas(
    buckets: DataFrame,
    target_shares: Mapping[str, int] = TARGET_SHARES,
    min_contacts: int = MEDIUM_CONFIDENCE.contacted,
) -> DataFrame:
    """Compute each rep's contact quota for the next window, assuming unchanged segment volume.

    Each bucket gets its target share; an empty bucket's share stays unallocated. Each rep gets
    ``min_contacts``, and the remainder is split in proportion to previous contacts. If the share
    cannot cover that minimum, or the bucket had no contacts, it is split equally among the reps.
    """
    with_budget = with_group_totals(
        buckets, ["segment_key"], {"budget": F.sum("n_contacted")}
    )
    bucket_aggs = {"n_reps": F.count("*"), "had": F.sum("n_contacted")}
    share_map = F.create_map(
        *(F.lit(value) for entry in target_shares.items() for value in entry)
    )
    decimal_budget = F.col("budget").cast("decimal(20,0)")
    bucket_contacts = (decimal_budget * share_map[F.col("bucket_name")] / 100).cast(
        MONEY
    )
    remainder = bucket_contacts - min_contacts * F.col("n_reps")
    weighted_quota = F.when(
        remainder >= 0, min_contacts + remainder * ratio("n_contacted", "had")
    )
    return with_group_totals(
        with_budget, ["segment_key", "bucket_name"], bucket_aggs
    ).select(
        "segment_key",
        "rep_id",
        "bucket_name",
        "n_contacted",
        bucket_contacts.alias("bucket_contacts"),
        (remainder >= 0).alias("floor_met"),
        F.coalesce(weighted_quota, ratio(bucket_contacts, "n_reps")).alias(
            "target_contacts"
        ),
    )
