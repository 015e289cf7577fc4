"""Convert allocation diagnostics into human-readable findings and advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.allocation.gaps import OVER_ALLOCATED, UNDER_ALLOCATED, with_call_gap
from dialrank.allocation.ranks import CallShift, estimate_uplift, check_rank_validity
from dialrank.allocation.reps import find_opportunities
from dialrank.allocation.shifts import SHIFT, assess_shift_readiness
from dialrank.functions.labels import (
    HIGH,
    MEDIUM,
    Pseudonymizer,
    confidence_tier,
    rank_label,
)
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.reports.rows import aggregate_by_call_rank, pre_aggregate
from dialrank.reports.scorecard import select_top_and_bottom_reps, scorecard
from dialrank.reports.summary import compute_rank_totals
from dialrank.sources.scratch import materialize

ACT, WATCH, INFO = "act", "watch", "info"

# Display order of the findings within a segment.
TOPICS = (
    "sample",
    "rank_validity",
    "under_allocated",
    "over_allocated",
    "uplift",
    "best_rep",
    "high_potential",
    "over_exposed",
)

_SMALL_SAMPLE_ADVICE = "Hold the present allocation until the sample is larger."
_UNVALIDATED_RANKS_ADVICE = (
    "Hold the ranks' shares until the ranks are proven to predict revenue here."
)
_REALLOCATION_TOPICS = ("under_allocated", "over_allocated", "uplift")
_TRIAL_POINTS = 10


def build_findings(
    report_rows: DataFrame, pseudonymizer: Pseudonymizer = Pseudonymizer()
) -> DataFrame:
    """Build at most one finding per segment and topic, with a metric, a description and advice.

    Reallocation advice is suppressed when the segment's sample is too small. Advice to reallocate
    between ranks is also suppressed when the ranks are not validated. Reps are pseudonymized, so
    the result can be published.
    """
    rep_totals = materialize(pre_aggregate(report_rows))
    rank_totals = materialize(pre_aggregate(rep_totals, ["segment"]))
    scores = scorecard(rep_totals, pseudonymizer)
    segments = rank_totals.groupBy("segment").agg(
        *sum_measures("calls", "contacted", "revenue")
    )
    segments = segments.withColumn("confidence", confidence_tier())
    findings = union_by_name(
        [
            _sample_size_findings(segments),
            _rank_validity_findings(rank_totals),
            _largest_gap_findings(rank_totals),
            _uplift_findings(rank_totals),
            _best_rep_findings(scores),
            _misallocated_rep_findings(scores),
        ]
    )
    uses_unvalidated_ranks = F.col("topic").isin(*_REALLOCATION_TOPICS) & (
        F.col("decision") != SHIFT
    )
    hold_advice = F.when(F.col("confidence") != HIGH, _SMALL_SAMPLE_ADVICE).when(
        uses_unvalidated_ranks, _UNVALIDATED_RANKS_ADVICE
    )
    is_suppressed = (F.col("severity") == ACT) & hold_advice.isNotNull()
    segment_readiness = segments.join(
        assess_shift_readiness(rank_totals), "segment", "left"
    )
    topic_position = F.array_position(F.lit(list(TOPICS)), F.col("topic"))
    topic_order_window = Window.partitionBy("segment").orderBy(topic_position)
    return findings.join(
        segment_readiness.select("segment", "confidence", "decision"), "segment"
    ).select(
        "segment",
        F.row_number().over(topic_order_window).alias("place"),
        "topic",
        "confidence",
        F.when(is_suppressed, WATCH).otherwise(F.col("severity")).alias("severity"),
        "metric",
        "value",
        "finding",
        F.when(is_suppressed, hold_advice).otherwise(F.col("advice")).alias("advice"),
    )


def _build_finding(
    df: DataFrame, value: Column, **text_fields: Column | str
) -> DataFrame:
    text_columns = (F.lit(text).alias(name) for name, text in text_fields.items())
    return df.select("segment", value.cast("double").alias("value"), *text_columns)


def _sample_size_findings(segments: DataFrame) -> DataFrame:
    tier = F.col("confidence")
    return _build_finding(
        segments,
        topic="sample",
        severity=F.when(tier == HIGH, INFO).otherwise(WATCH),
        metric="calls",
        value=F.col("calls"),
        finding=F.format_string(
            "%,d calls reached %,d contacts and booked %,.0f in revenue.",
            "calls",
            "contacted",
            F.col("revenue").cast("double"),
        ),
        advice=F.when(tier == HIGH, "The sample is large enough to act on.")
        .when(tier == MEDIUM, "Read the findings as a direction only.")
        .otherwise("Draw no conclusions yet."),
    )


def _rank_validity_findings(rank_totals: DataFrame) -> DataFrame:
    validity = check_rank_validity(
        compute_rank_totals(rank_totals).filter("basis = 'calls'"), ["revenue_per_call"]
    )
    is_monotonic = F.col("is_monotonic")
    monotonic_message = F.format_string(
        "Revenue per call rises with rank, from %.2f to %.2f.", "r1", "r4"
    )
    non_monotonic_message = F.format_string(
        "Revenue per call does not rise steadily; %s leads.", "best_rank"
    )
    return _build_finding(
        validity.filter("best_rank IS NOT NULL"),
        topic="rank_validity",
        severity=F.when(is_monotonic, INFO).otherwise(WATCH),
        metric="top_multiple",
        value=F.col("top_multiple"),
        finding=F.when(is_monotonic, monotonic_message).otherwise(
            non_monotonic_message
        ),
        advice=F.when(
            is_monotonic, "The ranks are a sound guide for allocating calls."
        ).otherwise(
            "Find out why before allocating by rank; ranking by price band may help."
        ),
    )


def _largest_gap_findings(rank_totals: DataFrame) -> DataFrame:
    gaps = with_call_gap(
        aggregate_by_call_rank(rank_totals, ["calls", "revenue"]), ["segment"]
    )
    verdict_window = Window.partitionBy("segment", "verdict")
    gap_order_window = verdict_window.orderBy(F.abs("call_gap").desc(), "rank_calls")
    largest_gaps = (
        gaps.filter(F.col("verdict").isin(UNDER_ALLOCATED, OVER_ALLOCATED))
        .withColumn("place", F.row_number().over(gap_order_window))
        .filter("place = 1")
    )
    rank = rank_label("rank_calls")
    direction = F.when(F.col("verdict") == UNDER_ALLOCATED, "more").otherwise("fewer")
    return _build_finding(
        largest_gaps,
        topic=F.col("verdict"),
        severity=ACT,
        metric="call_gap",
        value=F.col("call_gap"),
        finding=F.format_string(
            "%s gets %.1f%% of the calls and earns %.1f%% of the revenue.",
            rank,
            "call_share",
            "revenue_share",
        ),
        advice=F.format_string("Give %s %s calls.", rank, direction),
    )


def _uplift_findings(rank_totals: DataFrame) -> DataFrame:
    has_positive_uplift = F.col("uplift") > 0
    return _build_finding(
        estimate_uplift(rank_totals, {"trial": CallShift(percentage=_TRIAL_POINTS)}),
        topic="uplift",
        severity=F.when(has_positive_uplift, ACT).otherwise(WATCH),
        metric="uplift",
        value=F.col("uplift"),
        finding=F.format_string(
            "Moving %,.0f calls from R1 to R4 would change revenue by %+,.0f at today's rates.",
            "calls_moved",
            "uplift",
        ),
        advice=F.when(
            has_positive_uplift,
            "Try the move on an experiment group for two rank cycles.",
        ).otherwise("Do not move calls from R1 to R4."),
    )


def _best_rep_findings(scores: DataFrame) -> DataFrame:
    return _build_finding(
        select_top_and_bottom_reps(scores, k=1).filter(
            "list_name = 'best' AND revenue_per_call > 0"
        ),
        topic="best_rep",
        severity=INFO,
        metric="revenue_per_call",
        value=F.col("revenue_per_call"),
        finding=F.format_string(
            "%s leads the proven reps with %.2f per call over %,d calls.",
            "rep",
            "revenue_per_call",
            "calls",
        ),
        advice="Make this rep the first choice for redirected calls.",
    )


def _misallocated_rep_findings(scores: DataFrame) -> DataFrame:
    n_reps = F.count("*").alias("n_reps")
    counts = find_opportunities(scores).groupBy("segment", "opportunity").agg(n_reps)
    is_high_potential = F.col("opportunity") == "high_potential"
    description = F.when(
        is_high_potential, "well above the baseline on fewer calls than most"
    ).otherwise("well below the baseline on more calls than most")
    return _build_finding(
        counts,
        topic=F.col("opportunity"),
        severity=ACT,
        metric="n_reps",
        value=F.col("n_reps"),
        finding=F.format_string("Proven reps who earn %s: %,d.", description, "n_reps"),
        advice=F.when(is_high_potential, "Give them more calls.").otherwise(
            "Coach them or cut their calls."
        ),
    )
