"""Named allocation queries. Each takes a SparkSession and the folder containing the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialrank.allocation import buckets, gaps, ranks, reps, shifts, trials
from dialrank.allocation.advice import build_findings
from dialrank.allocation.feedback import compute_rank_feedback
from dialrank.allocation.joint import AllocationRules, JointPlan
from dialrank.allocation.targets import compute_call_targets
from dialrank.allocation.yields import decompose_yield_gap
from dialrank.config import DEFAULT_PERIOD, LIVE_SEGMENTS, Period
from dialrank.kpi.activity import DailyActivity
from dialrank.ranking.history import caller_ranks, segment_ranks
from dialrank.reports.rows import report_rows
from dialrank.reports.scorecard import scorecard
from dialrank.reports.summary import compute_rank_totals
from dialrank.sources.exports import read_kpi_input
from dialrank.sources.scratch import new_scratch_folder
from dialrank.sources.warehouse import Warehouse


def allocation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ranks whose revenue share is well above or below their call share."""
    return gaps.compute_rank_gaps(
        compute_rank_totals(report_rows(read_kpi_input(spark, folder)))
    )


def weekly_allocation_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the allocation gap per week, with the duration of each alert."""
    return gaps.compute_weekly_gaps(report_rows(read_kpi_input(spark, folder)))


def segment_shift_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Assess which segments are ready to reallocate calls by rank, and prioritize them."""
    return shifts.assess_shift_readiness(report_rows(read_kpi_input(spark, folder)))


def proven_rep_call_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Plan per-rep call transfers from weak ranks to proven reps, with weekly and annual value."""
    return shifts.plan_call_transfers(read_kpi_input(spark, folder))


def rank_shift_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the next change in call volume for each rank and estimate its revenue impact."""
    return shifts.build_shift_plan(report_rows(read_kpi_input(spark, folder)))


def rank_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether efficiency increases monotonically from the weakest rank to the strongest."""
    return ranks.check_rank_validity(
        compute_rank_totals(report_rows(read_kpi_input(spark, folder)))
    )


def reallocation_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue uplift of moving calls from the weakest rank to the strongest."""
    return ranks.estimate_uplift(report_rows(read_kpi_input(spark, folder)))


def rank_share_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Check each call rank's share of segment calls against the 5% floor and the 40% cap."""
    return ranks.check_share_limits(report_rows(read_kpi_input(spark, folder)))


def adjacent_rank_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Test adjacent ranks for statistically significant differences in conversion."""
    return ranks.compare_adjacent_ranks(report_rows(read_kpi_input(spark, folder)))


def rep_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-performing reps with few calls and low-performing reps with many."""
    return reps.find_opportunities(
        scorecard(report_rows(read_kpi_input(spark, folder)))
    )


def rep_share_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Check each rep's share of segment calls against the 15% cap."""
    return reps.check_share_cap(scorecard(report_rows(read_kpi_input(spark, folder))))


def call_redirect_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each main segment's bottom five reps with the reps who should receive their calls."""
    return reps.match_redirect_pairs(report_rows(read_kpi_input(spark, folder)))


def rep_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find reps with a zero-revenue streak of at least 1,000 calls."""
    return reps.find_zero_revenue_streaks(report_rows(read_kpi_input(spark, folder)))


def capped_call_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-rep call targets proportional to revenue, subject to a floor and a cap."""
    return compute_call_targets(report_rows(read_kpi_input(spark, folder)))


def headline_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's key findings and advice as human-readable text."""
    return build_findings(report_rows(read_kpi_input(spark, folder)))


def rep_exposure_floors(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find reps with too little volume in their ranking window for a reliable next rank."""
    weekly_ranks = segment_ranks(
        Warehouse.from_parquet(spark, folder), period.sundays, ["calls"]
    )
    return buckets.find_exposure_shortfalls(weekly_ranks)


def allocation_buckets(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Assign each currently ranked rep to the exploit, develop or explore bucket."""
    return _load_bucket_assignments(spark, folder, period).drop(
        "n_contacted", *buckets.LIFT_SUMS
    )


def rep_contact_quotas(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute per-rep 70/20/10 contact quotas for the next ten weeks, flagging unmet 30-contact floors."""
    return buckets.compute_contact_quotas(
        _load_bucket_assignments(spark, folder, period)
    )


def allocation_plan(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute how many calls must move between buckets to reach the 70/20/10 split."""
    return buckets.build_bucket_plan(allocation_buckets(spark, folder, period))


def joint_call_allocation(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    rules: AllocationRules = AllocationRules(),
) -> DataFrame:
    """Compute per-rep call targets that jointly satisfy 70/20/10, the rank limits and the rep cap."""
    return (
        JointPlan(_load_bucket_assignments(spark, folder, period), rules)
        .targets()
        .drop("share_miss")
    )


def closest_call_allocation(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    rules: AllocationRules = AllocationRules(flexible_shares=True),
) -> DataFrame:
    """Compute call targets that satisfy all floors and caps with minimal deviation from 70/20/10."""
    return JointPlan(_load_bucket_assignments(spark, folder, period), rules).targets()


def joint_allocation_limits(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    rules: AllocationRules = AllocationRules(),
) -> DataFrame:
    """List the constraints that determine each segment's joint plan or make it infeasible."""
    return JointPlan(_load_bucket_assignments(spark, folder, period), rules).limits()


def trial_arm_assignment(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    seed: int = 7,
    segments: Sequence[str] = LIVE_SEGMENTS,
) -> DataFrame:
    """Randomize and save each two-week trial's arm assignments, stratified by segment and rank."""
    target = target or new_scratch_folder(spark, "trial-arms")
    trials.write_assignment(read_kpi_input(spark, folder), target, seed, segments)
    return trials.read_assignment(spark, target)


def trial_significance(
    spark: SparkSession, folder: str, assignment: DataFrame | None = None
) -> DataFrame:
    """Compute the experiment arm's revenue lift and its statistical significance for each trial."""
    if assignment is None:
        assignment = trial_arm_assignment(spark, folder)
    return trials.evaluate_trials(read_kpi_input(spark, folder), assignment)


def feedback_audit(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each week's call share with the prior week's rank to detect feedback loops."""
    warehouse = Warehouse.from_parquet(spark, folder)
    activity = DailyActivity(warehouse, period)
    return compute_rank_feedback(
        warehouse, period, activity.totals(), activity.segment_ranks(["calls"])
    )


def rank_yield_gap_causes(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each rank's revenue-per-contact gap into conversion, course mix and price effects."""
    warehouse = Warehouse.from_parquet(spark, folder)
    return decompose_yield_gap(
        warehouse, period, caller_ranks(warehouse, period.sundays)
    )


def _load_bucket_assignments(
    spark: SparkSession, folder: str, period: Period
) -> DataFrame:
    warehouse = Warehouse.from_parquet(spark, folder)
    activity = DailyActivity(warehouse, period)
    weekly_ranks = activity.segment_ranks(["calls"])
    return buckets.assign_buckets(warehouse, period, activity.totals(), weekly_ranks)
