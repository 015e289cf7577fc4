"""Arm assignment and evaluation for randomised trials of call allocation strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.allocation.feedback import ARMS
from dialrank.config import LIVE_SEGMENTS, UNRANKED, Period
from dialrank.estimates.permutation import DRAWS, run_permutation_test
from dialrank.functions.dates import period_start
from dialrank.functions.measures import money_sum, sum_measures, zero_if_null
from dialrank.operators.groups import with_group_totals, with_running_totals
from dialrank.sources.checking import read_parquet
from dialrank.sources.exports import write_dataset
from dialrank.sources.schemas import DATE, INT, LONG, TEXT, schema
from dialrank.sources.scratch import materialize, temporary_scratch

ASSIGNMENT_SCHEMA = schema(
    period_start=DATE,
    rep_id=LONG,
    segment=TEXT,
    rank_calls=INT,
    prior_calls=LONG,
    arm=TEXT,
)

_EXPERIMENT, _CONTROL = ARMS
_TRIAL_KEY = ["period_start", "segment"]
_STRATUM_KEY = [*_TRIAL_KEY, "rank_calls"]


@dataclass(frozen=True)
class TrialCalendar:
    """Consecutive trial periods of ``days`` days, aligned so that one starts on ``anchor``."""

    anchor: date = Period.first_sunday
    days: int = 14

    def start_of(self, date_col: str) -> Column:
        return period_start(date_col, self.anchor, self.days)


def assign_arms(
    kpi: DataFrame,
    seed: int,
    segments: Sequence[str] = LIVE_SEGMENTS,
    calendar: TrialCalendar = TrialCalendar(),
) -> DataFrame:
    """Assign reps with calls in the previous period to trial arms by stratified randomisation.

    A rep's stratum is the segment and call rank with most of those calls, with ties broken by the
    order of ``segments``, then by lower rank. Within a stratum, reps are sorted by a hash of seed,
    trial and rep and assigned to alternating arms, so arm sizes differ by at most one. The lowest
    hash determines the starting arm. No data from the trial period itself is used.

    The result follows ``ASSIGNMENT_SCHEMA``.
    """
    prior_calls = (
        kpi.filter(F.col("segment").isin(*segments))
        .groupBy(
            F.date_add(calendar.start_of("activity_date"), calendar.days).alias(
                "period_start"
            ),
            "rep_id",
            "segment",
            F.coalesce("rank_calls", F.lit(UNRANKED)).alias("rank_calls"),
        )
        .agg(*sum_measures("calls"))
    )
    segment_priority = F.array_position(
        F.lit(list(segments)).cast("array<string>"), F.col("segment")
    )
    primary_stratum = F.min(
        F.struct(-F.col("calls"), segment_priority, "rank_calls", "segment")
    )
    rep_hash = F.sha2(F.concat_ws(":", F.lit(str(seed)), "period_start", "rep_id"), 256)
    reps = (
        prior_calls.groupBy("period_start", "rep_id")
        .agg(primary_stratum.alias("main"), F.sum("calls").alias("prior_calls"))
        .filter("prior_calls > 0")
        .select(
            "*",
            "main.segment",
            "main.rank_calls",
            rep_hash.alias("draw"),
            F.lit(1).alias("reps"),
        )
    )
    reps = with_group_totals(
        reps.drop("main"), _STRATUM_KEY, {"lowest_draw": F.min("draw")}
    )
    assignment_index = F.col("running_reps") + F.conv(
        F.substring("lowest_draw", -1, 1), 16, 10
    ).cast("int")
    return (
        with_running_totals(reps, _STRATUM_KEY, ["draw"], ["reps"])
        .withColumn(
            "arm", F.when(assignment_index % 2 == 1, _EXPERIMENT).otherwise(_CONTROL)
        )
        .select(ASSIGNMENT_SCHEMA.names)
    )


def write_assignment(
    kpi: DataFrame,
    path: str,
    seed: int,
    segments: Sequence[str] = LIVE_SEGMENTS,
    calendar: TrialCalendar = TrialCalendar(),
) -> None:
    """Overwrite the table at ``path`` with the result of ``assign_arms``."""
    with temporary_scratch():
        write_dataset(assign_arms(kpi, seed, segments, calendar), path)


def read_assignment(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, ASSIGNMENT_SCHEMA, "trial assignment")


def evaluate_trials(
    kpi: DataFrame,
    assignment: DataFrame,
    calendar: TrialCalendar = TrialCalendar(),
    draws: int = DRAWS,
) -> DataFrame:
    """Return arm sizes, revenue and permutation test results per completed trial and segment.

    ``assignment`` must have one row per ``period_start`` and ``rep_id``, with ``segment``,
    ``rank_calls`` and ``arm``. A rep's outcome is their booked revenue in that segment during the
    trial. Reps with no revenue count as 0, since excluding them could bias the comparison. The
    ``run_permutation_test`` columns are null if no stratum contains both arms.
    """
    _validate_assignment(assignment, calendar)
    revenue = kpi.groupBy(
        calendar.start_of("activity_date").alias("period_start"), "segment", "rep_id"
    ).agg(money_sum("stat_revenue").alias("outcome"))
    period_end = F.date_add("period_start", calendar.days - 1)
    is_treated = F.col("arm") == _EXPERIMENT
    reps = materialize(
        assignment.filter(period_end <= kpi.agg(F.max("activity_date")).scalar())
        .select(*_STRATUM_KEY, "rep_id", "arm", is_treated.alias("is_treated"))
        .join(revenue, [*_TRIAL_KEY, "rep_id"], "left")
        .withColumn("outcome", zero_if_null("outcome"))
    )
    outcome_by_arm = {
        arm: F.when(F.col("arm") == arm, F.col("outcome")) for arm in ARMS
    }
    arm_totals = reps.groupBy(*_TRIAL_KEY).agg(
        *(
            F.count(outcome).alias(f"{arm}_reps")
            for arm, outcome in outcome_by_arm.items()
        ),
        *(
            money_sum(outcome).alias(f"{arm}_revenue")
            for arm, outcome in outcome_by_arm.items()
        ),
    )
    test_results = run_permutation_test(
        reps, _TRIAL_KEY, ["rank_calls"], "rep_id", draws
    )
    return arm_totals.join(test_results, _TRIAL_KEY, "left")


def _validate_assignment(assignment: DataFrame, calendar: TrialCalendar) -> None:
    """Raise ``ValueError`` for incomplete or duplicate assignments, or invalid trial start dates.

    A manually created table could otherwise produce plausible but incorrect results.
    """
    is_complete = (
        F.isnotnull("rep_id") & F.isnotnull("segment") & F.col("arm").isin(*ARMS)
    )
    is_valid_start = calendar.start_of("period_start") == F.col("period_start")
    error_reason = (
        F.when(
            ~F.bool_and(is_complete.eqNullSafe(True)),
            "lacks a rep, a segment or a known arm",
        )
        .when(~is_valid_start.eqNullSafe(True), "is for a day on which no trial starts")
        .when(F.count("*") > 1, "is given more than once")
    )
    reps = assignment.groupBy("period_start", "rep_id").agg(error_reason.alias("fault"))
    if invalid_row := reps.filter("fault IS NOT NULL").first():
        raise ValueError(
            f"the arm of rep {invalid_row.rep_id} from {invalid_row.period_start} {invalid_row.fault}"
        )
