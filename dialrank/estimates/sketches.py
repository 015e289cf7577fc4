"""Approximate distinct counts and quantiles using sketches that merge across tasks and weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import WINDOW_WEEKS
from dialrank.functions.measures import ratio, sum_measures
from dialrank.operators.quantiles import weighted_quantiles
from dialrank.operators.windows import Span, assign_snapshots, date_bucket_start
from dialrank.ranking.counts import trailing, activity_window_sums
from dialrank.reports.rows import aggregate_by_call_rank
from dialrank.sources.warehouse import Warehouse

# A theta sketch of 2**13 hashes is exact up to that many reps, and has a standard error of 1.1%
# above that. Unlike HyperLogLog, its merged estimate does not depend on input order.
_LOG_SKETCH_SIZE = 13

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def build_caller_sketches(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Build a call count and a theta sketch of rep ids per date bucket, category and language.

    Each week has two buckets (``stretch``): Sunday, and Monday to Saturday. These can be merged
    into either a range of whole weeks or a trailing window that ends on a Sunday. Calls are
    pre-aggregated by rep, since Spark would otherwise sort every call to build this many sketches.
    """
    return (
        warehouse.during(start_date, end_date)["fact_calls"]
        .join(warehouse["dim_semester"], "semester_key")
        .filter(
            "rep_id IS NOT NULL AND language_id IS NOT NULL AND category IS NOT NULL"
        )
        .withColumn("stretch", date_bucket_start(F.to_date("activity_ts")))
        .groupBy("stretch", "category", "language_id", "rep_id")
        .agg(F.count("*").alias("n_calls"))
        .groupBy("stretch", "category", "language_id")
        .agg(
            *sum_measures("n_calls"),
            F.theta_sketch_agg("rep_id", _LOG_SKETCH_SIZE).alias("reps"),
        )
    )


def active_reps(
    sketches: DataFrame,
    snapshot_dates: Sequence[date],
    window_weeks: int = WINDOW_WEEKS,
) -> DataFrame:
    """Estimate the number of distinct active reps in each Sunday's trailing window.

    ``sketches`` is the output of ``build_caller_sketches``. A null ``language_id`` marks the rollup
    across all languages.
    """
    group_keys = ["snapshot_date", "category", "language_id"]
    merged_sketch = F.theta_union_agg("reps", _LOG_SKETCH_SIZE)
    return (
        assign_snapshots(sketches, Span.trailing(window_weeks), snapshot_dates)
        .groupingSets([group_keys, group_keys[:-1]], *group_keys)
        .agg(
            *sum_measures("n_calls"),
            F.theta_sketch_estimate(merged_sketch).alias("active_reps"),
        )
    )


def estimate_weekly_efficiency_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of reps' weekly revenue per call, by segment and call rank."""
    weekly_totals = aggregate_by_call_rank(
        df, ["calls", "revenue"], ["segment", "rep_id", "rank_date"]
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        ratio("revenue", "calls"), probabilities, _PERCENTILE_ACCURACY
    )
    percentile_structs = F.zip_with(
        F.lit(list(percentiles)),
        "estimates",
        lambda pct, value: F.struct(
            pct.alias("percentile_no"), value.alias("revenue_per_call")
        ),
    )
    return (
        weekly_totals.filter("calls > 0")
        .groupBy("segment", "rank_calls")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.inline(percentile_structs))
        .select(
            "segment", "rank_calls", "percentile_no", "n_values", "revenue_per_call"
        )
    )


def estimate_quartile_thresholds(
    warehouse: Warehouse, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Estimate call-weighted quartiles of registrations per call for each peer group."""
    courses = warehouse["dim_semester"].filter("category IS NOT NULL")
    counts = activity_window_sums(
        warehouse, snapshot_dates, trailing("n_calls", "n_reg"), courses
    )
    callers = counts.filter("n_calls > 0").withColumn(
        "cut_ratio", ratio("n_reg", "n_calls")
    )
    group_keys = ["snapshot_date", "category", "language_id"]
    percentiles = (25, 50, 75)
    thresholds = weighted_quantiles(
        callers, group_keys, "cut_ratio", "n_calls", percentiles
    )
    return thresholds.withColumnsRenamed(
        {"n_rows": "n_reps", "total_weight": "total_calls"}
    )
