"""Confidence intervals for the revenue-per-call difference between the top and bottom ranks.

Reps are resampled with the Poisson bootstrap, which draws each unit's weight independently of the
other units (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). Weights are
derived from a hash, so reruns and task retries produce the same interval.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import STRONGEST, WEAKEST
from dialrank.functions.measures import measure_sum, ratio
from dialrank.sources.scratch import materialize

_COMPARED_RANKS = {"weak": WEAKEST, "strong": STRONGEST}
_SUM_COLUMNS = [
    f"{prefix}_{measure}"
    for prefix in _COMPARED_RANKS
    for measure in ("calls", "cents")
]


def bootstrap_rate_difference(
    df: DataFrame,
    replicates: int = 4000,
    ci_level: float = 0.95,
    min_reps: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Estimate R4 minus R1 revenue per call by segment, with a percentile confidence interval.

    A rep who held both ranks is resampled as one unit with both sets of totals. The bounds are null
    unless each rank has at least ``min_reps`` reps with calls.
    """
    rep_totals = materialize(_aggregate_by_rep(df))
    caller_counts = (
        F.count_if(F.col(f"{prefix}_calls") > 0) for prefix in _COMPARED_RANKS
    )
    segment_totals = rep_totals.groupBy("segment").agg(
        F.count("*").alias("n_reps"),
        (F.least(*caller_counts) >= min_reps).alias("enough_reps"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    tail_prob = (1 - ci_level) / 2
    # The input is small but resampling is CPU-heavy, so repartition across all cores first.
    # Map-side aggregation means only one row per task, segment and replicate is shuffled.
    intervals = (
        rep_totals.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "segment", "rep_id"
        )
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn(
            "draws", _hash_to_poisson(F.xxhash64("rep_id", "replicate", F.lit(seed)))
        )
        .groupBy("segment", "replicate")
        .agg(
            *(F.sum(F.col(name) * F.col("draws")).alias(name) for name in _SUM_COLUMNS)
        )
        .groupBy("segment")
        .agg(
            F.percentile(_rate_difference(), [tail_prob, 1 - tail_prob]).alias("bounds")
        )
    )
    bounds = F.when(F.col("enough_reps"), F.col("bounds"))
    return (
        segment_totals.filter("weak_calls > 0 AND strong_calls > 0")
        .join(intervals, "segment")
        .select(
            "segment",
            "n_reps",
            _rate_difference().alias("advantage"),
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )
    )


def _aggregate_by_rep(df: DataFrame) -> DataFrame:
    agg_exprs = []
    for prefix, rank in _COMPARED_RANKS.items():
        has_rank = F.col("rank_calls") == rank
        agg_exprs.append(measure_sum("calls", has_rank).alias(f"{prefix}_calls"))
        agg_exprs.append(
            (measure_sum("revenue", has_rank) * 100)
            .cast("long")
            .alias(f"{prefix}_cents")
        )
    filtered_df = df.filter(F.col("rank_calls").isin(*_COMPARED_RANKS.values()))
    return filtered_df.groupBy("segment", "rep_id").agg(*agg_exprs)


def _rate_difference() -> Column:
    return (
        ratio("strong_cents", "strong_calls") - ratio("weak_cents", "weak_calls")
    ) / 100


def _hash_to_poisson(hash_col: Column) -> Column:
    """Convert a uniform 64-bit hash to a Poisson(1) sample using the inverse CDF."""
    sample = F.lit(0)
    for cdf in accumulate(exp(-1) / factorial(k) for k in range(10)):
        sample += (hash_col > int((cdf - 0.5) * 2**64)).cast("int")
    return sample
