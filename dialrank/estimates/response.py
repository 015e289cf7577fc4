"""Estimate the within-rep elasticity of revenue with respect to call volume.

Comparing across reps would confound call volume with skill, since strong reps get more calls.
Weekly revenue is therefore modelled as a per-rep effect times ``calls**b``: a fixed-effects Poisson
regression, in which the rep effects cancel out. An elasticity ``b`` below 1 means diminishing
returns: the marginal call earns ``b`` times as much as the average call.

Each rep's weekly data is materialized once as a short array. Each iteration evaluates candidate
exponents for all segments map-side, and shuffles only partial sums per segment and exponent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.allocation.ranks import SCENARIOS, CallShift, estimate_uplift
from dialrank.functions.measures import clip_at_zero, sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.sources.scratch import materialize, materialize_with_cleanup

_GRID_INTERVALS = 8
_TOLERANCE = 1e-12


def fit_response_curves(
    df: DataFrame,
    call_shift: CallShift = SCENARIOS["ten_points"],
    min_reps: int = 5,
    max_exponent: float = 5.0,
) -> DataFrame:
    """Fit each segment's ``elasticity`` and estimate the revenue uplift of ``call_shift``.

    ``df`` is the output of ``report_rows``. The fit uses weeks with calls, from reps with
    positive revenue and varying call volume. ``std_error`` is clustered by rep. Both it and
    ``elasticity`` are null if the segment has fewer than ``min_reps`` reps, or no solution within
    ``max_exponent`` of 0. ``flat_uplift`` values the shift of calls from the weakest rank to the
    strongest at average revenue per call, and ``marginal_uplift`` at marginal revenue per call.
    """
    reps = materialize(_aggregate_rep_weeks(df))
    sample_sizes = reps.groupBy("segment").agg(
        F.count("*").alias("n_reps"), F.sum(F.size("log_calls")).alias("n_weeks")
    )
    eligible = sample_sizes.filter(F.col("n_reps") >= min_reps)
    fitted = materialize_with_cleanup(
        df.sparkSession, lambda: _solve_elasticities(reps, eligible, max_exponent)
    )
    flat_uplift = estimate_uplift(df, {"move": call_shift}).selectExpr(
        "segment", "uplift AS flat_uplift"
    )
    segments = df.select("segment").distinct()
    for metrics_df in (sample_sizes, fitted, flat_uplift):
        segments = segments.join(metrics_df, "segment", "left")
    marginal_uplift = F.col("elasticity") * F.col("flat_uplift")
    return segments.fillna(0, ["n_reps", "n_weeks"]).withColumn(
        "marginal_uplift", marginal_uplift
    )


def _aggregate_rep_weeks(df: DataFrame) -> DataFrame:
    """Return total ``revenue``, weekly ``log_calls`` and ``observed`` per segment and rep.

    ``observed`` is the revenue-weighted sum of ``log_calls``. Calls are normalised by those of the
    rep's highest-revenue week. This leaves the score unchanged, but keeps its sign exact when all
    revenue falls in one week.
    """
    weekly_totals = df.groupBy("segment", "rep_id", "rank_date").agg(
        *sum_measures("calls", "revenue")
    )
    week_struct = F.struct(
        clip_at_zero("revenue").cast("double").alias("revenue"), "calls"
    )
    reps = weekly_totals.filter("calls > 0").groupBy("segment", "rep_id")
    reps = reps.agg(F.sort_array(F.collect_list(week_struct), asc=False).alias("weeks"))
    log_calls = "ln(week.calls / weeks[0].calls)"
    is_informative = (
        "weeks[0].revenue > 0 AND array_min(weeks.calls) < array_max(weeks.calls)"
    )
    return reps.filter(is_informative).selectExpr(
        "segment",
        f"transform(weeks, week -> {log_calls}) AS log_calls",
        "aggregate(weeks, 0D, (total, week) -> total + week.revenue) AS revenue",
        f"aggregate(weeks, 0D, (total, week) -> total + week.revenue * {log_calls}) AS observed",
    )


def _solve_elasticities(
    reps: DataFrame, segments: DataFrame, max_exponent: float
) -> DataFrame:
    """Find the root of each segment's score function, which is decreasing in the exponent.

    Each iteration evaluates a grid over the segment's bracket, plus a Newton step from the best
    exponent so far. The grid shrinks the bracket at least eightfold, and the Newton step converges
    much faster near the root.
    """
    initial_bracket = {
        "low": F.lit(-float(max_exponent)),
        "high": F.lit(float(max_exponent)),
        "guess": F.lit(1.0),
    }
    pending = segments.select("segment").withColumns(initial_bracket)
    solutions = []
    while True:
        brackets = materialize(_narrowed(reps, pending))
        is_bracketed = F.isnotnull("low") & F.isnotnull("high")
        is_converged = (
            F.least(F.abs("step"), F.col("high") - F.col("low")) <= _TOLERANCE
        )
        solutions.append(
            brackets.filter(is_converged).select("segment", "elasticity", "std_error")
        )
        pending = brackets.filter(is_bracketed & ~is_converged)
        if pending.isEmpty():
            return union_by_name(solutions)


def _narrowed(reps: DataFrame, brackets: DataFrame) -> DataFrame:
    low = F.col("low")
    high = F.col("high")
    exponent = F.col("exponent")
    grid = [low + (high - low) * i / _GRID_INTERVALS for i in range(_GRID_INTERVALS)]
    candidates = F.array_distinct(
        F.array(*grid, high, F.least(F.greatest("guess", low), high))
    )
    rep_candidates = reps.join(
        brackets.select("segment", candidates.alias("tried")), "segment"
    )

    def compute_moment(power: int) -> Column:
        def add_term(acc: Column, x: Column) -> Column:
            return acc + x**power * F.exp(exponent * x)

        return F.aggregate("log_calls", F.lit(0.0), add_term)

    mean, mean_square = (
        F.col(f"moment_{power}") / F.col("moment_0") for power in (1, 2)
    )
    score = F.col("observed") - F.col("revenue") * mean
    fisher_information = F.sum(F.col("revenue") * (mean_square - mean * mean))
    candidate_scores = (
        rep_candidates.withColumn("exponent", F.explode("tried"))
        .withColumns({f"moment_{power}": compute_moment(power) for power in range(3)})
        .groupBy("segment", "exponent")
        .agg(
            F.sum(score).alias("score"),
            F.try_divide(F.sum(score), fisher_information).alias("step"),
            F.try_divide(F.sqrt(F.sum(score * score)), fisher_information).alias(
                "std_error"
            ),
        )
    )
    candidate_fit = F.struct(
        F.abs("score"), exponent.alias("elasticity"), "step", "std_error"
    )
    return (
        candidate_scores.groupBy("segment")
        .agg(
            F.max(F.when(F.col("score") >= 0, exponent)).alias("low"),
            F.min(F.when(F.col("score") <= 0, exponent)).alias("high"),
            F.min(candidate_fit).alias("best"),
        )
        .selectExpr(
            "segment", "low", "high", "best.elasticity", "best.step", "best.std_error"
        )
        .withColumn("guess", F.col("elasticity") + F.col("step"))
    )
