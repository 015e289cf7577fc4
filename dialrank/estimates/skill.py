"""Conversion rates adjusted for small sample sizes and for each rep's market mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.functions.dates import month_start
from dialrank.functions.measures import clip_at_zero, ratio, sum_measures
from dialrank.operators.groups import with_group_totals
from dialrank.sources.scratch import materialize

_MARKET_KEY = ["segment", "language_name", "month"]

# Relative differences this small are floating-point error and are treated as zero.
_FLOAT_TOLERANCE = 1e-12


def aggregate_calls_and_orders(df: DataFrame, *group_keys: str) -> DataFrame:
    """Sum calls and orders for each group that has calls, clipping negative net orders to 0."""
    totals = df.groupBy(*group_keys).agg(*sum_measures("calls", "orders"))
    return totals.filter("calls > 0").withColumn("orders", clip_at_zero("orders"))


def estimate_shrunk_rates(df: DataFrame) -> DataFrame:
    """Estimate order rates per segment and rep using empirical Bayes shrinkage.

    The between-rep variance is the variance of the raw rates minus the Poisson sampling variance.
    It determines ``prior_calls``: the number of pseudo-calls at the segment rate added to each
    rep's totals. If sampling noise explains all the variance, every rep gets the segment rate.
    """
    calls = F.col("calls")
    orders = F.col("orders")
    segment_rate = F.col("segment_rate")
    reps = aggregate_calls_and_orders(df, "segment", "rep_id").withColumn(
        "raw_rate", ratio(orders, calls)
    )
    pooled_rate = ratio(F.sum(orders), F.sum(calls))
    # Expand the call-weighted sum of squared deviations so it can be computed in a single pass.
    sum_squares = F.sum(orders * F.col("raw_rate"))
    overdispersion = sum_squares - (F.sum(orders) + F.count("*")) * pooled_rate
    prior_calls = F.when(
        overdispersion > sum_squares * _FLOAT_TOLERANCE,
        ratio(F.sum(orders), overdispersion),
    )
    segment_aggs = {"segment_rate": pooled_rate, "prior_calls": prior_calls}
    prior_weight = F.col("prior_calls")
    return with_group_totals(reps, ["segment"], segment_aggs).withColumn(
        "shrunk_rate",
        F.coalesce(
            (orders + prior_weight * segment_rate) / (calls + prior_weight),
            segment_rate,
        ),
    )


def estimate_mix_adjusted_skill(
    df: DataFrame, iterations: int = 10, prior_orders: float = 5
) -> DataFrame:
    """Estimate skill as the ratio of a rep's orders to an average rep's on the same calls.

    Orders are modelled as ``calls * market_rate * skill``, where a market is a segment, language
    and month. Market rates and skills are fitted alternately, and ``prior_orders`` shrinks the
    skill of low-volume reps toward 1.

    The rep-market totals are cached and partitioned by rep, so each iteration shuffles only partial
    sums per market. The totals and each iteration's rates are also materialized for cheap recovery.
    """
    valid_df = df.filter("language_name IS NOT NULL")
    with_month = valid_df.withColumn("month", month_start("activity_date"))
    totals = materialize(aggregate_calls_and_orders(with_month, "rep_id", *_MARKET_KEY))
    # Spark does not size cached partitions to the data, so use one partition per materialized file.
    n_partitions = max(len(totals.inputFiles()), 1)
    rep_markets = (
        totals.repartition(n_partitions, "rep_id")
        .sortWithinPartitions("rep_id")
        .persist()
    )

    actual_orders = F.sum("orders")
    expected_orders = F.sum(F.col("calls") * F.col("market_rate"))
    market_rate = ratio(actual_orders, F.sum(F.col("calls") * F.col("skill"))).alias(
        "market_rate"
    )
    rep_window = Window.partitionBy("rep_id")
    skill = (actual_orders.over(rep_window) + prior_orders) / (
        expected_orders.over(rep_window) + prior_orders
    )
    try:
        fitted = rep_markets.withColumn("skill", F.lit(1.0))
        for _ in range(iterations):
            market_rates = materialize(fitted.groupBy(*_MARKET_KEY).agg(market_rate))
            fitted = rep_markets.join(market_rates, _MARKET_KEY, "left").withColumn(
                "skill", skill
            )
        rep_skills = fitted.groupBy("rep_id").agg(
            F.count("*").alias("n_markets"),
            *sum_measures("calls", "orders"),
            expected_orders.alias("expected_orders"),
            F.max("skill").alias("skill"),
        )
        return materialize(rep_skills)
    finally:
        rep_markets.unpersist()
