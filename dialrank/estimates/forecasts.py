"""Point-in-time forecasts of rep orders and ranks. Neither uses data from later weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import RANKS, UPPER_RANKS, WINDOW_WEEKS
from dialrank.estimates.skill import aggregate_calls_and_orders
from dialrank.functions.measures import ratio, zero_if_null
from dialrank.operators.groups import with_group_totals
from dialrank.operators.windows import Span, WindowedSum
from dialrank.ranking.history import PEER_GROUP_KEY, RANK_KEY, caller_ranks
from dialrank.ranking.movement import RANK_SERIES
from dialrank.sources.warehouse import Warehouse

# Prior strengths: the number of expected orders at which the data and the prior have equal weight.
# Overall skill shrinks toward the average rep, and segment skill toward the rep's overall skill.
_REP_PRIOR_ORDERS = 5
_SEGMENT_PRIOR_ORDERS = 20


def forecast_orders(df: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast orders from call volume per segment, rep and week, starting at ``forecast_from``.

    The baseline is calls times the segment's order rate before that date. A two-level Gamma-Poisson
    model scales it by the rep's performance against the baseline in all earlier weeks.
    """
    weekly_df = aggregate_calls_and_orders(df, "segment", "rep_id", "rank_date")
    is_train = F.col("rank_date") < forecast_from
    rate = ratio(
        F.sum(F.when(is_train, F.col("orders"))),
        F.sum(F.when(is_train, F.col("calls"))),
    )
    baseline_df = with_group_totals(
        weekly_df, ["segment"], {"segment_rate": zero_if_null(rate)}
    ).withColumn("baseline_orders", F.col("calls") * F.col("segment_rate"))
    overall_skill = _posterior_skill(F.lit(1.0), _REP_PRIOR_ORDERS, ["rep_id"])
    segment_skill = _posterior_skill(
        F.col("skill"), _SEGMENT_PRIOR_ORDERS, ["rep_id", "segment"]
    )
    return (
        baseline_df.withColumn("skill", overall_skill)
        .withColumn("predicted_orders", F.col("baseline_orders") * segment_skill)
        .filter(~is_train)
        .select(*weekly_df.columns, "baseline_orders", "predicted_orders")
    )


def _posterior_skill(
    prior_mean: Column, prior_orders: float, keys: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(F.unix_date("rank_date"))
    history_window = window.rangeBetween(Window.unboundedPreceding, -1)
    observed, expected = (
        zero_if_null(F.sum(c).over(history_window))
        for c in ("orders", "baseline_orders")
    )
    return (observed + prior_mean * prior_orders) / (expected + prior_orders)


def predict_upper_rank_probability(
    warehouse: Warehouse,
    snapshot_dates: Sequence[date],
    train_until: date,
    weeks_ahead: int = 4,
) -> DataFrame:
    """Predict the probability that a call-ranked rep is in R3 or R4 ``weeks_ahead`` weeks later.

    Trains a logistic regression on snapshots through ``train_until`` and scores snapshots from the
    date the last training label becomes available. ``is_upper`` is the label, or null if not yet
    observed. The baseline is the mean training label for the rep's current rank.

    The model improves on the baseline because the current and future lookback windows overlap: its
    features distinguish the weeks that stay in the window from those about to expire.
    """
    horizon = timedelta(weeks=weeks_ahead)
    overlap = Span.trailing(max(WINDOW_WEEKS - weeks_ahead, 0))
    overlap_sums = {
        "kept_calls": WindowedSum("n_calls", overlap),
        "kept_reg": WindowedSum("n_reg", overlap),
    }
    peer_sums = {"peer_calls": F.sum("n_calls"), "peer_reg": F.sum("n_reg")}
    ranks = caller_ranks(warehouse, snapshot_dates, overlap_sums)
    ranks = with_group_totals(ranks, PEER_GROUP_KEY, peer_sums)

    snapshot_date = F.col("snapshot_date")
    is_future_upper = (
        RANK_SERIES.at(weeks_ahead, "rank_calls").isin(*UPPER_RANKS).eqNullSafe(True)
    )
    label = F.when(
        snapshot_date <= max(snapshot_dates) - horizon, is_future_upper.cast("int")
    )
    examples = ranks.select(
        *RANK_KEY, "rank_calls", label.alias("is_upper"), _build_features().alias("x")
    )
    base_rate = F.coalesce(
        F.avg(F.when(snapshot_date <= train_until, F.col("is_upper"))), F.lit(0.5)
    )
    examples = with_group_totals(
        examples, ["rank_calls"], {"baseline_probability": base_rate}
    )

    train_df = examples.filter((snapshot_date <= train_until) & F.isnotnull("is_upper"))
    scored_df = _with_probability(
        train_df, examples.filter(snapshot_date >= train_until + horizon)
    )
    return scored_df.select(
        *RANK_KEY, "rank_calls", "is_upper", "baseline_probability", "probability"
    )


def _build_features() -> Column:
    peer_rate = ratio("peer_reg", "peer_calls")
    overlap_reg = F.col("kept_reg")
    expected_overlap_reg = F.col("kept_calls") * peer_rate
    expected_reg = F.col("n_calls") * peer_rate
    features = [
        *(F.col("rank_calls") == rank for rank in RANKS[1:]),
        (F.col("n_reg") - expected_reg) / F.sqrt(expected_reg + 1),
        (overlap_reg - expected_overlap_reg) / F.sqrt(expected_overlap_reg + 1),
        F.log((overlap_reg + 0.5) / (expected_overlap_reg + 0.5)),
        F.log1p("kept_calls"),
        F.col("kept_calls") > 0,
        overlap_reg > 0,
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _with_probability(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and score ``scoring_df``, using the baseline if a class is missing."""
    if train_df.select("is_upper").distinct().count() < 2:
        return scoring_df.withColumn("probability", F.col("baseline_probability"))
    estimator = LogisticRegression(
        labelCol="is_upper", regParam=0.002, tol=1e-4, maxIter=30
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("x")))
    # Send only the coefficients to the executors. The model references its session, which cannot be
    # serialised once any job has used an Observation.
    coefficients = enumerate(model.coefficients.toArray().tolist())
    log_odds = sum(F.col("x")[i] * coef for i, coef in coefficients) + model.intercept
    return scoring_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
