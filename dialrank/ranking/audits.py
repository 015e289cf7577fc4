"""Audit the ranking method for quartile balance, stability, new-hire bias and predictive power."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import ABSENT, BASES, STRONGEST, UNRANKED, WEAKEST
from dialrank.functions.exact import truncated_ratio
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import percent, share_within, sum_measures
from dialrank.operators.joins import fan_out
from dialrank.operators.windows import Span, WindowedSum
from dialrank.ranking.counts import COUNTS, trailing
from dialrank.ranking.history import (
    PEER_GROUP_KEY,
    RATE_OF_BASIS,
    caller_ranks,
    ranking_by,
    segment_window_sums,
    with_conversion_ranks,
)
from dialrank.sources.warehouse import Warehouse


def cut_points(ranks: DataFrame) -> DataFrame:
    """Return each quartile's rep count, volume and rate range, per peer group and basis."""
    per_basis = fan_out(
        ranks,
        (
            {
                "basis": basis,
                "quartile": F.col(f"rank_{basis}"),
                "volume": F.col(f"n_{basis}"),
                "ratio": F.col(RATE_OF_BASIS[basis]),
            }
            for basis in BASES
        ),
    )
    group_keys = [*PEER_GROUP_KEY, "basis"]
    quartiles = (
        per_basis.filter(is_ranked("quartile"))
        .groupBy(*group_keys, "quartile")
        .agg(
            F.count("*").alias("n_reps"),
            *sum_measures("volume"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )
    return quartiles.select(
        *group_keys,
        "quartile",
        "n_reps",
        "volume",
        share_within("n_reps", group_keys).alias("head_share"),
        share_within("volume", group_keys).alias("volume_share"),
        "min_ratio",
        "max_ratio",
    )


def window_sensitivity(
    warehouse: Warehouse, sundays: Sequence[date], other_weeks: Sequence[int] = (4, 13)
) -> DataFrame:
    """Cross-tabulate the standard call rank against the rank for each alternative window length.

    ``other_rank`` is 0 if the rep has no activity in the alternative window. All window lengths are
    aggregated in one pass over the facts and ranked in the same shuffle.
    """
    window_sums = trailing(*COUNTS)
    rates, rankings, comparisons = {}, [], []
    for weeks in other_weeks:
        calls, contacts, regs = (f"{count}_{weeks}" for count in COUNTS)
        window_sums |= {
            f"{count}_{weeks}": WindowedSum(count, Span.trailing(weeks))
            for count in COUNTS
        }
        rates[f"rate_{weeks}"] = truncated_ratio(regs, calls)
        rankings.append(ranking_by(f"rank_{weeks}", f"rate_{weeks}", calls, regs))
        is_active = F.greatest(calls, contacts, regs) > 0
        other_rank = F.when(is_active, F.col(f"rank_{weeks}")).otherwise(ABSENT)
        comparisons.append({"window_weeks": weeks, "other_rank": other_rank})

    counts = segment_window_sums(warehouse, sundays, window_sums).withColumns(rates)
    ranked = with_conversion_ranks(counts, PEER_GROUP_KEY, ["calls"], rankings)
    baseline = ranked.filter(F.greatest(*COUNTS) > 0).withColumnRenamed(
        "rank_calls", "base_rank"
    )
    group_keys = ["window_weeks", "segment_key", "base_rank"]
    return (
        fan_out(baseline, comparisons)
        .groupBy(*group_keys, "other_rank")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("row_share", share_within("n_rows", group_keys))
    )


def acquisition_agreement(warehouse: Warehouse, sundays: Sequence[date]) -> DataFrame:
    """Cross-tabulate the call rank against a rank based only on first-time orders, per segment."""
    counts = segment_window_sums(
        warehouse, sundays, trailing("n_calls", "n_reg", "n_acq")
    )
    rate = truncated_ratio("n_acq", "n_calls")
    callers = counts.filter("n_calls > 0").withColumn("acq_rate", rate)
    acquisition_ranking = ranking_by("rank_acq", "acq_rate", wins="n_acq")
    return (
        with_conversion_ranks(callers, PEER_GROUP_KEY, ["calls"], [acquisition_ranking])
        .groupBy("segment_key", "rank_calls", "rank_acq")
        .agg(F.count("*").alias("n_rows"), *sum_measures("n_calls", "n_acq"))
        .withColumn("call_share", share_within("n_calls", ["segment_key"]))
    )


def forward_backtest(
    warehouse: Warehouse, sundays: Sequence[date], weeks_ahead: int = 4
) -> DataFrame:
    """Compare each call rank's conversion rate before and after the snapshot date.

    The later facts are out of sample, so rates that still rise with rank indicate real skill. The
    last ``weeks_ahead`` Sundays are excluded because their forward windows are incomplete.
    """
    eligible_sundays = sorted(sundays)[:-weeks_ahead]
    if not eligible_sundays:
        raise ValueError(f"a backtest needs more than {weeks_ahead} Sundays")
    forward_span = Span.following(weeks_ahead)
    forward_sums = {
        "next_calls": WindowedSum("n_calls", forward_span),
        "next_reg": WindowedSum("n_reg", forward_span),
    }
    return (
        caller_ranks(warehouse, eligible_sundays, forward_sums)
        .withColumnsRenamed({"n_calls": "past_calls", "n_reg": "past_reg"})
        .groupBy("snapshot_date", "segment_key", "rank_calls")
        .agg(
            F.count("*").alias("n_rows"),
            *sum_measures("past_calls", "past_reg", *forward_sums),
        )
        .withColumn("past_rate", percent("past_reg", "past_calls"))
        .withColumn("next_rate", percent("next_reg", "next_calls"))
    )


def tenure_bias(ranks: DataFrame, max_months: int = 12) -> DataFrame:
    """Return the conversion rate and bottom and top rank shares by segment and months of tenure."""
    age = F.col("age_months")
    rank = F.col("rank_calls")
    tenure = F.when(age < 0, 0).when(age > max_months, max_months).otherwise(age)
    n_ranked = F.count_if(is_ranked(rank))
    return ranks.groupBy(
        "segment_key", "is_new_hire", tenure.alias("tenure_months")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("rep_id").alias("n_reps"),
        F.count_if(rank == UNRANKED).alias("n_unranked"),
        percent(F.count_if(rank == WEAKEST), n_ranked).alias("r1_share"),
        percent(F.count_if(rank == STRONGEST), n_ranked).alias("r4_share"),
        percent(F.sum("n_reg"), F.sum("n_calls")).alias("reg_per_100_calls"),
    )
