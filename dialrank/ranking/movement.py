"""Week-over-week call rank transitions. All ``ranks`` inputs have one row per ``RANK_KEY``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import ABSENT, RANKS
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import ratio
from dialrank.operators.series import WeeklySeries
from dialrank.ranking.history import SERIES_KEY

RANK_SERIES = WeeklySeries(SERIES_KEY, "snapshot_date")

_MARKET_KEY = ["segment_key", "language_id"]


def transition_matrix(ranks: DataFrame, last_sunday: date) -> DataFrame:
    """Count call rank transitions between consecutive Sundays, per segment and language.

    A rep with no row on the next Sunday transitions to rank 0. Rows dated ``last_sunday`` have no
    outgoing transition.
    """
    next_rank = F.coalesce(RANK_SERIES.at(1, "rank_calls"), F.lit(ABSENT))
    transitions = (
        ranks.withColumns({"from_rank": F.col("rank_calls"), "to_rank": next_rank})
        .filter(F.col("snapshot_date") < last_sunday)
        .groupBy(*_MARKET_KEY, "from_rank", "to_rank")
        .agg(F.count("*").alias("n_moves"))
    )
    return _with_probability(transitions)


def _with_probability(transitions: DataFrame) -> DataFrame:
    outgoing_total = F.sum("n_moves").over(
        Window.partitionBy(*_MARKET_KEY, "from_rank")
    )
    return transitions.withColumn("probability", ratio("n_moves", outgoing_total))


def find_rank_spells(ranks: DataFrame, last_sunday: date) -> DataFrame:
    """Return one row per run of consecutive Sundays on which a rep had the same call rank."""
    lagged_df = ranks.withColumn("week_before", RANK_SERIES.at(-1, "rank_calls"))
    return (
        RANK_SERIES.with_run_start(lagged_df, "rank_calls", "first_sunday")
        .groupBy(*SERIES_KEY, "first_sunday")
        .agg(
            F.max("snapshot_date").alias("last_sunday"),
            F.max("rank_calls").alias("rank_calls"),
            F.count("*").alias("n_weeks"),
            F.min_by("week_before", "snapshot_date").alias("previous_rank"),
        )
        .withColumn("is_current", F.col("last_sunday") == last_sunday)
    )


def forecast_rank_probabilities(
    transitions: DataFrame, horizons: Sequence[int] = (1, 4, 13, 52)
) -> DataFrame:
    """Forecast the probability of each rank for every starting rank and horizon in weeks.

    ``transitions`` is the output of ``transition_matrix``. Transitions among the four ranks are
    modelled as a Markov chain, where a rank with no observed outgoing transitions is absorbing.
    """
    ranked_transitions = _with_probability(
        transitions.filter(is_ranked("from_rank") & is_ranked("to_rank"))
    )
    entry = F.struct(
        _transition_code(F.col("from_rank"), F.col("to_rank")), "probability"
    )
    chains = ranked_transitions.groupBy(*_MARKET_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("chances"),
        F.collect_set("from_rank").alias("observed"),
    )
    ranks = F.lit(list(RANKS))
    initial_distribution = F.transform(
        ranks, lambda rank: (rank == F.col("from_rank")).cast("double")
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), "weeks_ahead"),
        initial_distribution,
        lambda acc, _: F.transform(
            ranks, lambda rank: _next_week_probability(acc, rank)
        ),
    )
    return (
        chains.withColumn("weeks_ahead", F.explode(F.lit(list(horizons))))
        .withColumn("from_rank", F.explode(ranks))
        .select("*", F.posexplode(forecast).alias("index", "probability"))
        .withColumn("to_rank", F.get(ranks, "index"))
        .select(*_MARKET_KEY, "weeks_ahead", "from_rank", "to_rank", "probability")
    )


def _transition_code(from_rank: Column | int, to_rank: Column) -> Column:
    return from_rank * 10 + to_rank


def _next_week_probability(distribution: Column, to_rank: Column) -> Column:
    """Return the probability of ``to_rank`` next week, given this week's rank probability array."""
    probability = F.lit(0.0)
    for index, from_rank in enumerate(RANKS):
        observed_prob = F.coalesce(
            F.col("chances")[_transition_code(from_rank, to_rank)], F.lit(0.0)
        )
        absorbing_prob = (to_rank == from_rank).cast("double")
        transition_prob = F.when(
            F.array_contains("observed", from_rank), observed_prob
        ).otherwise(absorbing_prob)
        probability += distribution[index] * transition_prob
    return probability
