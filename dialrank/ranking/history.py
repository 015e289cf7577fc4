"""Build the weekly rank table.

For each Sunday, reps in the same category and language are sorted by conversion rate over the
trailing window and split into volume-weighted quartiles. Ranks are computed on two bases:
registrations per call and registrations per quality contact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import BASES, SEGMENT_KEYS, WINDOW_WEEKS
from dialrank.functions.exact import truncated_ratio
from dialrank.functions.labels import segment_key
from dialrank.operators.quartiles import Ranking, with_weighted_quartiles
from dialrank.operators.windows import WindowedSum
from dialrank.ranking.counts import (
    COUNTS,
    category_counts,
    trailing,
    activity_window_sums,
)
from dialrank.sources.schemas import RANK_HISTORY
from dialrank.sources.warehouse import Warehouse

# Within the named segments, these keys identify a peer group, a single rank row and a rep's weekly
# time series, respectively.
PEER_GROUP_KEY = ["snapshot_date", "segment_key", "language_id"]
RANK_KEY = ["snapshot_date", "rep_id", "segment_key", "language_id"]
SERIES_KEY = ["rep_id", "segment_key", "language_id"]

RATE_OF_BASIS = {"calls": "reg_per_call", "contacted": "reg_per_contacted"}


def ranking_by(
    name: str, score: str, volume: str = "n_calls", wins: str = "n_reg"
) -> Ranking:
    """Define a ranking on ``score``, breaking ties by ``wins`` and then ``rep_id``, ascending."""
    return Ranking(name, score, [wins, "rep_id"], volume)


def with_conversion_ranks(
    counts: DataFrame,
    peer_keys: Sequence[str],
    bases: Sequence[str] = BASES,
    extra_rankings: Sequence[Ranking] = (),
) -> DataFrame:
    """Add the conversion rate and peer group rank for each basis, plus any ``extra_rankings``."""
    rates = {
        RATE_OF_BASIS[basis]: truncated_ratio("n_reg", f"n_{basis}") for basis in bases
    }
    rates_df = counts.withColumns(rates)
    rankings = [ranking_by(f"rank_{b}", RATE_OF_BASIS[b], f"n_{b}") for b in bases]
    return with_weighted_quartiles(rates_df, peer_keys, [*rankings, *extra_rankings])


def rank_history(
    warehouse: Warehouse, sundays: Sequence[date], weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Compute the rank table rows for the given Sundays in a single scan of the facts."""
    return category_ranks(category_counts(warehouse, sundays, weeks))


def category_ranks(counts: DataFrame) -> DataFrame:
    """Compute rank table rows from the output of ``category_counts``.

    Reps are ranked within a category, but the table stores only the segment key. A rep who sells
    two categories outside the named segments therefore has two rows with key -1.
    """
    keyed_df = counts.withColumn("segment_key", segment_key("category")).drop(
        "category"
    )
    peer_keys = ["snapshot_date", "category_id", "language_id"]
    return with_conversion_ranks(keyed_df, peer_keys).select(RANK_HISTORY.names)


def segment_courses(warehouse: Warehouse) -> DataFrame:
    """Return the courses in the named segments, with their ``segment_key``."""
    courses = warehouse["dim_semester"].filter(F.col("category").isin(*SEGMENT_KEYS))
    return courses.select("semester_key", segment_key("category").alias("segment_key"))


def segment_window_sums(
    warehouse: Warehouse,
    sundays: Sequence[date],
    window_sums: Mapping[str, WindowedSum],
) -> DataFrame:
    """Return window sums and tenure per ``RANK_KEY``, for the named segments only."""
    return activity_window_sums(
        warehouse, sundays, window_sums, segment_courses(warehouse)
    )


def segment_ranks(
    warehouse: Warehouse, sundays: Sequence[date], bases: Sequence[str] = BASES
) -> DataFrame:
    """Rank reps in the named segments on ``bases``, returning one row per ``RANK_KEY``."""
    counts = segment_window_sums(warehouse, sundays, trailing(*COUNTS))
    return with_conversion_ranks(counts, PEER_GROUP_KEY, bases)


def caller_ranks(
    warehouse: Warehouse,
    sundays: Sequence[date],
    extra_sums: Mapping[str, WindowedSum] | None = None,
) -> DataFrame:
    """Return the ``segment_ranks`` rows with a call rank of 1 to 4, plus any ``extra_sums``.

    Reps with only contacts never get a call rank, so ``fact_leads`` is not read.
    """
    window_sums = {**trailing("n_calls", "n_reg"), **(extra_sums or {})}
    callers = segment_window_sums(warehouse, sundays, window_sums).filter("n_calls > 0")
    return with_conversion_ranks(callers, PEER_GROUP_KEY, ["calls"])
