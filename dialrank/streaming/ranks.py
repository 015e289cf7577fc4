"""Incrementally update weekly ranks for the named segments from the call, lead and order feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dialrank.config import OPEN_ENDED, WINDOW_WEEKS, Period
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.operators.windows import Span, assign_snapshots
from dialrank.ranking.counts import (
    COUNTS,
    activity_in_date_range,
    rostered_window_sums,
    trailing,
)
from dialrank.ranking.history import (
    PEER_GROUP_KEY,
    RANK_KEY,
    SERIES_KEY,
    segment_courses,
    with_conversion_ranks,
)
from dialrank.sources.batch_log import COMPACT_EVERY, BatchLog
from dialrank.sources.schemas import DATE, LONG, RANK_HISTORY, extend_schema, schema
from dialrank.sources.scratch import materialize
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.feeds import start_foreach_batch

_WINDOW = Span.trailing(WINDOW_WEEKS)
_MARKET_KEYS = ["segment_key", "language_id"]
_INTERVAL_COUNTS_SCHEMA = schema(
    stretch=DATE, **dict.fromkeys([*SERIES_KEY, *COUNTS], LONG)
)
_RANKS_SCHEMA = StructType(
    [RANK_HISTORY[c] for c in (*RANK_KEY, *COUNTS, "rank_contacted", "rank_calls")]
)


class LiveRanks:
    """Maintain two batch logs: ``counts`` per rep and sub-week interval, and the derived ``ranks``.

    A rank depends on all of a rep's peers, so it cannot be updated row by row. Each batch is added
    to the counts, then the affected peer groups are re-ranked and appended as a new version.
    Unaffected groups are neither re-ranked nor rewritten.
    """

    FEEDS = ("fact_calls", "fact_leads", "fact_orders")

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self._path = path
        create_log = partial(BatchLog, spark, compact_every=compact_every)
        self._counts = create_log(
            f"{path}/counts", _INTERVAL_COUNTS_SCHEMA, "stretch", _aggregate_counts
        )
        self._ranks = create_log(
            f"{path}/ranks",
            extend_schema(_RANKS_SCHEMA, batch=LONG),
            "snapshot_date",
            _newest,
        )

    def start(
        self, warehouse: Warehouse, period: Period, interval: str | None = None
    ) -> StreamingQuery:
        """Start ranking the Sundays in ``period``. The warehouse's ``FEEDS`` must be streams.

        Facts dated after the period are also counted. Restart the stream each week with the new run
        date and roster so that its next batch also ranks the new Sunday.
        """
        first_day, _ = _WINDOW.dates(period.sundays)
        date_range = first_day, OPEN_ENDED.run_date
        activity = activity_in_date_range(
            warehouse, COUNTS, date_range, segment_courses(warehouse)
        )
        process_batch = partial(self._absorb, warehouse, period)
        return start_foreach_batch(activity, process_batch, self._path, interval)

    def read(self) -> DataFrame:
        return self._ranks.read().filter("rep_id IS NOT NULL").drop("batch")

    def compact(self) -> None:
        """Compact recent batches immediately. Call only while the stream is stopped."""
        self._counts.compact()
        self._ranks.compact()

    def _absorb(
        self, warehouse: Warehouse, period: Period, activity: DataFrame, batch_id: int
    ) -> None:
        incoming, intervals = self._counts.append(batch_id, _aggregate_counts(activity))
        latest_snapshot = max(self._ranks.slices(), default="")
        new_sundays = [
            sunday for sunday in period.sundays if str(sunday) > latest_snapshot
        ]
        sundays = [
            s
            for s in period.sundays
            if s in new_sundays or _intervals_in_windows(intervals, [s])
        ]
        ranks = self._ranks.parts([])
        if sundays:
            counts = self._counts.parts(
                _intervals_in_windows(self._counts.slices(), sundays)
            )
            affected = [
                _get_peer_groups(incoming, sundays),
                *([_get_peer_groups(counts, new_sundays)] if new_sundays else []),
            ]
            groups = materialize(union_by_name(affected).distinct())
            # A marker row with a null rep_id supersedes the old version even if the group is now empty.
            ranks = union_by_name(
                [_rank_peer_groups(counts, groups, warehouse, sundays), groups]
            )
        self._ranks.append(
            batch_id, ranks.withColumn("batch", F.lit(batch_id).cast(LONG))
        )


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stretch", *SERIES_KEY).agg(*sum_measures(*COUNTS))


def _newest(ranks: DataFrame) -> DataFrame:
    latest_versions = ranks.groupBy(*PEER_GROUP_KEY).agg(F.max("batch").alias("batch"))
    return ranks.join(latest_versions, latest_versions.columns, "left_semi")


def _intervals_in_windows(
    intervals: Sequence[str], sundays: Sequence[date]
) -> list[str]:
    """Return the intervals that fall within the trailing window of any of the given Sundays."""
    windows = [_WINDOW.dates([sunday]) for sunday in sundays]
    return [
        day
        for day in intervals
        if any(start <= date.fromisoformat(day) <= end for start, end in windows)
    ]


def _get_peer_groups(counts: DataFrame, sundays: Sequence[date]) -> DataFrame:
    intervals = counts.select("stretch", *_MARKET_KEYS).distinct()
    return assign_snapshots(intervals, _WINDOW, sundays).select(PEER_GROUP_KEY)


def _rank_peer_groups(
    counts: DataFrame, groups: DataFrame, warehouse: Warehouse, sundays: Sequence[date]
) -> DataFrame:
    market_counts = counts.join(groups, _MARKET_KEYS, "left_semi")
    windows = rostered_window_sums(
        market_counts, warehouse, sundays, trailing(*COUNTS), ["segment_key"]
    )
    return with_conversion_ranks(
        windows.join(groups, PEER_GROUP_KEY, "left_semi"), PEER_GROUP_KEY
    )
