"""Streaming alerts for weeks in which a rank's call share and revenue share diverge."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from dialrank.allocation.gaps import BALANCED, with_call_gap
from dialrank.config import OPEN_ENDED, OTHER_SEGMENT, TOLERANCE_POINTS, Period
from dialrank.functions.dates import week_start
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import sum_measures
from dialrank.kpi.daily import build_kpi_activity
from dialrank.kpi.view import WEEKLY_KEY, attach_ranks
from dialrank.plans.rank_table import RankTable
from dialrank.sources.batch_log import COMPACT_EVERY, BatchLog
from dialrank.sources.schemas import AMOUNT, DATE, INT, LONG, TEXT, schema
from dialrank.sources.tables import PartitionedTable
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.feeds import start_foreach_batch

_ALERTS_SCHEMA = schema(
    rank_date=DATE,
    segment_key=LONG,
    rank_calls=INT,
    calls=LONG,
    revenue=AMOUNT,
    call_gap=DoubleType(),
    alert=BooleanType(),
    rank_version=TEXT,
)
_REP_WEEKS_SCHEMA = schema(
    rank_date=DATE,
    rep_id=LONG,
    segment_key=LONG,
    language_id=LONG,
    calls=LONG,
    revenue=AMOUNT,
)
_SEGMENT_WEEK_KEYS = ["rank_date", "segment_key"]


class AllocationAlerts:
    """Maintains calls, new-business revenue, gap and alert status per week, segment and call rank.

    Facts are aggregated by rep and week and stored without ranks, so facts and ranks can arrive in
    either order. A week is re-evaluated when it receives new facts, and when its ranks are
    written or restated. Alerts that no longer apply are then cleared.
    """

    FEEDS = ("fact_calls", "fact_orders")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: float = TOLERANCE_POINTS,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._path = path
        self._tolerance = tolerance
        self._reps = BatchLog(
            spark,
            f"{path}/reps",
            _REP_WEEKS_SCHEMA,
            "rank_date",
            _aggregate_by_rep_week,
            compact_every,
        )
        self._table = PartitionedTable(
            spark, f"{path}/alerts", _ALERTS_SCHEMA, "rank_date"
        )

    def start(
        self,
        warehouse: Warehouse,
        ranks: RankTable,
        period: Period = OPEN_ENDED,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the warehouse's streaming ``FEEDS``, ignoring facts outside ``period``.

        Changes to ``ranks`` are picked up at startup and with every batch.
        """
        self.refresh(ranks)
        activity = (
            build_kpi_activity(warehouse, period, self.FEEDS)
            .filter(F.col("segment_key") != OTHER_SEGMENT)
            .withColumn("rank_date", week_start("activity_date"))
            .selectExpr(*WEEKLY_KEY, "calls", "stat_revenue AS revenue")
        )
        return start_foreach_batch(
            activity, partial(self._absorb, ranks), self._path, interval
        )

    def read(self) -> DataFrame:
        return self._table.read(self._table.stored_slices()).drop("rank_version")

    def refresh(self, ranks: RankTable, updated_weeks: Iterable[str] = ()) -> None:
        """Recompute alerts for ``updated_weeks`` and any weeks whose ranks have changed."""
        rank_versions = ranks.versions()
        stored_df = self._table.read(self._table.stored_slices())
        stored_df = stored_df.selectExpr("string(rank_date)", "rank_version")
        stored_versions = dict(stored_df.distinct().collect())
        stale_weeks = (
            week
            for week in self._reps.slices()
            if rank_versions.get(week) != stored_versions.get(week)
        )
        if weeks := sorted({*updated_weeks, *stale_weeks}):
            ranked_df = attach_ranks(self._reps.parts(weeks), ranks.read(weeks))
            map_args = (
                F.lit(value)
                for week in weeks
                for value in (week, rank_versions.get(week, ""))
            )
            version = F.create_map(*map_args)[F.col("rank_date").cast(TEXT)]
            alerts_df = self._judged(ranked_df.filter(is_ranked("rank_calls")))
            self._table.replace_slices(
                alerts_df.withColumn("rank_version", version), weeks
            )

    def compact(self) -> None:
        """Compact the batch log now. Call this only while the stream is stopped."""
        self._reps.compact()

    def _absorb(self, ranks: RankTable, activity: DataFrame, batch_id: int) -> None:
        _, weeks = self._reps.append(batch_id, _aggregate_by_rep_week(activity))
        self.refresh(ranks, weeks)

    def _judged(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(*_SEGMENT_WEEK_KEYS, "rank_calls").agg(
            *sum_measures("calls", "revenue")
        )
        is_imbalanced = (F.col("verdict") != BALANCED).eqNullSafe(True)
        return with_call_gap(totals, _SEGMENT_WEEK_KEYS, self._tolerance).withColumn(
            "alert", is_imbalanced
        )


def _aggregate_by_rep_week(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WEEKLY_KEY).agg(*sum_measures("calls", "revenue"))
