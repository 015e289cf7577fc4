"""Incrementally update daily totals from the five fact feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialrank.config import OPEN_ENDED, Period
from dialrank.kpi.daily import KPI_FACTS, any_nonzero, build_kpi_activity, sum_by_day
from dialrank.sources.batch_log import COMPACT_EVERY, BatchLog
from dialrank.sources.schemas import DAILY_TOTALS
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.feeds import start_foreach_batch


class LiveDailyTotals:
    """Maintain daily totals, applying late facts to their own date and dropping all-zero rows.

    Late-arriving facts span many weeks in every batch, so each batch appends only its partial sums.
    """

    FEEDS = tuple(KPI_FACTS)

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY
    ) -> None:
        self._path = path
        self._log = BatchLog(
            spark,
            path,
            DAILY_TOTALS,
            "rank_date",
            _aggregate_daily_totals,
            compact_every,
        )

    def start(
        self,
        warehouse: Warehouse,
        period: Period = OPEN_ENDED,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating the warehouse's streaming ``FEEDS``, ignoring facts outside ``period``."""
        return start_foreach_batch(
            build_kpi_activity(warehouse, period), self._add, self._path, interval
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def compact(self) -> None:
        """Compact recent batches immediately. Call only while the stream is stopped."""
        self._log.compact()

    def _add(self, activity: DataFrame, batch_id: int) -> None:
        self._log.append(batch_id, _aggregate_daily_totals(activity))


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return sum_by_day(rows).filter(any_nonzero())
