"""Finalize each Sunday's window counts from unbounded streams.

The other streaming jobs accept arbitrarily late rows, so they must retain every week. This job
keeps sliding event-time windows in Spark's state store and uses a watermark to close and evict them.
State is bounded to the open Sundays (about thirteen), regardless of how long the job runs.

A row's own event and load timestamps determine whether it is on time. Only on-time rows advance the
watermark, so a future-dated row cannot close a window. As long as all three feeds deliver their
loads in order and in sync, on-time rows arrive before their windows close, regardless of batch
boundaries. If a feed lags, its rows are recorded as ``overtaken`` rather than silently dropped.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialrank.config import OPEN_ENDED, WINDOW_WEEKS, Period
from dialrank.operators.joins import union_by_name
from dialrank.ranking.counts import COUNTS, is_quality_contact, zero_uncategorised
from dialrank.ranking.team import filter_to_roster, rostered_sundays
from dialrank.sources.exports import write_dataset
from dialrank.sources.ledger import Ledger
from dialrank.sources.schemas import DATE, FACTS, LONG, TEXT, schema
from dialrank.sources.scratch import materialize
from dialrank.sources.tables import PartitionedTable
from dialrank.sources.warehouse import Warehouse
from dialrank.streaming.feeds import pin_partition_layout, start_foreach_batch

REJECTION_REASONS = ("undated", "future", "late")
OVERTAKEN = "overtaken"

_COUNT_COLUMN_BY_TABLE = dict(zip(("fact_calls", "fact_leads", "fact_orders"), COUNTS))
_KEY_FIELDS = {"rep_id": LONG, "category": TEXT, "language_id": LONG}
_CLOSED_SCHEMA = schema(
    snapshot_date=DATE, **_KEY_FIELDS, **dict.fromkeys(COUNTS, LONG)
)
_REJECTED_SCHEMA = schema(
    reason=TEXT,
    table_name=TEXT,
    **{
        column.name: column.dataType
        for table in _COUNT_COLUMN_BY_TABLE
        for column in FACTS[table]
    },
)
_SECONDS_PER_DAY = 86_400


class WindowCloseout:
    """Write final counts to ``closed``, partitioned by Sunday, and rejected rows to ``set_aside``.

    A row is on time if its event time is at most ``grace_days`` before its load time, and not after
    it. A Sunday's window closes once an on-time row is dated more than ``grace_days`` after it. An
    ``overtaken`` row is excluded from windows that closed before it arrived but counts in open ones.
    """

    FEEDS = tuple(_COUNT_COLUMN_BY_TABLE)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_days: int = 14,
        weeks: int = WINDOW_WEEKS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._grace_days = grace_days
        self._weeks = weeks
        self._table = PartitionedTable(
            spark, f"{path}/closed", _CLOSED_SCHEMA, "snapshot_date"
        )
        self._finished = Ledger(self._table.folder / "_finished")

    def start(
        self,
        warehouse: Warehouse,
        period: Period = OPEN_ENDED,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start finalizing the Sundays in ``period``. The warehouse's ``FEEDS`` must be streams."""
        pin_partition_layout(
            self._spark, self._path, grace_days=self._grace_days, weeks=self._weeks
        )
        feeds = (
            warehouse[table].withColumn("table_name", F.lit(table))
            for table in self.FEEDS
        )
        events = union_by_name(feeds).withColumn("reason", self._reason())
        windows = self._windows(events.filter("reason IS NULL"), warehouse)
        write_batch = partial(self._store, warehouse, period)
        return start_foreach_batch(
            union_by_name([windows, events]), write_batch, self._path, interval
        )

    def closed(self) -> DataFrame:
        """Return the final counts for all committed Sundays."""
        return self._table.read(self._closed_sundays())

    def set_aside(self) -> DataFrame:
        """Return the full rejected rows with their ``table_name`` and ``reason``."""
        return self._spark.read.schema(_REJECTED_SCHEMA).parquet(
            f"{self._path}/set_aside"
        )

    def read(self) -> DataFrame:
        """Return the final counts with ``status`` 'closed', plus rejected row counts per reason.

        Each of the ``REJECTION_REASONS`` always has a row; 'overtaken' appears only if it occurred.
        """
        table_filters = (
            F.col("table_name") == table for table in _COUNT_COLUMN_BY_TABLE
        )
        default_reasons = self._spark.range(1).select(
            F.explode(F.lit(list(REJECTION_REASONS))).alias("reason")
        )
        reasons = union_by_name([self.set_aside(), default_reasons]).groupBy(
            F.col("reason").alias("status")
        )
        reasons = reasons.agg(
            *(
                F.count_if(condition).alias(name)
                for condition, name in zip(table_filters, COUNTS)
            )
        )
        return union_by_name(
            [self.closed().select(F.lit("closed").alias("status"), "*"), reasons]
        )

    def _closed_sundays(self) -> list[date]:
        entries = (self._finished[step] for step in self._finished.steps())
        return [
            date.fromisoformat(sunday)
            for entry in entries
            for sunday in entry["sundays"]
        ]

    def _reason(self) -> Column:
        event_time = F.col("activity_ts")
        load_time = F.col("loaded_at")
        grace = F.expr(f"INTERVAL {self._grace_days:d} DAYS")
        conditions = (
            event_time.isNull(),
            event_time > load_time,
            event_time < load_time - grace,
        )
        return F.coalesce(
            *(
                F.when(condition, reason)
                for condition, reason in zip(conditions, REJECTION_REASONS)
            )
        )

    def _windows(self, on_time_events: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Aggregate counts by window and key. Spark emits each result once, when its window closes.

        Rows excluded from the counts must still advance the watermark, but Spark would push a
        filter below it. They are grouped under a null key instead.
        """
        courses = warehouse["dim_semester"].withColumn("is_known", F.lit(True))
        is_lead = F.col("table_name") == "fact_leads"
        is_countable = F.col("is_known") & (~is_lead | is_quality_contact())
        # Count days from the Unix epoch (a Thursday) to keep windows independent of the time zone.
        midnight = F.unix_date(F.to_date("activity_ts")).cast("long") * _SECONDS_PER_DAY
        window = F.window("day", f"{7 * self._weeks + 1} days", "7 days", "3 days")
        last_day = F.expr(
            f"date_from_unix_date(unix_seconds(window.end) div {_SECONDS_PER_DAY} - 1)"
        )
        return (
            on_time_events.join(courses, "semester_key", "left")
            .join(warehouse["dim_lead_status"], "status_id", "left")
            .select(
                F.timestamp_seconds(midnight).alias("day"),
                *(
                    F.when(is_countable, F.col(column)).alias(column)
                    for column in _KEY_FIELDS
                ),
                *(
                    (F.col("table_name") == table).alias(name)
                    for table, name in _COUNT_COLUMN_BY_TABLE.items()
                ),
            )
            .withWatermark("day", f"{self._grace_days} days")
            .groupBy(window, *_KEY_FIELDS)
            .agg(*(F.count_if(column).alias(column) for column in COUNTS))
            .select(last_day.alias("snapshot_date"), *_KEY_FIELDS, *COUNTS)
        )

    def _store(
        self, warehouse: Warehouse, period: Period, batch: DataFrame, batch_id: int
    ) -> None:
        """Write a batch's closed windows and rejected rows. Replaying a batch is idempotent."""
        closed_through = F.lit(max(self._closed_sundays(), default=None))
        overtaken_reason = F.when(F.to_date("activity_ts") <= closed_through, OVERTAKEN)
        batch = batch.withColumn("reason", F.coalesce("reason", overtaken_reason))
        # Evaluating the batch commits the state store, so materialize it even if already written.
        output = materialize(
            batch.filter("reason IS NOT NULL OR snapshot_date IS NOT NULL")
        )
        if str(batch_id) in self._finished:
            return
        rejected = output.filter("reason IS NOT NULL").select(_REJECTED_SCHEMA.names)
        write_dataset(rejected, f"{self._path}/set_aside/batch={batch_id}")

        windows = output.filter("reason IS NULL").select(_CLOSED_SCHEMA.names)
        if sundays := self._table.slices_of(windows):
            first = max(sundays[0], period.first_sunday)
            last = min(sundays[-1], period.last_sunday)
            counts = filter_to_roster(
                windows, rostered_sundays(warehouse, first, last), "snapshot_date"
            )
            counts = counts.join(warehouse["dim_rep"], "rep_id", "semi").dropna(
                subset=["language_id"]
            )
            self._table.replace_slices(zero_uncategorised(counts), sundays)
            self._finished.record(
                str(batch_id), sundays=[day.isoformat() for day in sundays]
            )
