"""Streaming jobs that maintain the latest version of each call and weekly call volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialrank.functions.dates import week_start
from dialrank.functions.measures import count_sum, sum_measures
from dialrank.sources.batch_log import COMPACT_EVERY, BatchLog
from dialrank.sources.exports import write_dataset
from dialrank.sources.schemas import (
    DATE,
    FACTS,
    LONG,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from dialrank.streaming.feeds import (
    create_checkpointed_writer,
    pin_partition_layout,
    start_foreach_batch,
)

_CALLS_SCHEMA = FACTS["fact_calls"]
_LATEST_CALLS_SCHEMA = extend_schema(
    _CALLS_SCHEMA, first_loaded_at=TIME, n_deliveries=LONG, id_range=LONG
)
_WEEKLY_VOLUME_SCHEMA = schema(
    week_start=DATE,
    category=TEXT,
    language_id=LONG,
    n_rows=LONG,
    calls=LONG,
    n_late=LONG,
)

IDS_PER_PARTITION = 1_000_000_000
_STATE_PARTITIONS = 4


class LatestCalls:
    """Maintains one row per call: its latest loaded version, delivery count and first load time.

    Batches are appended unchanged and deduplicated on read or during compaction. The table is
    partitioned into ranges of ``ids_per_slice`` IDs, modulo ``n_slices``. New calls have nearby IDs,
    so old partitions are not rewritten. Set ``ids_per_slice`` to roughly one day's ID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_slice: int = IDS_PER_PARTITION,
        n_slices: int = 4096,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._path = path
        self._log = BatchLog(
            spark,
            path,
            _LATEST_CALLS_SCHEMA,
            "id_range",
            _get_latest_versions,
            compact_every,
        )
        self._layout = {"ids_per_slice": ids_per_slice, "n_slices": n_slices}
        self._id_range = F.expr(f"pmod(call_id div {ids_per_slice:d}, {n_slices:d})")

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts ``calls`` into the table."""
        pin_partition_layout(calls.sparkSession, self._path, **self._layout)
        updates = calls.withColumns(
            {
                "first_loaded_at": F.col("loaded_at"),
                "n_deliveries": F.lit(1).cast(LONG),
                "id_range": self._id_range,
            }
        )
        return start_foreach_batch(updates, self._upsert, self._path, interval)

    def read(self) -> DataFrame:
        return self._log.read().drop("id_range")

    def compact(self) -> None:
        """Compact the batch log now. Call this only while the stream is stopped."""
        self._log.compact()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        self._log.append(batch_id, updates)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each call, with its first load time and delivery count.

    Versions with the same load time are duplicates, so ``max_by`` is safe to apply per column.
    """
    return versions.groupBy("id_range", "call_id").agg(
        *(
            F.max_by(column, "loaded_at").alias(column)
            for column in _CALLS_SCHEMA.names[1:]
        ),
        F.min("first_loaded_at").alias("first_loaded_at"),
        *sum_measures("n_deliveries"),
    )


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for reading the input stream of a ``WeeklyCallVolume``.

    A stream's state partition count is fixed to the session's shuffle partition count at first
    start, and each partition commits files in every batch. The weekly state needs very few.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    return session


class WeeklyCallVolume:
    """Writes call counts by week, category and language to ``totals``, and late calls to ``late``.

    A week closes ``grace_days`` after its end. Lateness is based on each row's load time rather than
    a watermark, which one incorrectly future-dated row would advance past every open week. The state
    has one row per week, category and language, regardless of call volume.
    """

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 7) -> None:
        self._spark = spark
        self._path = path
        self._grace_days = grace_days

    def start(
        self, calls: DataFrame, semesters: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start two queries: one updates the totals and the other writes late-arriving calls."""
        enriched_calls = (
            calls.filter("activity_ts IS NOT NULL")
            .join(semesters, "semester_key")
            .withColumn("week_start", week_start("activity_ts"))
        )
        is_late = self._is_late()
        totals = enriched_calls.groupBy("week_start", "category", "language_id").agg(
            F.count_if(~is_late).alias("n_rows"),
            count_sum(F.when(~is_late, F.col("call_counter"))).alias("calls"),
            F.count_if(is_late).alias("n_late"),
        )
        totals_query = (
            create_checkpointed_writer(totals, self._path, "totals", interval)
            .outputMode("complete")
            .foreachBatch(
                lambda batch_df, _: write_dataset(batch_df, f"{self._path}/totals")
            )
            .start()
        )
        late_calls = enriched_calls.filter(is_late).select(_CALLS_SCHEMA.names)
        late_writer = create_checkpointed_writer(
            late_calls, self._path, "late", interval
        )
        return [totals_query, late_writer.format("parquet").start(f"{self._path}/late")]

    def read(self) -> DataFrame:
        return self._spark.read.schema(_WEEKLY_VOLUME_SCHEMA).parquet(
            f"{self._path}/totals"
        )

    def late_calls(self) -> DataFrame:
        return self._spark.read.schema(_CALLS_SCHEMA).parquet(f"{self._path}/late")

    def _is_late(self) -> Column:
        cutoff = F.date_add("week_start", 7 + self._grace_days).cast(TIME)
        return F.col("loaded_at") >= cutoff
