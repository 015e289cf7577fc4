"""Track the dates on which each rep's sample size reached medium and high confidence."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialrank.config import HIGH_CONFIDENCE, MEDIUM_CONFIDENCE
from dialrank.functions.dates import month_start
from dialrank.functions.labels import confidence_tier, meets_threshold
from dialrank.functions.measures import sum_measures
from dialrank.operators.groups import top_per_group
from dialrank.operators.joins import union_by_name
from dialrank.sources.batch_log import COMPACT_EVERY, BatchLog
from dialrank.sources.schemas import DATE, LONG, TEXT, schema
from dialrank.sources.scratch import materialize
from dialrank.streaming.feeds import pin_partition_layout, start_foreach_batch

_REP_KEYS = ["segment", "rep_id"]
_VOLUME_COLUMNS = ("calls", "contacted")
_THRESHOLDS = {"medium_date": MEDIUM_CONFIDENCE, "high_date": HIGH_CONFIDENCE}

_TOTALS_FIELDS = {"segment": TEXT, "rep_id": LONG, "calls": LONG, "contacted": LONG}
_DAILY_VOLUMES_SCHEMA = schema(**_TOTALS_FIELDS, activity_date=DATE, month=DATE)
_MILESTONES_SCHEMA = schema(
    **_TOTALS_FIELDS,
    confidence=TEXT,
    medium_date=DATE,
    high_date=DATE,
    bucket=LONG,
    batch=LONG,
)


class ConfidenceMilestones:
    """Maintain two batch logs: per-rep daily volumes in ``days`` and the derived ``milestones``.

    Late-arriving rows can change a milestone date, so running totals alone are insufficient state.
    Each rep in a batch is rolled back to their earliest activity date in that batch and recomputed
    from there. Unaffected reps are neither recomputed nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_buckets: int = 8,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._path = path
        self._n_buckets = n_buckets
        self._bucket = F.pmod(F.xxhash64("rep_id"), F.lit(n_buckets))
        create_log = partial(BatchLog, spark, compact_every=compact_every)
        self._days = create_log(
            f"{path}/days", _DAILY_VOLUMES_SCHEMA, "month", _aggregate_by_day
        )
        self._milestones = create_log(
            f"{path}/milestones", _MILESTONES_SCHEMA, "bucket", _newest
        )

    def start(self, kpi: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start updating milestones from a stream of KPI rows."""
        pin_partition_layout(kpi.sparkSession, self._path, n_buckets=self._n_buckets)
        rows = kpi.filter("segment IS NOT NULL").select(
            *_TOTALS_FIELDS, "activity_date"
        )
        return start_foreach_batch(rows, self._absorb, self._path, interval)

    def read(self) -> DataFrame:
        return self._milestones.read().drop("bucket", "batch")

    def compact(self) -> None:
        """Compact recent batches immediately. Call only while the stream is stopped."""
        self._days.compact()
        self._milestones.compact()

    def _absorb(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id in self._milestones:
            return
        incoming, months = self._days.append(batch_id, _aggregate_by_day(rows))
        affected_reps = materialize(
            incoming.groupBy(*_REP_KEYS).agg(F.min("activity_date").alias("since"))
        )
        daily_volumes = self._days.parts(
            m for m in self._days.slices() if months and m >= min(months)
        )
        recent = daily_volumes.join(affected_reps, _REP_KEYS).filter(
            "activity_date >= since"
        )
        stored = _newest(
            self._milestones.parts(self._milestones.slices()).join(
                affected_reps, _REP_KEYS
            )
        )
        recomputed = _recompute_milestones(
            union_by_name([_roll_back_totals(stored, recent, incoming), recent])
        )
        metadata_columns = {"bucket": self._bucket, "batch": F.lit(batch_id).cast(LONG)}
        self._milestones.append(batch_id, recomputed.withColumns(metadata_columns))


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    daily_volumes = rows.groupBy(*_REP_KEYS, "activity_date").agg(
        *sum_measures(*_VOLUME_COLUMNS)
    )
    return daily_volumes.withColumn("month", month_start("activity_date"))


def _newest(results: DataFrame) -> DataFrame:
    return top_per_group(results, _REP_KEYS, [F.desc("batch")], 1)


def _roll_back_totals(
    stored: DataFrame, recent: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return undated baseline rows that sum to each rep's totals before their ``since`` date.

    ``stored`` already includes the ``recent`` volumes from that date on, except for ``incoming``.
    """
    prior_milestones = {
        name: F.when(F.col(name) < F.col("since"), F.col(name)) for name in _THRESHOLDS
    }
    negated = recent.withColumns({volume: -F.col(volume) for volume in _VOLUME_COLUMNS})
    adjustments = (
        union_by_name([negated, incoming])
        .groupBy(*_REP_KEYS)
        .agg(*sum_measures(*_VOLUME_COLUMNS))
    )
    return union_by_name([stored.withColumns(prior_milestones), adjustments])


def _recompute_milestones(rows: DataFrame) -> DataFrame:
    """Derive milestones from running totals. Undated rows sort first; same-day rows share a total."""
    cumulative_window = Window.partitionBy(*_REP_KEYS).orderBy(
        F.asc_nulls_first("activity_date")
    )
    running_totals = rows.withColumns(
        {f"{v}_so_far": F.sum(v).over(cumulative_window) for v in _VOLUME_COLUMNS}
    )

    def milestone_date(name: str) -> Column:
        threshold_met = meets_threshold(
            _THRESHOLDS[name], "calls_so_far", "contacted_so_far"
        )
        return F.min(
            F.coalesce(name, F.when(threshold_met, F.col("activity_date")))
        ).alias(name)

    reps = running_totals.groupBy(*_REP_KEYS).agg(
        *sum_measures(*_VOLUME_COLUMNS), *map(milestone_date, _THRESHOLDS)
    )
    return reps.withColumn("confidence", confidence_tier())
