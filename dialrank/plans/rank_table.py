"""The persisted rank table, with backfill, append, resume and restate operations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import OTHER_SEGMENT, WINDOW_WEEKS, Period, sunday_on_or_before
from dialrank.functions.measures import sum_measures
from dialrank.operators.windows import Span, assign_snapshots
from dialrank.ranking.counts import COUNTS, activity_in_date_range
from dialrank.ranking.history import RANK_KEY, rank_history
from dialrank.sources.ledger import Ledger
from dialrank.sources.merging import BatchMerger, Revision
from dialrank.sources.schemas import RANK_HISTORY
from dialrank.sources.scratch import temporary_scratch
from dialrank.sources.tables import PartitionedTable
from dialrank.sources.warehouse import Warehouse

_RANK_COLUMNS = ("rank_calls", "rank_contacted")


def require_keys(ranks: DataFrame) -> DataFrame:
    """Add a check that raises at execution time if a rep, date, segment or language key is null."""
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in RANK_KEY))
    message = F.concat(
        F.lit("a rank row has a null key: "), F.to_json(F.struct(*RANK_KEY))
    )
    checked_rep_id = F.when(has_null_key, F.raise_error(message)).otherwise(
        F.col("rep_id")
    )
    return ranks.withColumn("rep_id", checked_rep_id)


class RankTable:
    """A Parquet table partitioned by snapshot date, with a ledger of completed snapshots per run."""

    def __init__(
        self, spark: SparkSession, path: str, weeks: int = WINDOW_WEEKS
    ) -> None:
        self._table = PartitionedTable(spark, path, RANK_HISTORY, "snapshot_date")
        self._progress = Ledger(self._table.folder / "_finished")
        self._weeks = weeks

    def read(self, sundays: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given snapshot dates."""
        return self._table.read(sundays)

    def backfill(self, warehouse: Warehouse, period: Period) -> None:
        """Overwrite the table with ranks for every Sunday in ``period``."""
        with temporary_scratch():
            self.replace(
                rank_history(warehouse, period.sundays, self._weeks), period.sundays
            )

    def replace(self, ranks: DataFrame, sundays: Sequence[date]) -> None:
        """Overwrite the table with precomputed ranks and mark ``sundays`` as complete."""
        self._table.replace_all(require_keys(ranks))
        self._record(self._next_run(), sundays)

    def append(self, warehouse: Warehouse, run_date: date) -> None:
        """Write the snapshot for the Sunday on or before ``run_date``, replacing that partition."""
        self._store(warehouse, [sunday_on_or_before(run_date)], self._next_run())

    def resume(
        self,
        warehouse: Warehouse,
        period: Period,
        sundays_per_step: int = 13,
        max_steps: int | None = None,
    ) -> None:
        """Backfill in steps, skipping snapshots already marked as complete.

        A snapshot is marked only after its step is written, so partial output from an interrupted
        run is overwritten. Use ``max_steps`` to split a long backfill across several runs.
        """
        completed = self.finished_sundays()
        run_id = self._next_run()
        pending = [sunday for sunday in period.sundays if sunday not in completed]
        for start in range(0, len(pending), sundays_per_step)[:max_steps]:
            self._store(warehouse, pending[start : start + sundays_per_step], run_id)

    def restate(
        self, warehouse: Warehouse, period: Period, loaded_since: date, batch_id: str
    ) -> DataFrame:
        """Recompute the snapshots in ``period`` affected by facts loaded since ``loaded_since``.

        Returns a change log of added or updated rows in the named segments, including reps whose
        rank changed only because of another rep's facts. The log is stored under ``batch_id``, and
        rerunning with the same id is a no-op.
        """

        def build_revision() -> Revision:
            sundays = self._sundays_fed_by(warehouse.loaded(since=loaded_since), period)
            restated = self._ranks(warehouse, sundays) if sundays else self.read([])
            return _with_previous_values(restated, self.read(sundays)), sundays

        self._table.folder.require("rank table")
        merger = BatchMerger(self._table, log=_build_change_log)
        merger.apply(batch_id, build_revision)
        return merger.logged(batch_id)

    def versions(self) -> dict[str, str]:
        """Map each snapshot date string to a version that changes on every partition rewrite."""
        return self._table.versions()

    def finished_sundays(self) -> dict[date, int]:
        """Map each completed snapshot date to the id of the latest run that wrote it."""
        entries = (self._progress[step] for step in self._progress.steps())
        return {
            date.fromisoformat(day): e["run"] for e in entries for day in e["sundays"]
        }

    def summary(self) -> DataFrame:
        """Return control totals per snapshot. ``written_by_run`` is null for incomplete ones."""
        map_args = (
            F.lit(value) for entry in self.finished_sundays().items() for value in entry
        )
        run_by_snapshot = F.create_map(*map_args).cast("map<date,int>")
        totals = (
            self.read()
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("rep_id").alias("n_reps"),
                *sum_measures(*COUNTS),
                *(F.sum(rank).alias(f"{rank}_sum") for rank in _RANK_COLUMNS),
            )
        )
        return totals.withColumn(
            "written_by_run", run_by_snapshot[F.col("snapshot_date")]
        )

    def _ranks(self, warehouse: Warehouse, sundays: Sequence[date]) -> DataFrame:
        return require_keys(rank_history(warehouse, sundays, self._weeks))

    def _store(
        self, warehouse: Warehouse, sundays: Sequence[date], run_id: int
    ) -> None:
        with temporary_scratch():
            self._table.replace_slices(self._ranks(warehouse, sundays), sundays)
        self._record(run_id, sundays)

    def _record(self, run_id: int, sundays: Sequence[date]) -> None:
        iso_dates = [sunday.isoformat() for sunday in sundays]
        self._progress.record(
            f"run-{run_id:06d}-from-{iso_dates[0]}", run=run_id, sundays=iso_dates
        )

    def _next_run(self) -> int:
        steps = self._progress.steps()
        return self._progress[steps[-1]]["run"] + 1 if steps else 1

    def _sundays_fed_by(self, facts: Warehouse, period: Period) -> list[date]:
        window = Span.trailing(self._weeks)
        sundays = period.sundays
        activity = activity_in_date_range(
            facts, COUNTS, window.dates(sundays), facts["dim_semester"]
        )
        date_buckets = activity.select("stretch").distinct()
        return self._table.slices_of(assign_snapshots(date_buckets, window, sundays))


def _with_previous_values(restated: DataFrame, existing: DataFrame) -> DataFrame:
    """Left join previous values as ``old``, except in ``OTHER_SEGMENT``, where keys can repeat."""
    named_segment_rows = existing.filter(F.col("segment_key") != OTHER_SEGMENT)
    previous = named_segment_rows.select(
        *RANK_KEY, F.struct(*COUNTS, *_RANK_COLUMNS).alias("old")
    )
    return restated.join(previous, RANK_KEY, "left")


def _build_change_log(compared: DataFrame) -> DataFrame:
    def has_changed(columns: Sequence[str]) -> Column:
        return F.struct(*columns) != F.struct(*(f"old.{column}" for column in columns))

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(has_changed(_RANK_COLUMNS), "rank")
        .when(has_changed(COUNTS), "counts")
    )
    change_log = compared.filter(F.col("segment_key") != OTHER_SEGMENT).select(
        *RANK_KEY,
        change_kind.alias("change_kind"),
        *COUNTS,
        F.col("old.rank_calls").alias("old_rank_calls"),
        "rank_calls",
        F.col("old.rank_contacted").alias("old_rank_contacted"),
        "rank_contacted",
    )
    return change_log.filter("change_kind IS NOT NULL")
