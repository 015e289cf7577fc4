"""The persisted daily totals table, with incremental updates from new facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import OPEN_ENDED, Period
from dialrank.functions.measures import sum_measures
from dialrank.kpi.daily import DAILY_KEY, any_nonzero, compute_daily_totals
from dialrank.operators.joins import union_by_name
from dialrank.sources.merging import BatchMerger
from dialrank.sources.schemas import DAILY_MEASURES, DAILY_TOTALS
from dialrank.sources.tables import PartitionedTable
from dialrank.sources.warehouse import Warehouse


class DailyTotalsTable:
    """A Parquet table partitioned by day, or by week if ``slice_by`` is ``rank_date``.

    The measures are additive and a missing row means all zeros, so new totals can be added to the
    existing ones and only the affected partitions are rewritten.
    Use the same period for every batch: later batches do not backfill facts that fell outside it.
    """

    def __init__(
        self, spark: SparkSession, path: str, slice_by: str = "activity_date"
    ) -> None:
        self._table = PartitionedTable(spark, path, DAILY_TOTALS, slice_by)

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, warehouse: Warehouse, period: Period = OPEN_ENDED) -> None:
        """Overwrite the table with totals computed from ``warehouse``."""
        self._table.replace_all(compute_daily_totals(warehouse, period))

    def merge_facts(
        self, new_facts: Warehouse, batch_id: str, period: Period = OPEN_ENDED
    ) -> DataFrame:
        """Merge a warehouse containing only new facts, unless ``batch_id`` was already applied.

        Returns the rows that the batch inserted, updated or deleted, with their post-merge values.
        """
        merger = BatchMerger(self._table, keep=any_nonzero(), log=_net_changes)
        merger.merge(batch_id, compute_daily_totals(new_facts, period), _added)
        return merger.logged(batch_id)


def _added(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    old = stored.withColumn("is_new", F.lit(False))
    new = arrived.withColumn("is_new", F.lit(True))
    combined = union_by_name([old, new])
    return combined.groupBy(*DAILY_KEY, "rank_date").agg(
        *sum_measures(*DAILY_MEASURES),
        F.bool_and("is_new").alias("is_new"),
        F.bool_or("is_new").alias("is_changed"),
    )


def _net_changes(merged: DataFrame) -> DataFrame:
    change_kind = (
        F.when(F.col("is_new"), "insert")
        .when(any_nonzero(), "update")
        .otherwise("delete")
    )
    return merged.filter("is_changed").select(
        *DAILY_TOTALS.names, change_kind.alias("change_kind")
    )
