"""A merge-on-read table whose append cost depends on batch size, even for late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialrank.sources.exports import write_dataset
from dialrank.sources.files import Location
from dialrank.sources.ledger import Ledger
from dialrank.sources.merging import BatchMerger, Revision
from dialrank.sources.tables import PartitionedTable

COMPACT_EVERY = 16

# Maps each uncompacted batch's directory to the partitions it affects, oldest batch first.
_PendingBatches = dict[str, list[str]]


class BatchLog:
    """A log of batches with increasing ids, whose rows are merged on read by ``combine``.

    Each batch is written to one of ``compact_every`` slot directories under ``recent``. Before a
    slot is reused, all slots are compacted into the affected partitions of ``settled``. ``combine``
    must keep rows within their partition and give the same result on partially merged input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._recent = Location(spark, f"{path}/recent")
        self._settled = PartitionedTable(
            spark, f"{path}/settled", schema, partition_column
        )
        self._merger = BatchMerger(self._settled)
        self._combine = combine
        self._compact_every = compact_every

    def __contains__(self, batch: int) -> bool:
        return batch <= self._newest()[0]

    def append(self, batch: int, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Write a batch unless it replays the latest one. Return its stored rows and partitions."""
        latest_batch, pending = self._newest()
        if batch < latest_batch:
            raise ValueError(
                f"batch {batch} comes after batch {latest_batch}; was a checkpoint lost?"
            )
        if batch > latest_batch:
            slot = f"slot-{batch % self._compact_every}"
            if slot in pending or (
                pending and self._merger.is_unfinished(latest_batch)
            ):
                self.compact()
            if pending and self._merger.has_applied(latest_batch):
                pending = {}
            write_dataset(
                df.select(self._settled.schema.names), (self._recent / slot).path
            )
            pending[slot] = list(
                map(str, self._settled.slices_of(self._batches([slot])))
            )
            self._ledger(slot).record(str(batch), **pending)
        slot, partitions = pending.popitem()
        return self._batches([slot]), partitions

    def compact(self) -> None:
        """Merge pending batches into the base table, resuming any interrupted compaction."""
        latest_batch, pending = self._newest()
        partitions = _affected_partitions(pending)

        def merge_pending() -> Revision:
            return self._combine(self._parts(partitions, pending)), partitions

        if pending:
            self._merger.apply(latest_batch, merge_pending)

    def slices(self) -> list[str]:
        """Return the partition values written by any batch, as strings."""
        return sorted(
            {*self._settled.stored_slices(), *_affected_partitions(self._pending())}
        )

    def parts(self, partitions: Iterable[Any]) -> DataFrame:
        """Read the partitions' unmerged rows, so that callers can filter before ``combine``."""
        return self._parts(list(map(str, partitions)), self._pending())

    def read(self) -> DataFrame:
        """Read the full table, merging only the partitions affected by pending batches."""
        self._recent.require("stored table")
        pending = self._pending()
        affected_partitions = _affected_partitions(pending)
        unaffected_df = self._settled.read(
            set(self._settled.stored_slices()).difference(affected_partitions)
        )
        merged_df = self._combine(self._parts(affected_partitions, pending))
        return merged_df.select(unaffected_df.columns).union(unaffected_df)

    def _parts(self, partitions: list[str], pending: _PendingBatches) -> DataFrame:
        base_df = self._settled.read(partitions)
        slots = [
            slot
            for slot, slot_partitions in pending.items()
            if set(slot_partitions).intersection(partitions)
        ]
        partition_filter = F.col(self._settled.slice_column).isin(partitions)
        return (
            self._batches(slots).filter(partition_filter).union(base_df)
            if slots
            else base_df
        )

    def _batches(self, slots: Iterable[str]) -> DataFrame:
        reader = self._settled.spark.read.schema(self._settled.schema)
        return reader.parquet(*((self._recent / slot).path for slot in slots))

    def _ledger(self, slot: str) -> Ledger:
        return Ledger(self._recent / slot / "_written")

    def _newest(self) -> tuple[int, _PendingBatches]:
        """Return the latest committed batch id and the batches pending as of that commit."""
        slots = self._recent.names()
        committed = [
            (int(batch), slot) for slot in slots for batch in self._ledger(slot).steps()
        ]
        if not committed:
            return -1, {}
        batch, slot = max(committed)
        return batch, self._ledger(slot)[str(batch)]

    def _pending(self) -> _PendingBatches:
        latest_batch, pending = self._newest()
        if pending and self._merger.is_unfinished(latest_batch):
            raise RuntimeError(
                "the table is being compacted; if that stopped, compact it again"
            )
        return pending if pending and not self._merger.has_applied(latest_batch) else {}


def _affected_partitions(pending: _PendingBatches) -> list[str]:
    return sorted(
        {partition for partitions in pending.values() for partition in partitions}
    )
