"""Exactly-once merging of change batches into a stored table, with recovery from partial writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from dialrank.sources.exports import write_dataset
from dialrank.sources.ledger import Ledger
from dialrank.sources.scratch import new_unique_folder, materialize, temporary_scratch
from dialrank.sources.tables import PartitionedTable

# The replacement rows and the values of the partitions that they overwrite.
Revision = tuple[DataFrame, Sequence[Any]]


@dataclass(frozen=True)
class BatchMerger:
    """Rewrites the partitions of ``table`` affected by a batch.

    The new rows depend on the existing rows, so a partial overwrite could be neither retried nor
    rolled back. The updated rows are therefore staged first. Committing the batch then only
    copies them into the table, which is idempotent.

    Updated rows may have extra columns, such as previous values. Only rows that match ``keep``
    are stored; ``log`` receives all updated rows and returns the batch's change log records.
    """

    table: PartitionedTable
    keep: Column | None = None
    log: Callable[[DataFrame], DataFrame] | None = None

    def merge(
        self,
        batch_id: str | int,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""

        def build_revision() -> Revision:
            materialized_updates = materialize(updates)
            partitions = self.table.slices_of(materialized_updates)
            return (
                merge_fn(self.table.read(partitions), materialized_updates),
                partitions,
            )

        self.apply(batch_id, build_revision)

    def apply(
        self, batch_id: str | int, build_revision: Callable[[], Revision]
    ) -> None:
        """Write the result of ``build_revision``, unless ``batch_id`` has already been applied."""
        if self.has_applied(batch_id):
            return
        self._refuse_to_overtake(str(batch_id))
        with temporary_scratch():
            staged_df = self._staged_rows(batch_id, build_revision)
            if self.log is not None:
                write_dataset(self.log(staged_df), self._log_path(batch_id))
            output_df = staged_df if self.keep is None else staged_df.filter(self.keep)
            self.table.replace_slices(
                output_df, self._ledger[f"{batch_id}.staged"]["slices"]
            )
            self._ledger.record(f"{batch_id}.applied")

    def adopt(self, batch_id: str | int, build_log: Callable[[], DataFrame]) -> None:
        """Seed the change log with ``build_log()`` if the table has data but no batch history."""
        if self.table.stored_slices() and not self._ledger.steps():
            write_dataset(build_log(), self._log_path(batch_id))
            self._ledger.record("adopted")

    def has_applied(self, batch_id: str | int) -> bool:
        return f"{batch_id}.applied" in self._ledger

    def is_unfinished(self, batch_id: str | int) -> bool:
        """Return whether the batch is staged but uncommitted, and so may be partially written."""
        return f"{batch_id}.staged" in self._ledger and not self.has_applied(batch_id)

    def logged(self, batch_id: str | int | None = None) -> DataFrame:
        """Read the change log for one batch, or for all batches with the ID in a ``batch`` column."""
        return self.table.spark.read.parquet(self._log_path(batch_id))

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.table.folder / "_batches" / "ledger")

    def _log_path(self, batch_id: str | int | None) -> str:
        folder = self.table.folder / "_batches" / "log"
        return (folder if batch_id is None else folder / f"batch={batch_id}").path

    def _staged_rows(
        self, batch_id: str | int, build_revision: Callable[[], Revision]
    ) -> DataFrame:
        reader = self.table.spark.read
        if f"{batch_id}.staged" in self._ledger:
            return reader.parquet(self._ledger[f"{batch_id}.staged"]["path"])
        updated_df, partitions = build_revision()
        path = new_unique_folder(
            self.table.folder / "_batches" / "staged", str(batch_id)
        ).path
        updated_df.write.parquet(path)
        self._ledger.record(
            f"{batch_id}.staged", path=path, slices=[str(p) for p in partitions]
        )
        return reader.schema(updated_df.schema).parquet(path)

    def _refuse_to_overtake(self, batch_id: str) -> None:
        """Raise if another batch is unfinished, since resuming it later would overwrite this one."""
        for folder in (self.table.folder / "_batches" / "staged").names():
            staged_batch_id = folder.rpartition("-")[0]
            if self.is_unfinished(staged_batch_id) and staged_batch_id != batch_id:
                raise RuntimeError(
                    f"batch {staged_batch_id} was stopped halfway; offer it again first"
                )
