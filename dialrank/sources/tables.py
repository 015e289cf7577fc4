"""Partitioned datasets that jobs update incrementally by overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialrank.sources.exports import WRITE_OPTIONS, write_dataset
from dialrank.sources.files import Location, create_overwrite_writer


class PartitionedTable:
    """A dataset partitioned by one non-null column, ``slice_column``: a date, month or bucket number.

    It uses Spark's standard folder layout, so any reader can open it. The partition count is bounded
    by the date range or the bucket count, so partition lists stay small as the table grows.
    ``sort_columns`` optionally sets the sort order within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_column: str,
        file_format: str = "parquet",
        sort_columns: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.slice_column = slice_column
        self.file_format = file_format
        self._order = sort_columns

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, skipping any that do not exist."""
        if partitions is None:
            self.folder.require("stored table")
        folders = [self.folder] if partitions is None else self._existing(partitions)
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        reader = reader.options(basePath=self.folder.path, mode="FAILFAST")
        return reader.load([folder.path for folder in folders]).select(
            self.schema.names
        )

    def stored_slices(self) -> list[str]:
        """Return the values of the existing partition folders, as strings."""
        prefix = f"{self.slice_column}="
        return [
            n.removeprefix(prefix) for n in self.folder.names() if n.startswith(prefix)
        ]

    def versions(self) -> dict[str, str]:
        """Return one file name per partition as its version; Spark uses new names on each rewrite."""
        partitions = self.stored_slices()
        return {
            p: max(f.names(), default="")
            for p, f in zip(partitions, self._existing(partitions))
        }

    def slices_of(self, df: DataFrame) -> list[Any]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            value for (value,) in df.select(self.slice_column).distinct().collect()
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table, deleting any progress metadata stored in its folder."""
        self._write(df, "static")

    def replace_slices(self, df: DataFrame, partitions: Iterable[Any]) -> None:
        """Overwrite ``partitions`` with ``df``, leaving all other partitions unchanged."""
        old_files = [
            (folder, folder.any_entry()) for folder in self._existing(partitions)
        ]
        self._write(df, "dynamic")
        # Dynamic overwrite skips partitions with no new rows, so clear any whose old file remains.
        for folder, old_file in old_files:
            if old_file is not None and old_file.exists():
                write_dataset(
                    self.read([]).drop(self.slice_column), folder.path, self.file_format
                )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.select(self.schema.names).hint(
            "rebalance", self.slice_column
        )
        if self._order:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                self.slice_column, *self._order
            )
        (
            create_overwrite_writer(rebalanced_df, self.folder.path)
            .format(self.file_format)
            .options(
                partitionOverwriteMode=overwrite_mode, **WRITE_OPTIONS[self.file_format]
            )
            .partitionBy(self.slice_column)
            .save()
        )

    def _existing(self, partitions: Iterable[Any]) -> list[Location]:
        existing_partitions = sorted(
            set(map(str, partitions)).intersection(self.stored_slices())
        )
        return [
            self.folder / f"{self.slice_column}={value}"
            for value in existing_partitions
        ]
