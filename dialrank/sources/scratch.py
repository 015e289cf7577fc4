"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing a result that is needed twice cuts its lineage in a way that survives the loss of any
executor. It also gives the result a true size, so Spark broadcasts it exactly when it is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise joins by a shuffle whose hot partitions it
can split. For that reason the library forces a broadcast only for data of a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4
from weakref import WeakSet

from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession

from dialrank.sources.files import Location

_scoped_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder all executors can access: the checkpoint folder or one in the SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (Location(spark, warehouse_dir) / "_scratch").path


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's subfolder of the shared folder."""
    return Location(spark, get_shared_folder(spark)) / spark.sparkContext.applicationId


def new_unique_folder(parent: Location, label: str) -> Location:
    """Return a unique path under ``parent``, tracked by the active ``temporary_scratch``, if any."""
    folder = parent / f"{label}-{uuid4().hex}"
    scoped_folders = _scoped_scratch_locations.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder."""
    return new_unique_folder(get_application_folder(spark), label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, unless already materialized."""
    if rows in _materialized:
        return rows
    return _stored(rows, new_scratch_folder(rows.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    path = new_scratch_folder(spark, "table")
    with temporary_scratch():
        return _stored(build(), path)


def collect_via_scratch_table(rows: DataFrame) -> list[tuple[Any, ...]]:
    """Collect a bounded number of large rows through a scratch table, in no guaranteed order.

    ``collect`` copies each value repeatedly on the JVM heap, using many times the size of the
    result in memory. Files are streamed through a small buffer instead.
    """
    spark, records = rows.sparkSession, []
    with temporary_scratch(), TemporaryDirectory() as temp_dir:
        table = new_unique_folder(get_application_folder(spark), "rows")
        rows.write.parquet(table.path)
        local_path = Path(temp_dir, "rows").resolve()
        target = Location(spark, f"file:{local_path}")
        table.file_system.copyToLocalFile(
            False, table.hadoop_path, target.hadoop_path, True
        )
        for path in local_path.glob("part-*"):
            with ParquetFile(path) as file:
                for batch in file.iter_batches(batch_size=1, use_threads=False):
                    records.append(tuple(column[0].as_py() for column in batch.columns))
    return records


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits successfully.

    Intended for jobs that write their own output. On failure the folders are kept, since a retry
    may need them.
    """
    scoped_folders: list[Location] = []
    token = _scoped_scratch_locations.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
    for folder in scoped_folders:
        folder.file_system.delete(folder.hadoop_path, True)
