"""Helpers for streaming files from a landing directory and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialrank.sources.checking import schema_errors, read_parquet_strict
from dialrank.sources.files import Location
from dialrank.sources.ledger import Ledger
from dialrank.sources.schemas import INPUTS
from dialrank.sources.scratch import temporary_scratch


def read_file_stream(
    spark: SparkSession,
    landing_path: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<landing_path>/<table>`` using the declared schema.

    A file with a missing column fails the stream before any of its rows are counted.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return read_parquet_strict(
        reader, f"{landing_path}/{table}", INPUTS[table], f"feed {table}"
    )


def read_file_streams(
    spark: SparkSession,
    landing_path: str,
    tables: Iterable[str],
    max_files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Call ``read_file_stream`` for each table and return a mapping for ``Warehouse.with_tables``."""
    return {
        table: read_file_stream(spark, landing_path, table, max_files_per_batch)
        for table in tables
    }


def pin_partition_layout(spark: SparkSession, target: str, **layout: int) -> None:
    """Record a job's partition layout and raise if the job is restarted with a different one."""
    ledger = Ledger(Location(spark, f"{target}/_checkpoints"))
    if "layout" not in ledger:
        ledger.record("layout", **layout)
    elif ledger["layout"] != layout:
        raise ValueError(f"{target} was built with {ledger['layout']}, not {layout}")


def create_checkpointed_writer(
    stream: DataFrame, target: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` if none is given.

    The checkpoint is stored under ``target`` because batch IDs are only meaningful for the tables
    built from those batches.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{target}/_checkpoints/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each batch. A restart may replay the last batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            on_batch(batch, batch_id)

    return (
        create_checkpointed_writer(stream, target, "batches", interval)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        with schema_errors():
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
