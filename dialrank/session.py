"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def session_builder(app_name: str = "dialrank") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Rows fan out tenfold after some shuffles, so even a small partition is worth its own task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        # Each aggregation or sort allocates a page (up to 64 MB by default), even for tiny inputs.
        .config("spark.buffer.pageSize", "4m")
        # One refresh compiles more classes than fit in the default 100-entry codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Per-session class loaders force every new streaming query to recompile its generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Recording the Python call site of every column expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
