"""The sales warehouse: five fact tables, five dimension tables and the weekly roster."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import sunday_on_or_before
from dialrank.functions.dates import to_timestamp_ntz, within_days
from dialrank.sources.checking import read_parquet
from dialrank.sources.schemas import FACTS, INPUTS, WAREHOUSE, check_schema

# Optional partition columns for fact tables: the date or week of ``activity_ts``, or the date of
# ``loaded_at``. When present, they are used for partition pruning.
ACTIVITY_PARTITION = "activity_date"
WEEK_PARTITION = "week_start"
LOAD_PARTITION = "load_date"


def read_input(
    spark: SparkSession, folder: str, table: str, strict: bool = False
) -> DataFrame:
    """Read one of the declared inputs from ``<folder>/<table>.parquet``."""
    return read_parquet(
        spark, f"{folder}/{table}.parquet", INPUTS[table], f"table {table}", strict
    )


class Warehouse:
    """Provides access to the input tables by name, as in ``warehouse["fact_calls"]``.

    Tables are loaded lazily on first access, so a job needs only the tables that it reads.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(load_table)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, strict: bool = False
    ) -> Warehouse:
        """Create a warehouse from ``<folder>/<table>.parquet`` paths, each a file or a folder.

        One file per table is validated on first access. With ``strict``, every scan also validates
        all the files that it reads, at the cost of column pruning.
        """
        return cls(lambda table: read_input(spark, folder, table, strict))

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> Warehouse:
        """Use the catalog tables or views named ``<prefix><table>``, such as ``sales.fact_calls``."""
        return cls(lambda table: _validate_input(spark.table(prefix + table), table))

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Warehouse:
        """Create a warehouse from existing DataFrames, such as tables read over JDBC."""
        return cls(lambda table: _validate_input(frames[table], table))

    def __getitem__(self, table: str) -> DataFrame:
        df = self._open(table)
        expected_columns = WAREHOUSE[table].names
        return df if df.columns == expected_columns else df.select(expected_columns)

    def with_tables(self, frames: Mapping[str, DataFrame]) -> Warehouse:
        """Return a copy with the given tables overridden, for example by streaming DataFrames."""
        overrides = {table: _validate_input(df, table) for table, df in frames.items()}
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self._open(table)
        )

    def map_facts(self, transform: Callable[[DataFrame], DataFrame]) -> Warehouse:
        """Return a copy with ``transform`` applied to every fact table."""
        return Warehouse(
            lambda name: transform(self._open(name)) if name in FACTS else self[name]
        )

    def during(self, first_day: date, last_day: date) -> Warehouse:
        """Return a copy with facts filtered to the given activity date range, inclusive."""
        start_dates = {
            ACTIVITY_PARTITION: first_day,
            WEEK_PARTITION: sunday_on_or_before(first_day),
        }
        partition_filters = {
            name: F.col(name).between(start, last_day)
            for name, start in start_dates.items()
        }
        return self._narrowed(
            within_days("activity_ts", first_day, last_day), partition_filters
        )

    def loaded(
        self, since: date | None = None, before: date | None = None
    ) -> Warehouse:
        """Return a copy with facts filtered to ``since <= loaded_at < before``."""
        row_filter = partition_filter = F.lit(True)
        if since is not None:
            row_filter &= F.col("loaded_at") >= to_timestamp_ntz(since)
            partition_filter &= F.col(LOAD_PARTITION) >= F.to_date(
                to_timestamp_ntz(since)
            )
        if before is not None:
            row_filter &= F.col("loaded_at") < to_timestamp_ntz(before)
            partition_filter &= F.col(LOAD_PARTITION) <= F.to_date(
                to_timestamp_ntz(before)
            )
        return self._narrowed(row_filter, {LOAD_PARTITION: partition_filter})

    def _narrowed(
        self, row_filter: Column, partition_filters: Mapping[str, Column]
    ) -> Warehouse:
        def apply_filters(facts: DataFrame) -> DataFrame:
            predicates = (
                predicate
                for column, predicate in partition_filters.items()
                if column in facts.columns
            )
            return facts.filter(reduce(and_, predicates, row_filter))

        return self.map_facts(apply_filters)


def _validate_input(df: DataFrame, table: str) -> DataFrame:
    check_schema(df.schema, WAREHOUSE[table], f"table {table}")
    return df
