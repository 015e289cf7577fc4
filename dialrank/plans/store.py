"""Store and audit the warehouse and its ranks as co-located tables in one database."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import Period, sunday_on_or_before
from dialrank.functions.dates import is_sunday
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import count_sum, money_sum, sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.plans.rank_table import require_keys
from dialrank.ranking.history import rank_history
from dialrank.session import run_concurrently
from dialrank.sources.catalog_tables import (
    REP_WEEK_KEYS,
    CatalogTable,
    quote_identifier,
    quote_string_literal,
)
from dialrank.sources.checking import schema_errors
from dialrank.sources.files import Location
from dialrank.sources.schemas import DIMENSIONS, FACTS, RANK_HISTORY, WAREHOUSE
from dialrank.sources.scratch import temporary_scratch
from dialrank.sources.warehouse import WEEK_PARTITION, Warehouse

RANK_TABLE = "rank_history"

_FIRST_LOAD = "initial"
_LOAD_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_FACTS_PER_BUCKET = 5_000_000
_MIN_BUCKETS = 4
# The measure column that the audit sums for each fact table.
_AMOUNT_COLUMNS = {
    "fact_calls": "call_counter",
    "fact_leads": "lead_counter",
    "fact_orders": "order_counter",
    "fact_acquisitions": "student_counter",
    "fact_upsales": "upsales",
}


class WarehouseStore:
    """The eleven inputs and ``rank_history`` as tables in ``database``, stored under ``path``.

    Source rows and values are stored unchanged. Facts, roster and ranks are co-located; see
    ``sources.catalog_tables``. Facts also carry the ``load_name`` of the load that added them.
    Every step is safe to retry after a failure. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, database: str, path: str) -> None:
        self._spark = spark
        self._database = database
        self._folder = Location(spark, path)

    def read(
        self, table: str, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the week partitions that overlap ``date_range``."""
        df = self._table(table).read()
        if date_range is None:
            return df
        return df.filter(
            F.col(WEEK_PARTITION).between(*map(sunday_on_or_before, date_range))
        )

    def warehouse(self) -> Warehouse:
        """Return the stored inputs as a ``Warehouse`` that supports partition pruning by week."""
        return Warehouse(self.read)

    def replace(
        self, source: Warehouse, period: Period, buckets: int | None = None
    ) -> None:
        """Overwrite the facts and roster from ``source``, and the ranks with those for ``period``.

        Each KPI view task aggregates and sorts one bucket from all five fact tables. To bound task
        memory, the default is one bucket per 5 million fact rows.
        """
        buckets = buckets or _default_buckets(source)

        def write_ranks() -> None:
            with temporary_scratch():
                ranks = require_keys(rank_history(source, period.sundays))
                self._table(RANK_TABLE).replace(ranks, buckets)

        def write_table(table: str) -> None:
            partition_values = {"load_name": _FIRST_LOAD} if table in FACTS else {}
            self._table(table).replace(source[table], buckets, **partition_values)

        self._create_database()
        self._run(
            [
                write_ranks,
                *(partial(write_table, table) for table in [*FACTS, "roster"]),
            ]
        )

    def replace_dimensions(self, source: Warehouse) -> None:
        """Overwrite the five dimension tables, which the KPI view and ``append_ranks`` require."""
        self._create_database()
        self._run(
            partial(self._table(table).replace, source[table]) for table in DIMENSIONS
        )

    def replace_roster(self, source: Warehouse) -> None:
        """Overwrite the roster. A snapshot date must be in the roster before it can be ranked."""
        self._table("roster").replace(
            source["roster"], self._table("fact_calls").buckets()
        )

    def add_facts(
        self, source: Warehouse, load_name: str, tables: Iterable[str] = tuple(FACTS)
    ) -> None:
        """Add the facts from ``source``. Reusing a ``load_name`` overwrites that load's rows."""
        if load_name == _FIRST_LOAD or not _LOAD_NAME_PATTERN.fullmatch(load_name):
            raise ValueError(
                f"name a load with letters, digits, '.' and '-'; not {_FIRST_LOAD!r}"
            )

        def write_partition(table: str) -> None:
            self._table(table).replace_partition(source[table], load_name=load_name)

        self._run(partial(write_partition, table) for table in tables)

    def append_ranks(self, run_date: date) -> None:
        """Compute ranks from the stored inputs for the Sunday on or before ``run_date``.

        Only that week's partition is overwritten.
        """
        sunday = sunday_on_or_before(run_date)
        with temporary_scratch():
            ranks = require_keys(rank_history(self.warehouse(), [sunday]))
            self._table(RANK_TABLE).replace_partition(ranks, **{WEEK_PARTITION: sunday})

    def attach(self) -> None:
        """Register the stored tables in the catalog, for applications without a metastore."""
        self._folder.require("warehouse store")
        self._create_database()
        tables = map(self._table, [*WAREHOUSE, RANK_TABLE])
        self._run(table.attach for table in tables if table.is_stored())

    def _run(self, steps: Iterable[Callable[[], None]]) -> None:
        with schema_errors():
            run_concurrently(self._spark, steps)

    def _create_database(self) -> None:
        name = quote_identifier(self._database)
        location = quote_string_literal(self._folder.uri)
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    def _table(self, table: str) -> CatalogTable:
        name = f"{self._database}.{table}"
        path = (self._folder / table).path
        table_schema = RANK_HISTORY if table == RANK_TABLE else WAREHOUSE[table]
        if table in FACTS:
            return CatalogTable(
                self._spark, name, path, table_schema, "activity_ts", ["load_name"]
            )
        date_column = None if table in DIMENSIONS else "snapshot_date"
        return CatalogTable(self._spark, name, path, table_schema, date_column)


def weekly_audit(
    store: WarehouseStore, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Summarize rows, reps, amount, rostered rows and ranked rows per fact table and week.

    Facts are aggregated and joined within their buckets. The only shuffle carries one row per
    table, week and bucket. Rep counts are exact because each rep-week falls in a single bucket.
    """
    roster = store.read("roster", date_range).filter(is_sunday("snapshot_date"))
    rostered = roster.groupBy(*REP_WEEK_KEYS).agg(F.lit(True).alias("is_rostered"))
    ranked = store.read(RANK_TABLE, date_range).filter(is_ranked("rank_calls"))
    ranked = ranked.groupBy(*REP_WEEK_KEYS).agg(
        F.collect_set("language_id").alias("ranked_in")
    )
    amount = money_sum("amount").alias("amount")

    def count_rows_where(condition: Column) -> Column:
        return count_sum(F.when(condition, F.col("n_rows")))

    rep_week_totals = union_by_name(
        store.read(table, date_range)
        .groupBy(WEEK_PARTITION, *REP_WEEK_KEYS, "language_id")
        .agg(F.count("*").alias("n_rows"), money_sum(column).alias("amount"))
        .join(rostered, REP_WEEK_KEYS, "left")
        .join(ranked, REP_WEEK_KEYS, "left")
        .groupBy(F.lit(table).alias("table_name"), WEEK_PARTITION, *REP_WEEK_KEYS)
        .agg(
            *sum_measures("n_rows"),
            amount,
            count_rows_where(F.col("is_rostered")).alias("n_rostered"),
            count_rows_where(F.array_contains("ranked_in", F.col("language_id"))).alias(
                "n_ranked"
            ),
        )
        for table, column in _AMOUNT_COLUMNS.items()
    )
    return rep_week_totals.groupBy("table_name", WEEK_PARTITION).agg(
        *sum_measures("n_rows"),
        F.count("rep_id").alias("n_reps"),
        amount,
        *sum_measures("n_rostered", "n_ranked"),
    )


def _default_buckets(source: Warehouse) -> int:
    n_facts = union_by_name(source[table].select() for table in FACTS).count()
    return max(ceil(n_facts / _FACTS_PER_BUCKET), _MIN_BUCKETS)
