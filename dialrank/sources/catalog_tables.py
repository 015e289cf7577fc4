"""Catalog tables partitioned and bucketed for joins on rep and week.

Tables with a date column are partitioned by ``week_start``, so that date filters prune partitions.
They are also bucketed by rep and ``week_no`` (the same Sunday as an integer, since Spark cannot
bucket by a partition column). Each rep-week is therefore in the same bucket of every table and can
be aggregated and joined without a shuffle. Bucketing by rep alone would also avoid the shuffle,
but would cause skew: a login with a third of all calls would be processed by a single task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialrank.functions.dates import week_start
from dialrank.sources.files import Location, require_safe_to_overwrite
from dialrank.sources.ledger import Ledger
from dialrank.sources.schemas import DATE, INT, TEXT, extend_schema
from dialrank.sources.warehouse import WEEK_PARTITION

REP_WEEK_KEYS = ["rep_id", "week_no"]

_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)


def quote_identifier(name: str) -> str:
    """Validate and quote an identifier such as ``sales.kpi_daily`` for use in SQL."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot be a catalog name; use letters, digits and '_'"
        )
    return ".".join(f"`{part}`" for part in name.split("."))


def quote_string_literal(value: object) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """An external Parquet table stored in its own directory.

    If ``date_column`` names a date or timestamp column, the table is partitioned by week and
    bucketed by rep and week. ``extra_partitions`` are string partition columns preceding the week.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: StructType,
        date_column: str | None = None,
        extra_partitions: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._name = quote_identifier(name)
        self._folder = Location(spark, path)
        self._columns = columns
        self._dated_by = date_column
        self._partitions = dict.fromkeys(extra_partitions, TEXT) | {
            WEEK_PARTITION: DATE
        }
        self._notes = Ledger(self._folder / "_layout")

    def read(self) -> DataFrame:
        """Refresh and read the table, including its partition and bucket columns."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def is_stored(self) -> bool:
        """Return whether a complete table is stored. False if ``replace`` failed midway."""
        return "layout" in self._notes

    def buckets(self) -> int | None:
        if not self.is_stored():
            raise FileNotFoundError(f"no table is stored at {self._folder.path}")
        return self._notes["layout"]["buckets"]

    def replace(
        self, rows: DataFrame, buckets: int | None = None, **partition_values: str
    ) -> None:
        """Overwrite the entire table, creating it if needed."""
        require_safe_to_overwrite(self._folder)
        self._define(buckets)
        self._overwrite(
            rows.withColumns({c: F.lit(v) for c, v in partition_values.items()}),
            buckets,
            {},
        )
        self._notes.record("layout", buckets=buckets)

    def replace_partition(self, rows: DataFrame, **values: object) -> None:
        """Overwrite only the partitions matching ``values`` with ``rows``."""
        self._overwrite(rows, self.buckets(), values)

    def attach(self) -> None:
        """Register the stored table in the catalog without reading or writing its data."""
        self._define(self.buckets())
        if self._dated_by:
            self._spark.catalog.recoverPartitions(self._name)

    @property
    def _stored_columns(self) -> StructType:
        if not self._dated_by:
            return self._columns
        return extend_schema(self._columns, week_no=INT, **self._partitions)

    def _define(self, buckets: int | None) -> None:
        """Create or recreate the catalog entry, unless it exists with the same bucket count."""
        if self._spark.catalog.tableExists(self._name):
            if self._own_entry().get("Num Buckets") == (buckets and str(buckets)):
                return
            self._spark.sql(f"DROP TABLE {self._name}")
        layout_ddl = f"""
            PARTITIONED BY ({", ".join(self._partitions)})
            CLUSTERED BY ({", ".join(REP_WEEK_KEYS)}) SORTED BY (rep_id) INTO {buckets} BUCKETS"""
        self._spark.sql(
            f"""CREATE TABLE {self._name} ({self._stored_columns.toDDL()})
            USING parquet OPTIONS (partitionOverwriteMode 'static')
            {layout_ddl if self._dated_by else ""} LOCATION {quote_string_literal(self._folder.uri)}"""
        )

    def _own_entry(self) -> dict[str, str]:
        """Return the table's catalog metadata. Raise unless it is external and at this location."""
        describe_rows = self._spark.sql(f"DESCRIBE EXTENDED {self._name}").collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        if (metadata.get("Type"), metadata.get("Location")) != (
            "EXTERNAL",
            self._folder.uri,
        ):
            raise FileExistsError(
                f"refusing to redefine {self._name}, which is kept elsewhere"
            )
        return metadata

    def _overwrite(
        self, rows: DataFrame, buckets: int | None, static_partitions: dict[str, object]
    ) -> None:
        if self._dated_by:
            week = week_start(self._dated_by)
            rows = rows.withColumns(
                {WEEK_PARTITION: week, "week_no": F.unix_date(week)}
            )
            # Rebalance to write one file per bucket and week, unless it is too large for one task.
            rows = rows.withColumn(
                "_bucket", F.pmod(F.hash(*REP_WEEK_KEYS), F.lit(buckets))
            )
            rows = rows.hint("rebalance", WEEK_PARTITION, "_bucket")
        values = (
            (
                f"{c} = {quote_string_literal(static_partitions[c])}"
                if c in static_partitions
                else c
            )
            for c in self._partitions
        )
        target = (
            f"{self._name} PARTITION ({', '.join(values)})"
            if static_partitions
            else self._name
        )
        rows = rows.select(
            *(
                name
                for name in self._stored_columns.names
                if name not in static_partitions
            )
        )
        self._spark.sql(f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=rows)
