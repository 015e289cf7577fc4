"""Publish the monthly extract as compact JSON partitioned by month, plus a metadata record."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dialrank.reports.monthly import (
    Extract,
    content_aggregates,
    coverage,
    monthly_records,
    retention_aggregates,
)
from dialrank.reports.rows import report_rows
from dialrank.session import run_concurrently
from dialrank.sources.exports import read_json, write_dataset
from dialrank.sources.schemas import DATE, LONG, TEXT, extend_schema, schema
from dialrank.sources.scratch import materialize, temporary_scratch
from dialrank.sources.tables import PartitionedTable


class MonthlyBundle:
    """A directory with the ``facts`` and ``meta`` datasets, which contain no rep ids or names.

    ``facts`` is partitioned by month. A scoped extract also writes ``retention``: the KPI row
    counts before and after filtering, and the percentage retained.
    """

    def __init__(self, spark: SparkSession, path: str, extract: Extract) -> None:
        self._spark = spark
        self._path = path
        self.extract = extract
        facts_schema = extend_schema(extract.published_schema, month=TEXT)
        # Sort the output, because input order could leak the ordering of rep ids.
        sort_keys = [extract.short_keys[label] for label in extract.labels]
        self.facts = PartitionedTable(
            spark, f"{path}/facts", facts_schema, "month", "json", sort_keys
        )

    def publish(self, kpi: DataFrame, generated_at: datetime | None = None) -> None:
        """Overwrite the bundle with the extract built from ``kpi``."""
        with temporary_scratch():
            records = materialize(monthly_records(kpi, self.extract))
            writes = [
                partial(self.facts.replace_all, self.with_short_keys(records)),
                partial(
                    self.write_meta,
                    coverage(records, self.extract.filters),
                    generated_at,
                ),
            ]
            if self.extract.scope_tag is not None:
                retention = report_rows(kpi).agg(*retention_aggregates(self.extract))
                writes.append(
                    partial(write_dataset, retention, f"{self._path}/retention", "json")
                )
            run_concurrently(self._spark, writes)

    def publish_renamed(self, source: MonthlyBundle, pseudonym: Column) -> None:
        """Overwrite the bundle with a copy of ``source``, replacing ``rep`` with ``pseudonym``."""
        if source.facts.folder.uri == self.facts.folder.uri:
            raise ValueError(
                "a bundle cannot be renamed in place, where a stop would lose it"
            )
        with temporary_scratch():
            coverage_df = source.published_coverage()
            records = materialize(source.records().withColumn("rep", pseudonym))
            self.facts.replace_all(self.with_short_keys(records))
            self.write_meta(coverage_df)
        if self.extract.scope_tag is not None:
            retention_schema = schema(
                rows_before=LONG, rows_after=LONG, percent_kept=DoubleType()
            )
            retention = read_json(
                self._spark, f"{source._path}/retention", retention_schema
            )
            write_dataset(retention, f"{self._path}/retention", "json")

    def write_meta(
        self, coverage_df: DataFrame, generated_at: datetime | None = None
    ) -> None:
        """Write metadata from the facts' ``coverage``, using the keys the dashboard expects."""
        timestamp = (generated_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        fields = {
            "DateMin": F.col("date_min"),
            "DateMax": F.col("date_max"),
            "Months": F.col("months"),
        }
        if self.extract.by_language:
            fields |= {"Schools": F.col("segments"), "Languages": F.col("languages")}
        else:
            fields |= {"Segments": F.col("segments")}
        fields |= {
            "GeneratedAt": F.lit(timestamp.isoformat()),
            "TotalRows": F.col("total_rows"),
        }
        if self.extract.scope_tag is not None:
            fields |= {"Scope": F.lit(self.extract.scope_tag)}
        columns = [value.alias(key) for key, value in fields.items()]
        meta = coverage_df.agg(*content_aggregates(self.extract)).select(columns)
        write_dataset(meta, f"{self._path}/meta", "json")

    def published_coverage(self) -> DataFrame:
        """Return the published data's ``coverage``. Dates are only available at the bundle level."""
        meta_schema = schema(
            DateMin=DATE, DateMax=DATE, Languages=ArrayType(TEXT), Scope=TEXT
        )
        meta = read_json(self._spark, f"{self._path}/meta", meta_schema).first()
        expected_variant = self.extract.by_language, self.extract.scope_tag
        if (meta.Languages is not None, meta.Scope) != expected_variant:
            raise ValueError(
                f"{self._path} holds another extract than {self.extract.variant}"
            )
        missing_columns = {
            "n_rows": F.lit(None).cast(LONG),
            "date_min": F.lit(meta.DateMin).cast(DATE),
            "date_max": F.lit(meta.DateMax).cast(DATE),
        }
        return coverage(
            self.records().withColumns(missing_columns), self.extract.filters
        )

    def read(self) -> DataFrame:
        """Read the published records with their short keys."""
        return self.facts.read().drop("month")

    def records(self) -> DataFrame:
        """Read the records with full column names. Filtering on ``month`` prunes partitions."""
        return self.with_long_names(self.facts.read())

    def with_short_keys(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {key: F.col(c) for c, key in self.extract.short_keys.items()}
        )

    def with_long_names(self, facts: DataFrame) -> DataFrame:
        renames = {key: column for column, key in self.extract.short_keys.items()}
        return facts.drop("m").withColumnsRenamed(renames)
