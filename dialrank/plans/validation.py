"""Validate warehouse tables for duplicate rows, null keys and orphaned foreign keys."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dialrank.functions.dates import is_sunday
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import (
    union_by_name,
    with_exists_flag,
    with_exists_flag_skewed,
)
from dialrank.session import run_concurrently
from dialrank.sources.checking import schema_errors
from dialrank.sources.exports import write_dataset
from dialrank.sources.schemas import DIMENSIONS, FACTS, WAREHOUSE
from dialrank.sources.scratch import materialize, temporary_scratch
from dialrank.sources.warehouse import Warehouse

NULL_KEY = "null_key"

# Maps each foreign key column to the dimension table it references.
_LOOKUPS = {
    "semester_key": "dim_semester",
    "language_id": "dim_language",
    "status_id": "dim_lead_status",
    "order_type_id": "dim_order_type",
    "first_order_type_id": "dim_order_type",
}
_DATE_COLUMNS = {**dict.fromkeys(FACTS, "activity_ts"), "roster": "snapshot_date"}
# A rep with more than 1/N of all rows is a hot key, so there are always fewer than N hot keys.
_HOT_KEY_DIVISOR = 100_000


def validate_warehouse(
    spark: SparkSession, warehouse: Warehouse, quarantine_path: str
) -> DataFrame:
    """Return validation counts per table and copy invalid rows to ``<quarantine_path>/<table>``.

    A missing table, a missing column or a type mismatch fails before anything is written; open the
    warehouse as ``strict`` to check the schema of every file. Invalid rows are not removed from the
    source: other jobs still read them and apply their own rules.

    Each table is scanned twice: once to count rows per rep and once to validate its keys.
    """
    with temporary_scratch(), schema_errors():
        rep_counts = materialize(
            union_by_name(_rep_counts(warehouse[table], table) for table in WAREHOUSE)
        )
        table_counts = rep_counts.groupBy("table_name").agg(
            *sum_measures("n_rows", "n_repeats")
        )
        table_counts = {table: counts for table, *counts in table_counts.collect()}
        # dim_rep grows with the data, so join facts to the small set of ids missing from it.
        rep_ids = rep_counts.select("rep_id").distinct()
        unknown_reps = materialize(
            rep_ids.join(warehouse["dim_rep"], "rep_id", "left_anti")
        )
        total_rows = sum(n_rows for n_rows, _ in table_counts.values())
        hot_keys = (
            rep_counts.filter(F.col("n_rows") > total_rows // _HOT_KEY_DIVISOR)
            .select("rep_id")
            .distinct()
        )
        hot_keys = materialize(
            with_exists_flag(hot_keys, "rep_id", unknown_reps, "is_stranger")
        )

        def validate_table(table: str) -> DataFrame:
            flagged_df = _with_reject_reason(warehouse, table, unknown_reps, hot_keys)
            return _quarantine_invalid_rows(
                flagged_df,
                table,
                f"{quarantine_path}/{table}",
                *table_counts.get(table, (0, 0)),
            )

        return union_by_name(
            run_concurrently(
                spark, [partial(validate_table, table) for table in WAREHOUSE]
            )
        )


def _rep_counts(df: DataFrame, table: str) -> DataFrame:
    """Count rows and duplicates per rep.

    Duplicate detection is the only step that shuffles every row, so it uses few columns. A load
    never contains two versions of a fact, so the id and load time identify the whole row.
    """
    dedup_keys = (
        [df.columns[0], "loaded_at", "rep_id"] if table in FACTS else df.columns
    )
    rep_id = F.col("rep_id") if table in _DATE_COLUMNS else F.lit(None).cast("long")
    return (
        df.groupBy(dedup_keys)
        .count()
        .groupBy(F.lit(table).alias("table_name"), rep_id.alias("rep_id"))
        .agg(
            F.sum("count").alias("n_rows"), F.sum(F.col("count") - 1).alias("n_repeats")
        )
    )


def _with_reject_reason(
    warehouse: Warehouse, table: str, unknown_reps: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return the table with a ``reason`` column: each row's first failed check, or null if valid."""
    df = warehouse[table]
    columns = WAREHOUSE[table].names
    if table in DIMENSIONS:
        return df.withColumn("reason", F.when(F.isnull(columns[0]), NULL_KEY))

    foreign_keys = [column for column in columns if column in _LOOKUPS]
    required_columns = [_DATE_COLUMNS[table], "rep_id", *foreign_keys]
    reason = F.when(reduce(or_, map(F.isnull, required_columns)), NULL_KEY)
    for key in foreign_keys:
        df = with_exists_flag(df, key, warehouse[_LOOKUPS[key]], f"known_{key}")
        reason = reason.when(~F.col(f"known_{key}"), f"unknown_{key}")
    df = with_exists_flag_skewed(df, "rep_id", unknown_reps, "is_stranger", hot_keys)
    reason = reason.when(F.col("is_stranger"), "unknown_rep_id")
    if table == "roster":
        reason = reason.when(~is_sunday("snapshot_date"), "not_a_sunday")
    return df.select(*columns, reason.alias("reason"))


def _quarantine_invalid_rows(
    flagged_df: DataFrame, table: str, path: str, n_rows: int, n_duplicates: int
) -> DataFrame:
    """Write invalid rows to ``path`` and return the table's validation summary.

    Invalid rows are counted from the written files. The date range of valid rows is collected by an
    ``Observation`` during the write.
    """
    row_date = (
        F.to_date(_DATE_COLUMNS[table])
        if table in _DATE_COLUMNS
        else F.lit(None).cast("date")
    )
    valid_date = F.when(F.isnull("reason"), row_date)
    observation = Observation()
    bounds = {"first_day": F.min(valid_date), "last_day": F.max(valid_date)}
    observed_df = flagged_df.observe(
        observation, *(bound.alias(name) for name, bound in bounds.items())
    )
    write_dataset(observed_df.filter("reason IS NOT NULL"), path)
    date_range = observation.get if n_rows else {}
    invalid_df = flagged_df.sparkSession.read.schema("reason string").parquet(path)
    return invalid_df.agg(
        F.lit(table).alias("table_name"),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_duplicates).cast("long").alias("n_repeats"),
        F.count_if(F.col("reason") == NULL_KEY).alias("n_null_key"),
        F.count_if(F.col("reason") != NULL_KEY).alias("n_orphan"),
        (n_rows - F.count("*")).alias("n_valid"),
        *(F.lit(date_range.get(name)).cast("date").alias(name) for name in bounds),
    )
