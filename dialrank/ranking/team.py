"""Sales roster membership and rep tenure as of each Sunday."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import sunday_on_or_before
from dialrank.functions.dates import (
    is_new_hire,
    is_sunday,
    months_crossed,
    weeks_crossed,
)
from dialrank.operators.windows import is_snapshot_date
from dialrank.sources.warehouse import Warehouse


def rostered_sundays(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per rep, with a ``rostered`` array of their Sundays for the weeks in range.

    This makes ``rep_id`` the only join key, as it is for ``dim_rep``, so a DataFrame partitioned by
    rep can join to both without another shuffle.
    """
    in_range = F.col("snapshot_date").between(sunday_on_or_before(first_day), last_day)
    roster = warehouse["roster"].filter(in_range & is_sunday("snapshot_date"))
    return roster.groupBy("rep_id").agg(
        F.collect_set("snapshot_date").alias("rostered")
    )


def is_rostered(sunday_column: str) -> Column:
    """Return whether the rep is rostered on that Sunday. Requires a ``rostered_sundays`` join."""
    return F.array_contains("rostered", F.col(sunday_column))


def filter_to_roster(df: DataFrame, roster: DataFrame, sunday_column: str) -> DataFrame:
    """Keep rows whose rep is in ``roster`` (from ``rostered_sundays``) on the row's Sunday."""
    return df.join(roster, "rep_id").filter(is_rostered(sunday_column)).drop("rostered")


def with_tenure(df: DataFrame, reps: DataFrame) -> DataFrame:
    """Add tenure and the new-hire flag as of ``snapshot_date``. Unknown reps are dropped."""
    return df.join(reps.select("rep_id", "start_date"), "rep_id").select(
        *df.columns,
        months_crossed("start_date", "snapshot_date").alias("age_months"),
        weeks_crossed("start_date", "snapshot_date").alias("age_weeks"),
        is_new_hire("start_date", "snapshot_date").alias("is_new_hire"),
    )


def tenure_by_week(warehouse: Warehouse, sundays: Sequence[date]) -> DataFrame:
    """Return one row per known rep and rostered Sunday, with their tenure as of that date."""
    is_requested = is_sunday("snapshot_date") & is_snapshot_date(
        "snapshot_date", sundays
    )
    return with_tenure(
        warehouse["roster"].filter(is_requested).distinct(), warehouse["dim_rep"]
    )
