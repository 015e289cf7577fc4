"""Shared helpers for preparing and aggregating report input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import BASES
from dialrank.functions.labels import is_ranked, rank_label
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import fan_out

MEASURES = ("calls", "contacted", "orders", "acquisitions", "revenue", "upsales")
RANK_COLUMNS = ["rank_calls", "rank_contacted"]


def report_rows(kpi_df: DataFrame, revenue: str = "stat_revenue") -> DataFrame:
    """Filter to KPI rows with a segment and alias the chosen revenue column as ``revenue``.

    Also adds a row count of 1 and date bounds, matching the columns ``pre_aggregate`` returns.
    """
    return kpi_df.filter("segment IS NOT NULL").selectExpr(
        "*",
        f"{revenue} AS revenue",
        "1L AS n_rows",
        "activity_date AS date_min",
        "activity_date AS date_max",
    )


def date_bounds() -> list[Column]:
    """Return aggregates for the earliest and latest date in a group of report rows."""
    return [F.min("date_min").alias("date_min"), F.max("date_max").alias("date_max")]


def pre_aggregate(
    df: DataFrame, keys: Sequence[str | Column] = ("segment", "rep_id")
) -> DataFrame:
    """Aggregate report rows by ``keys`` and both rank columns.

    Reports at this grain or coarser produce the same result from far fewer rows.
    """
    return df.groupBy(*keys, *RANK_COLUMNS).agg(
        *sum_measures(*MEASURES, "n_rows"), *date_bounds()
    )


def explode_by_rank_basis(df: DataFrame) -> DataFrame:
    """Emit each row once per ``basis`` on which it is ranked, with the matching ``rank_label``."""
    exploded_df = fan_out(
        df, ({"basis": basis, "rank": F.col(f"rank_{basis}")} for basis in BASES)
    )
    return exploded_df.filter(is_ranked("rank")).withColumn(
        "rank_label", rank_label("rank")
    )


def aggregate_by_call_rank(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("segment",)
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and call rank, excluding unranked rows."""
    return (
        df.filter(is_ranked("rank_calls"))
        .groupBy(*keys, "rank_calls")
        .agg(*sum_measures(*measures))
    )


def aggregate_by_rep(df: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` by segment and rep."""
    return df.groupBy("segment", "rep_id").agg(*sum_measures(*measures))
