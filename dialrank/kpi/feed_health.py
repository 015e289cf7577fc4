"""Data quality checks for stale rosters and late-arriving facts, which silently distort KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import Period
from dialrank.functions.dates import week_start, weeks_crossed
from dialrank.functions.measures import count_sum, percent, sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.ranking.team import rostered_sundays
from dialrank.sources.schemas import FACTS
from dialrank.sources.warehouse import Warehouse

SETTLED = "settled"
UNSETTLED = "unsettled"
NO_DATE = "no_date"
IMPOSSIBLE_DATE = "impossible_date"


def find_roster_gaps(warehouse: Warehouse, period: Period) -> DataFrame:
    """Reconcile each week's roster against the reps who have call records.

    Idle reps are on the roster but made no calls. Unlisted reps made calls but are not on the
    roster, so the KPI view drops their calls.
    """
    roster = rostered_sundays(warehouse, *period.kpi_days).selectExpr(
        "rep_id", "explode(rostered) AS rank_date", "true AS listed"
    )
    calls = (
        warehouse.during(*period.kpi_days)["fact_calls"]
        .withColumns({"rank_date": week_start("activity_ts"), "listed": F.lit(False)})
        .selectExpr("rep_id", "rank_date", "listed", "call_counter AS calls")
    )
    is_listed = F.col("listed")
    has_calls = F.col("calling")
    rep_weeks = (
        union_by_name([roster, calls])
        .filter("rep_id IS NOT NULL")
        .groupBy("rank_date", "rep_id")
        .agg(
            F.bool_or(is_listed).alias("listed"),
            F.bool_or(~is_listed).alias("calling"),
            *sum_measures("calls"),
        )
    )
    weekly_counts = rep_weeks.groupBy("rank_date").agg(
        F.count_if(is_listed).alias("n_listed"),
        F.count_if(has_calls).alias("n_calling"),
        F.count_if(~has_calls).alias("n_idle"),
        F.count_if(~is_listed).alias("n_unlisted"),
        *sum_measures("calls"),
        count_sum(F.when(~is_listed, F.col("calls"))).alias("unlisted_calls"),
    )
    return weekly_counts.withColumn(
        "unlisted_call_share", percent("unlisted_calls", "calls")
    )


def compute_load_lag(
    warehouse: Warehouse, settle_weeks: int = 16, max_lag_weeks: int = 520
) -> DataFrame:
    """Count each fact table's rows by ``status`` and load lag, in Sunday week boundaries crossed.

    A week is ``settled`` once it is at least ``settle_weeks`` older than the table's latest load.
    More recent weeks may still receive late-arriving rows, so only settled weeks give an unbiased
    lag distribution. ``loaded_share`` is the cumulative percentage of their rows loaded by each lag.

    Rows with a null timestamp get the status ``no_date``. Rows dated after their load time, or more
    than ``max_lag_weeks`` before it, get ``impossible_date``. The lag is null in both cases.
    """
    facts = union_by_name(
        warehouse[table].select(
            F.lit(table).alias("table_name"), "activity_ts", "loaded_at"
        )
        for table in FACTS
    )
    lag_weeks = weeks_crossed("activity_ts", "loaded_at")
    is_invalid_date = (F.col("activity_ts") > F.col("loaded_at")) | (
        lag_weeks > max_lag_weeks
    )
    date_error = F.when(lag_weeks.isNull(), NO_DATE).when(
        is_invalid_date, IMPOSSIBLE_DATE
    )
    weekly_counts = facts.groupBy(
        "table_name",
        date_error.alias("fault"),
        F.when(date_error.isNull(), week_start("activity_ts")).alias("week"),
        week_start("loaded_at").alias("load_week"),
    ).agg(F.count("*").alias("n_rows"))

    age_weeks = weeks_crossed(
        "week", F.max("load_week").over(Window.partitionBy("table_name"))
    )
    status = F.coalesce(
        "fault", F.when(age_weeks >= settle_weeks, SETTLED).otherwise(UNSETTLED)
    )
    status_window = Window.partitionBy("table_name", "status")
    loaded_share = percent(
        F.sum("n_rows").over(status_window.orderBy("lag_weeks")),
        F.sum("n_rows").over(status_window),
    )
    return (
        weekly_counts.withColumn("status", status)
        .groupBy(
            "table_name",
            "status",
            weeks_crossed("week", "load_week").alias("lag_weeks"),
        )
        .agg(
            *sum_measures("n_rows"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
        .withColumn("loaded_share", F.when(F.col("status") == SETTLED, loaded_share))
    )
