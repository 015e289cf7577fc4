"""Reconcile the KPI view against the fact tables and the measures used for ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import OTHER_SEGMENT, UNRANKED, Period
from dialrank.functions.dates import week_start, within_days
from dialrank.functions.labels import is_ranked
from dialrank.functions.measures import (
    MONEY,
    count_sum,
    money_sum,
    share_within,
    sum_measures,
)
from dialrank.kpi.daily import KPI_FACTS, get_course_segments, with_qualification
from dialrank.kpi.view import WEEKLY_KEY, with_labels
from dialrank.operators.joins import union_by_name, with_exists_flag
from dialrank.operators.series import WeeklySeries
from dialrank.ranking.counts import is_quality_contact
from dialrank.ranking.history import SERIES_KEY
from dialrank.ranking.team import is_rostered, rostered_sundays
from dialrank.sources.warehouse import Warehouse

# Counter column used to quantify each fact table's exclusions; upsales use an amount instead.
_COUNTERS = {
    "fact_calls": "call_counter",
    "fact_leads": "lead_counter",
    "fact_orders": "order_counter",
    "fact_acquisitions": "student_counter",
}


def _fails_rule(rule: Column) -> Column:
    return ~rule.eqNullSafe(True)


def count_fact_outcomes(warehouse: Warehouse, period: Period) -> DataFrame:
    """Count each table's rows by the first rule that excludes them from the view, or as ``kept``."""
    facts = union_by_name(
        with_qualification(warehouse, table).select(
            F.lit(table).alias("table_name"),
            (
                F.col(_COUNTERS[table]).alias("counter")
                if table in _COUNTERS
                else "upsales"
            ),
            "activity_ts",
            "semester_key",
            "language_id",
            "rep_id",
            "qualifies",
        )
        for table in KPI_FACTS
    )
    facts = with_exists_flag(
        facts, "semester_key", warehouse["dim_semester"], "known_semester"
    )
    facts = with_exists_flag(
        facts, "language_id", warehouse["dim_language"], "known_language"
    )
    fact_exclusion_reason = (
        F.when(
            _fails_rule(within_days("activity_ts", *period.kpi_days)), "out_of_range"
        )
        .when(~F.col("known_semester"), "unknown_semester")
        .when(_fails_rule(F.col("qualifies")), "not_qualifying")
        .when(~F.col("known_language"), "unknown_language")
    )
    # The remaining rules depend only on rep and week, so pre-aggregate to avoid skewed rep joins.
    weekly_totals = (
        facts.withColumns(
            {"fault": fact_exclusion_reason, "week": week_start("activity_ts")}
        )
        .groupBy("table_name", "fault", "rep_id", "week")
        .agg(F.count("*").alias("n_rows"), *sum_measures("counter", "upsales"))
    )
    off_roster = _fails_rule(is_rostered("week"))
    rep_exclusion_reason = F.when(~F.col("known_rep"), "unknown_rep").when(
        off_roster, "off_roster"
    )
    outcome = F.coalesce("fault", rep_exclusion_reason, F.lit("kept")).alias("outcome")
    amount = (count_sum("counter") + money_sum("upsales")).cast(MONEY)
    return (
        with_exists_flag(weekly_totals, "rep_id", warehouse["dim_rep"], "known_rep")
        .join(rostered_sundays(warehouse, *period.kpi_days), "rep_id", "left")
        .groupBy("table_name", outcome)
        .agg(*sum_measures("n_rows"), amount.alias("amount"))
        .withColumn("row_share", share_within("n_rows", ["table_name"]))
    )


def reconcile_measures(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare ranking row counts with the view's totals per week, segment and measure."""
    ranking_rules = {
        "calls": ("fact_calls", F.lit(True)),
        "contacted": ("fact_leads", is_quality_contact()),
        "orders": ("fact_orders", F.lit(True)),
    }
    period_warehouse = warehouse.during(*period.kpi_days)
    facts = union_by_name(
        with_qualification(period_warehouse, table).select(
            "activity_ts",
            "semester_key",
            F.lit(measure).alias("measure_name"),
            rule.eqNullSafe(True).alias("in_rank"),
            F.col("qualifies").eqNullSafe(True).alias("in_view"),
            F.col(_COUNTERS[table]).alias("counter"),
        )
        for measure, (table, rule) in ranking_rules.items()
    )
    in_rank = F.col("in_rank")
    in_view = F.col("in_view")
    return (
        facts.join(get_course_segments(warehouse), "semester_key")
        .groupBy(
            week_start("activity_ts").alias("rank_date"), "segment_key", "measure_name"
        )
        .agg(
            F.count_if(in_rank).alias("rank_count"),
            count_sum(F.when(in_view, F.col("counter"))).alias("view_sum"),
            F.count_if(in_rank & ~in_view).alias("n_rank_only"),
            F.count_if(in_view & ~in_rank).alias("n_view_only"),
        )
        .withColumn("difference", F.col("view_sum") - F.col("rank_count"))
    )


def explain_unranked_activity(
    warehouse: Warehouse, period: Period, totals: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return named segments' weeks without a call rank, with the cause and the last valid rank.

    ``ranks`` has one row per ``RANK_KEY``. The last rank comes from an as-of join, implemented by
    unioning ranks and activity into one timeline per rep, segment and language.
    """
    segment_totals = totals.filter(F.col("segment_key") != OTHER_SEGMENT)
    activity = with_labels(segment_totals, warehouse, period).select(
        *WEEKLY_KEY, "calls", "stat_revenue"
    )
    weekly_ranks = ranks.select(
        F.col("snapshot_date").alias("rank_date"), *SERIES_KEY, "rank_calls"
    )
    timeline = (
        union_by_name([activity, weekly_ranks])
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.count("calls").alias("active_days"),
            *sum_measures("calls", "stat_revenue"),
            F.max("rank_calls").alias("rank_calls"),
        )
    )
    valid_rank = F.when(is_ranked("rank_calls"), F.struct("rank_calls", "rank_date"))
    cause = (
        F.when(F.col("rank_calls") == UNRANKED, "no_calls_in_window")
        .when(F.col("last").isNotNull(), "lapsed")
        .otherwise("never_ranked")
    )
    return (
        timeline.withColumn(
            "last", WeeklySeries(SERIES_KEY, "rank_date").latest_before(valid_rank)
        )
        .filter((F.col("active_days") > 0) & _fails_rule(is_ranked("rank_calls")))
        .select(
            *WEEKLY_KEY,
            "calls",
            "stat_revenue",
            cause.alias("cause"),
            F.col("last.rank_calls").alias("last_rank"),
            F.col("last.rank_date").alias("last_rank_date"),
        )
    )
