"""Define the daily KPI view as a persistent, non-materialized catalog view.

Any session that shares the catalog can query it by name, in plain SQL and without this library. It
is evaluated at query time, so new loads and weekly snapshots are picked up automatically.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.config import (
    CONTACT_ACTION,
    NEW_ORDER_TYPE,
    OTHER_SEGMENT,
    QUALITY_LEAD_TYPE,
    SEGMENT_KEYS,
    Period,
)
from dialrank.functions.measures import sum_measures
from dialrank.sources.catalog_tables import quote_identifier, quote_string_literal
from dialrank.sources.schemas import (
    DAILY_MEASURES,
    DIMENSIONS,
    FACTS,
    RANK_HISTORY,
    WAREHOUSE,
    check_schema,
)

KPI_VIEW_SQL = """
WITH contacts AS (
    SELECT * FROM {fact_leads} JOIN {dim_lead_status} USING (status_id)
    WHERE action_id = {contact_action} AND lead_type = {quality_lead_type}
), new_business AS (
    SELECT order_type_id FROM {dim_order_type} WHERE order_type = {new_order_type}
), activity AS (
    SELECT {keys}, lead_counter AS contacted, 0 AS acquisitions, 0 AS orders,
           0 AS actual_revenue, 0 AS stat_revenue, 0 AS upsales, 0 AS calls
    FROM contacts
    UNION ALL
    SELECT {keys}, 0, student_counter, 0, 0, 0, 0, 0
    FROM {fact_acquisitions} JOIN new_business ON first_order_type_id = order_type_id
    UNION ALL
    SELECT {keys}, 0, 0, order_counter, actual_revenue, stat_revenue, 0, 0
    FROM {fact_orders} JOIN new_business USING (order_type_id)
    UNION ALL
    SELECT {keys}, 0, 0, 0, 0, 0, upsales, 0
    FROM {fact_upsales} JOIN new_business USING (order_type_id)
    UNION ALL
    SELECT {keys}, 0, 0, 0, 0, 0, 0, call_counter
    FROM {fact_calls}
), totals AS (
    SELECT CAST(activity_ts AS DATE) AS activity_date, week_start, week_no,
           CASE category {segment_keys} ELSE {other_segment}L END AS segment_key,
           language_id, rep_id,
           coalesce(sum(contacted), 0) AS contacted,
           coalesce(sum(acquisitions), 0) AS acquisitions,
           coalesce(sum(orders), 0) AS orders,
           CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(18, 2)) AS actual_revenue,
           CAST(coalesce(sum(stat_revenue), 0) AS DECIMAL(18, 2)) AS stat_revenue,
           CAST(coalesce(sum(upsales), 0) AS DECIMAL(18, 2)) AS upsales,
           coalesce(sum(calls), 0) AS calls
    FROM activity JOIN {dim_semester} USING (semester_key)
    WHERE activity_ts >= CAST({kpi_start} AS TIMESTAMP_NTZ)
      AND activity_ts < CAST({run_date} AS TIMESTAMP_NTZ)
      AND week_start > date_sub({kpi_start}, 7) AND week_start < {run_date}
    GROUP BY ALL
)
SELECT activity_date, totals.week_start AS rank_date, category AS segment, language_name,
       totals.rep_id, rep_name,
       contacted, acquisitions, orders, actual_revenue, stat_revenue, upsales, calls,
       rank_contacted, rank_calls
FROM totals
LEFT SEMI JOIN {roster} AS listed
    ON listed.rep_id = totals.rep_id AND listed.week_no = totals.week_no
   AND dayofweek(listed.snapshot_date) = 1
-- IS TRUE keeps segment and language out of the join's keys, which are then those of the buckets.
LEFT JOIN {rank_history} AS ranks
    ON ranks.rep_id = totals.rep_id AND ranks.week_no = totals.week_no
   AND (ranks.segment_key = totals.segment_key AND ranks.language_id = totals.language_id) IS TRUE
JOIN {dim_semester} AS segments ON segments.semester_key = totals.segment_key
JOIN {dim_language} AS languages ON languages.language_id = totals.language_id
JOIN {dim_rep} AS reps ON reps.rep_id = totals.rep_id
WHERE contacted != 0 OR acquisitions != 0 OR orders != 0 OR calls != 0
   OR actual_revenue != 0 OR stat_revenue != 0 OR upsales != 0
"""


def create_kpi_view(
    spark: SparkSession,
    database: str,
    view: str = "kpi_daily",
    kpi_start: date = Period.kpi_start,
    run_date: date | None = None,
) -> str:
    """Create or replace the view in ``database`` and return its qualified name.

    The database must contain the eleven input tables and ``rank_history``. If it is a
    ``WarehouseStore``, the view aggregates facts and joins the roster and ranks without a shuffle,
    and a filter on ``rank_date`` prunes the fact scans to those weeks. The view ends the day before
    ``run_date``, which defaults to the current date at query time.

    Spark caches file listings per session. If files are replaced, a session that has already
    queried the view needs ``REFRESH TABLE`` on those tables. Adding loads or snapshots does not
    require a refresh.
    """
    tables = {
        table: _build_source_sql(spark, database, table)
        for table in [*WAREHOUSE, "rank_history"]
    }
    segment_cases = (
        f"WHEN {quote_string_literal(name)} THEN {key}L"
        for name, key in SEGMENT_KEYS.items()
    )
    statement = KPI_VIEW_SQL.format(
        **tables,
        keys="activity_ts, week_start, week_no, semester_key, language_id, rep_id",
        contact_action=CONTACT_ACTION,
        quality_lead_type=quote_string_literal(QUALITY_LEAD_TYPE),
        new_order_type=quote_string_literal(NEW_ORDER_TYPE),
        segment_keys=" ".join(segment_cases),
        other_segment=OTHER_SEGMENT,
        kpi_start=f"DATE '{kpi_start}'",
        run_date=f"DATE '{run_date}'" if run_date else "current_date()",
    )
    qualified_name = f"{database}.{view}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(qualified_name)} AS {statement}"
    )
    return qualified_name


def compute_weekly_control_totals(kpi: DataFrame) -> DataFrame:
    """Count rows and sum measures per week, segment and call rank, to audit what a load changed."""
    grouped = kpi.groupBy("rank_date", "segment", "rank_calls")
    return grouped.agg(F.count("*").alias("n_rows"), *sum_measures(*DAILY_MEASURES))


def _build_source_sql(spark: SparkSession, database: str, table: str) -> str:
    """Validate a table's schema and return the SQL that the view uses to read it.

    A fact or snapshot table without week columns is wrapped in a subquery that derives them.
    """
    name = quote_identifier(f"{database}.{table}")
    schema = spark.table(name).schema
    check_schema(
        schema, WAREHOUSE.get(table, RANK_HISTORY), f"table {database}.{table}"
    )
    if table in DIMENSIONS or {"week_start", "week_no"} <= set(schema.names):
        return name
    week_start_sql = f"date_sub(next_day({'activity_ts' if table in FACTS else 'snapshot_date'}, 'SU'), 7)"
    return f"(SELECT *, {week_start_sql} AS week_start, unix_date({week_start_sql}) AS week_no FROM {name})"
