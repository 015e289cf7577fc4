"""Daily totals of contacts, acquisitions, orders, revenue, upsales and calls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.config import CONTACT_ACTION, NEW_ORDER_TYPE, QUALITY_LEAD_TYPE, Period
from dialrank.functions.dates import week_start
from dialrank.functions.labels import segment_key
from dialrank.functions.measures import sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.sources.schemas import DAILY_MEASURES
from dialrank.sources.warehouse import Warehouse

DAILY_KEY = ["activity_date", "segment_key", "language_id", "rep_id"]


@dataclass(frozen=True)
class KpiFact:
    """A fact table's mapping of measures to source columns, and its order type join key, if any."""

    measures: Mapping[str, str]
    order_type_key: str | None = None


KPI_FACTS = {
    "fact_calls": KpiFact({"calls": "call_counter"}),
    "fact_leads": KpiFact({"contacted": "lead_counter"}),
    "fact_orders": KpiFact(
        {
            "orders": "order_counter",
            "actual_revenue": "actual_revenue",
            "stat_revenue": "stat_revenue",
        },
        "order_type_id",
    ),
    "fact_acquisitions": KpiFact(
        {"acquisitions": "student_counter"}, "first_order_type_id"
    ),
    "fact_upsales": KpiFact({"upsales": "upsales"}, "order_type_id"),
}


def with_qualification(warehouse: Warehouse, table: str) -> DataFrame:
    """Join a fact table to its status or order type dimension and add a ``qualifies`` flag.

    All calls qualify. Leads qualify if they are contacts of the quality lead type, and sales if
    they are new business. Filtering on the flag turns the left join into an inner join with a
    pushed-down filter.
    """
    facts = warehouse[table]
    order_type_key = KPI_FACTS[table].order_type_key
    if table == "fact_leads":
        condition = (F.col("action_id") == CONTACT_ACTION) & (
            F.col("lead_type") == QUALITY_LEAD_TYPE
        )
        facts = facts.join(warehouse["dim_lead_status"], "status_id", "left")
    elif order_type_key is not None:
        condition = F.col("order_type") == NEW_ORDER_TYPE
        order_types = warehouse["dim_order_type"].withColumnRenamed(
            "order_type_id", order_type_key
        )
        facts = facts.join(order_types, order_type_key, "left")
    else:
        condition = F.lit(True)
    return facts.withColumn("qualifies", condition)


def get_course_segments(warehouse: Warehouse) -> DataFrame:
    """Return a lookup table from each course's ``semester_key`` to its ``segment_key``."""
    courses = warehouse["dim_semester"]
    return courses.select("semester_key", segment_key("category").alias("segment_key"))


def build_kpi_activity(
    warehouse: Warehouse, period: Period, tables: Sequence[str] = tuple(KPI_FACTS)
) -> DataFrame:
    """Return one row per qualifying fact, with its ``DAILY_KEY``, course key and measures.

    Measures from other fact tables are null. Streaming DataFrames are also supported.
    """
    key_cols = ["activity_ts", "semester_key", "language_id", "rep_id"]
    period_warehouse = warehouse.during(*period.kpi_days)
    facts = union_by_name(
        with_qualification(period_warehouse, table)
        .filter("qualifies")
        .selectExpr(
            *key_cols,
            *(
                f"{source} AS {target}"
                for target, source in KPI_FACTS[table].measures.items()
            ),
        )
        for table in tables
    )
    return (
        facts.join(get_course_segments(warehouse), "semester_key")
        .withColumn("activity_date", F.to_date("activity_ts"))
        .drop("activity_ts")
    )


def sum_by_day(df: DataFrame) -> DataFrame:
    """Sum the daily measures present in ``df`` by ``DAILY_KEY`` and add the week's ``rank_date``."""
    measures = [measure for measure in DAILY_MEASURES if measure in df.columns]
    totals = df.groupBy(*DAILY_KEY).agg(*sum_measures(*measures))
    rank_date = week_start("activity_date").alias("rank_date")
    return totals.select("activity_date", rank_date, *DAILY_KEY[1:], *measures)


def any_nonzero(measures: Sequence[str] = DAILY_MEASURES) -> Column:
    """Return whether any measure is non-zero. Negative sums count; sums that net to 0 do not."""
    return reduce(or_, (F.col(measure) != 0 for measure in measures))


def compute_daily_totals(
    warehouse: Warehouse, period: Period, tables: Sequence[str] = tuple(KPI_FACTS)
) -> DataFrame:
    """Aggregate the given fact tables by day, segment, language and rep, dropping all-zero rows.

    The tables are unioned and aggregated in one shuffle, rather than aggregated separately and
    joined.
    """
    totals = sum_by_day(build_kpi_activity(warehouse, period, tables))
    return totals.filter(
        any_nonzero([m for m in DAILY_MEASURES if m in totals.columns])
    )
