"""Rank reps over the full period of a KPI export instead of by week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.functions.exact import ratio_sort_key
from dialrank.operators.quartiles import Ranking, with_volume_position
from dialrank.reports.rows import aggregate_by_rep, report_rows


def period_quartiles(kpi: DataFrame) -> DataFrame:
    """Return each rep's position and quartile per segment, by orders per call over all dates."""
    rate = F.when(F.col("calls") > 0, ratio_sort_key("orders", "calls"))
    rep_totals = aggregate_by_rep(report_rows(kpi), "calls", "orders").withColumn(
        "rate", rate
    )
    ranking = Ranking("quartile", "rate", ["orders", "rep_id"], volume="calls")
    return with_volume_position(rep_totals, ["segment"], ranking).drop("rate")
