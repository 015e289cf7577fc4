"""Reports for a selected month range, computed using only the published monthly extract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialrank.config import RANKS
from dialrank.functions.labels import confidence_tier, is_allowed
from dialrank.functions.measures import (
    SHARES,
    percent,
    rate_columns,
    shares_within,
    sum_measures,
)
from dialrank.operators.joins import fan_out, union_by_name
from dialrank.reports.rows import MEASURES
from dialrank.reports.scorecard import ranked_sum_exprs, with_baseline
from dialrank.reports.summary import RANK_RATES
from dialrank.sources.scratch import materialize

_SUM_COLUMNS = ("calls", "contacted", "orders", "revenue")


@dataclass(frozen=True)
class DashboardFilters:
    """A dashboard's filters: an inclusive ``yyyy-MM`` month range and optional allow-lists."""

    first_month: str
    last_month: str
    segments: Sequence[str] | None = None
    languages: Sequence[str] | None = None

    def of(self, records: DataFrame) -> DataFrame:
        return records.filter(
            F.col("month").between(self.first_month, self.last_month)
            & is_allowed("segment", self.segments)
            & is_allowed("language_name", self.languages)
        )


def _is_rank_label(column: str) -> Column:
    return is_allowed(column, [f"R{rank}" for rank in RANKS])


def build_summary_from_extract(records: DataFrame) -> DataFrame:
    """Build the grand totals, segment totals and both rank tables, identified by ``section``.

    Each row has the six measure totals, a distinct pseudonym count, shares and rates. Rank shares
    are relative to the segment total in their section; all others are relative to the grand totals.
    """
    reps_df = records.groupBy("segment", "rep", "call_label", "contact_label").agg(
        *sum_measures(*MEASURES)
    )
    reps_df = materialize(reps_df)
    section_labels = {
        "segments": F.lit(None).cast("string"),
        "seg_rank_calls": F.col("call_label"),
        "seg_rank_contacted": F.col("contact_label"),
    }
    group_keys = ["section", "segment", "rank_label"]
    agg_exprs = [*sum_measures(*MEASURES), F.count_distinct("rep").alias("n_reps")]
    sections_df = (
        fan_out(
            reps_df,
            (
                {"section": name, "rank_label": label}
                for name, label in section_labels.items()
            ),
        )
        .filter(F.isnull("rank_label") | _is_rank_label("rank_label"))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
    share_window = Window.partitionBy(
        "section", F.when(F.isnotnull("rank_label"), F.col("segment"))
    )
    shares = (
        percent(m, F.sum(m).over(share_window)).alias(name)
        for name, m in SHARES.items()
    )
    summary_df = union_by_name(
        [sections_df, reps_df.agg(F.lit("totals").alias("section"), *agg_exprs)]
    )
    return summary_df.select("*", *shares, *rate_columns(*RANK_RATES))


def build_rank_report_from_extract(records: DataFrame) -> DataFrame:
    """Compute totals, distinct pseudonym counts, shares and rates per segment and call rank."""
    return (
        records.filter(_is_rank_label("call_label"))
        .groupBy("segment", F.col("call_label").alias("rank_label"))
        .agg(*sum_measures(*_SUM_COLUMNS), F.count_distinct("rep").alias("n_reps"))
        .select(
            "*",
            *shares_within(["segment"], "call_share", "revenue_share"),
            *rate_columns("revenue_per_call", "orders_per_100_calls"),
        )
    )


def build_rep_report_from_extract(records: DataFrame) -> DataFrame:
    """Compute totals, confidence tier and revenue lift per segment and pseudonym."""
    reps_df = records.groupBy("segment", "rep").agg(
        *sum_measures(*_SUM_COLUMNS),
        F.count_distinct("month").alias("n_months"),
        *ranked_sum_exprs(_is_rank_label("call_label")),
    )
    return with_baseline(reps_df).select(
        "segment",
        "rep",
        *_SUM_COLUMNS,
        "n_months",
        *rate_columns("revenue_per_call"),
        confidence_tier().alias("confidence"),
        "baseline_revenue_per_call",
        "revenue_lift",
    )
