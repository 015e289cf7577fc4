"""Daily totals of rostered reps, with names and weekly ranks. The base view for all reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import Period
from dialrank.functions.measures import rate_columns, sum_measures
from dialrank.kpi.activity import DailyActivity
from dialrank.kpi.daily import get_course_segments, compute_daily_totals
from dialrank.ranking.history import SERIES_KEY
from dialrank.ranking.team import filter_to_roster, rostered_sundays
from dialrank.sources.schemas import KPI
from dialrank.sources.warehouse import Warehouse

WEEKLY_KEY = ["rank_date", *SERIES_KEY]


def attach_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left join both ranks from the snapshot at the start of each row's week.

    There is no fallback to an older snapshot, so unmatched rows get null ranks. Multiple matches,
    possible only for segment key -1, produce one output row each.
    """
    weekly_ranks = ranks.withColumnRenamed("snapshot_date", "rank_date")
    return df.join(
        weekly_ranks.select(*WEEKLY_KEY, "rank_contacted", "rank_calls"),
        WEEKLY_KEY,
        "left",
    )


def get_segment_names(warehouse: Warehouse) -> DataFrame:
    """Map each segment key to its name: the category of the course with the same key."""
    return warehouse["dim_semester"].toDF("segment_key", "segment")


def with_labels(df: DataFrame, warehouse: Warehouse, period: Period) -> DataFrame:
    """Add segment, language and rep names, keeping only reps on that week's roster.

    The rep name is joined last to avoid shuffling this long string with every row.
    """
    labelled = df.join(get_segment_names(warehouse), "segment_key")
    labelled = labelled.join(warehouse["dim_language"], "language_id")
    rostered = filter_to_roster(
        labelled, rostered_sundays(warehouse, *period.kpi_days), "rank_date"
    )
    return rostered.join(warehouse["dim_rep"].select("rep_id", "rep_name"), "rep_id")


def keyed_kpi_view(
    warehouse: Warehouse, period: Period, totals: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return the KPI view's rows with ``segment_key`` and ``language_id`` retained."""
    return with_labels(attach_ranks(totals, ranks), warehouse, period)


def build_kpi_view(
    warehouse: Warehouse, period: Period, ranks: DataFrame | None = None
) -> DataFrame:
    """Build the daily KPI view from stored ``ranks``, or compute the ranks if none are given.

    Either way, each fact table is scanned once.
    """
    if ranks is None:
        activity = DailyActivity(warehouse, period)
        totals = activity.totals()
        ranks = activity.ranks()
    else:
        totals = compute_daily_totals(warehouse, period)
    return keyed_kpi_view(warehouse, period, totals, ranks).select(KPI.names)


def register_kpi_view(kpi: DataFrame, name: str = "kpi_daily") -> DataFrame:
    """Register ``kpi`` as the temp view ``name`` and return it."""
    kpi.createOrReplaceTempView(name)
    return kpi


def filter_to_market(warehouse: Warehouse, segment: str, language: str) -> Warehouse:
    """Filter the warehouse to the facts that the view reports under this segment and language.

    Reps are ranked within a segment and language, so building the view from the result is
    equivalent to filtering the full view. Spark cannot push the name filters down to the facts
    automatically.
    """
    segments = get_segment_names(warehouse).filter(F.col("segment") == segment)
    courses = get_course_segments(warehouse).join(segments, "segment_key", "left_semi")
    languages = warehouse["dim_language"].filter(F.col("language_name") == language)

    def filter_facts(facts: DataFrame) -> DataFrame:
        language_facts = facts.join(languages, "language_id", "left_semi")
        return language_facts.join(courses, "semester_key", "left_semi")

    return warehouse.map_facts(filter_facts)


def compute_rank_conversion(kpi: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute conversion rates, grouped and sorted by ``keys`` and call rank.

    Null and -1 ranks each form a separate group.
    """
    return (
        kpi.groupBy(*keys, "rank_calls")
        .agg(*sum_measures("calls", "contacted", "orders"))
        .select("*", *rate_columns("orders_per_100_calls", "orders_per_100_contacts"))
        .orderBy(*keys, F.asc_nulls_first("rank_calls"))
    )
