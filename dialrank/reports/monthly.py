"""The monthly extract: pseudonymised totals that a dashboard can roll up over any month range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialrank.config import LIVE_LANGUAGES, LIVE_SEGMENTS
from dialrank.functions.dates import month_label, month_start
from dialrank.functions.keyed import KeyedPseudonymizer
from dialrank.functions.labels import Pseudonymizer, is_allowed, rank_label
from dialrank.functions.measures import MONEY_MEASURES, count_sum, percent, sum_measures
from dialrank.operators.joins import union_by_name
from dialrank.reports.rows import MEASURES, pre_aggregate, date_bounds, report_rows
from dialrank.sources.schemas import AMOUNT, LONG, TEXT, schema
from dialrank.sources.scratch import materialize

# Map the short keys that the dashboard expects in a published record to their column names.
LABEL_KEYS = {
    "m": "month",
    "s": "segment",
    "l": "language_name",
    "r": "rep",
    "rc": "call_label",
    "ro": "contact_label",
}
SUM_KEYS = {
    "c": "calls",
    "ct": "contacted",
    "o": "orders",
    "a": "acquisitions",
    "v": "revenue",
    "u": "upsales",
}


@dataclass(frozen=True)
class Extract:
    """Configuration for an extract variant: whether it groups by language, and its allow-lists."""

    variant: str
    by_language: bool
    segments: Sequence[str] | None = None
    languages: Sequence[str] | None = None
    scope_tag: str | None = None
    pseudonyms: Pseudonymizer | KeyedPseudonymizer = Pseudonymizer()

    def __post_init__(self) -> None:
        if self.languages is not None and not self.by_language:
            raise ValueError(
                "an extract that is limited to some languages must tell them apart"
            )

    @property
    def labels(self) -> list[str]:
        """The dimension columns that uniquely identify a record."""
        return [
            c for c in LABEL_KEYS.values() if self.by_language or c != "language_name"
        ]

    @property
    def filters(self) -> list[str]:
        """The dimension columns that a dashboard can filter on."""
        return [
            column
            for column in ("month", "segment", "language_name")
            if column in self.labels
        ]

    @property
    def short_keys(self) -> dict[str, str]:
        """A mapping from column name to published short key."""
        columns_by_key = {**LABEL_KEYS, **SUM_KEYS}
        return {
            c: key
            for key, c in columns_by_key.items()
            if c in self.labels or c in MEASURES
        }

    @property
    def published_schema(self) -> StructType:
        column_types = {c: TEXT for c in self.labels}
        column_types |= {c: AMOUNT if c in MONEY_MEASURES else LONG for c in MEASURES}
        return schema(
            **{key: column_types[column] for column, key in self.short_keys.items()}
        )

    def is_labelled(self) -> Column:
        """Return a predicate for rows with a non-null segment and, if required, language."""
        has_segment = F.isnotnull("segment")
        return (
            has_segment & F.isnotnull("language_name")
            if self.by_language
            else has_segment
        )

    def uses(self) -> Column:
        """Return a predicate for rows included in this variant."""
        in_scope = is_allowed("segment", self.segments) & is_allowed(
            "language_name", self.languages
        )
        return self.is_labelled() & in_scope


def live_extract(
    segments: Sequence[str] = LIVE_SEGMENTS, languages: Sequence[str] = LIVE_LANGUAGES
) -> Extract:
    """Return the extract variant limited to the segments and languages currently on sale."""
    return Extract(
        "live", True, tuple(segments), tuple(languages), "live_segments_only"
    )


BY_SEGMENT = Extract("by_segment", by_language=False)
BY_LANGUAGE = Extract("by_language", by_language=True)
LIVE = live_extract()
EXTRACTS = {extract.variant: extract for extract in (BY_SEGMENT, BY_LANGUAGE, LIVE)}


def sum_records(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the measures by ``group_keys``, keeping the source row count and date range."""
    return df.groupBy(*group_keys).agg(
        *sum_measures(*MEASURES, "n_rows"), *date_bounds()
    )


def labelled_monthly_totals(kpi_df: DataFrame, extract: Extract) -> DataFrame:
    """Aggregate by month, segment, language, rep id and rank pair, and add the published labels.

    Uses realised revenue. Grouping by the raw keys first means that the expensive labels (a hash
    and a formatted date) are computed once per group instead of once per day.
    """
    keys = [month_start("activity_date").alias("month"), "segment", "rep_id"]
    keys += ["language_name"] if extract.by_language else []
    return pre_aggregate(
        report_rows(kpi_df, revenue="actual_revenue"), keys
    ).withColumns(
        {
            "month": month_label("month"),
            "rep": extract.pseudonyms.of("rep_id"),
            "call_label": rank_label("rank_calls"),
            "contact_label": rank_label("rank_contacted"),
        }
    )


def monthly_records(kpi_df: DataFrame, extract: Extract) -> DataFrame:
    """Build the extract's records with full column names. Reps who share a pseudonym are merged."""
    monthly_df = labelled_monthly_totals(kpi_df.filter(extract.uses()), extract)
    return sum_records(monthly_df, extract.labels)


def retention_aggregates(extract: Extract) -> list[Column]:
    """Return aggregates that count labelled report rows before and after the allow-lists apply."""
    rows_before = count_sum(F.when(extract.is_labelled(), F.col("n_rows")))
    rows_after = count_sum(F.when(extract.uses(), F.col("n_rows")))
    percent_kept = percent(rows_after, rows_before)
    return [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        percent_kept.alias("percent_kept"),
    ]


def coverage(records: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Compute the record count, source row count and date range per filter combination."""
    n_records = F.count("*").alias("n_records")
    return records.groupBy(*filters).agg(
        n_records, *sum_measures("n_rows"), *date_bounds()
    )


def content_aggregates(extract: Extract) -> list[Column]:
    """Return aggregates over ``coverage`` output: date range, filter values and record count."""
    is_included = extract.uses()

    def value_if_included(column: str) -> Column:
        return F.when(is_included, F.col(column))

    def collect_filter_values(column: str) -> Column:
        if column not in extract.filters:
            return F.lit(None).cast("array<string>")
        return F.sort_array(F.collect_set(value_if_included(column)))

    return [
        F.min(value_if_included("date_min")).alias("date_min"),
        F.max(value_if_included("date_max")).alias("date_max"),
        collect_filter_values("month").alias("months"),
        collect_filter_values("segment").alias("segments"),
        collect_filter_values("language_name").alias("languages"),
        count_sum(value_if_included("n_records")).alias("total_rows"),
    ]


def describe_extracts(kpi_df: DataFrame) -> DataFrame:
    """Return one row of content and retention metadata per variant in ``EXTRACTS``, in one scan."""
    by_language = (F.grouping("language_name") == 0).alias("by_language")
    records = (
        labelled_monthly_totals(kpi_df, BY_LANGUAGE)
        .groupingSets([BY_LANGUAGE.labels, BY_SEGMENT.labels], *BY_LANGUAGE.labels)
        .agg(by_language, *sum_measures("n_rows"), *date_bounds())
    )
    coverage_df = materialize(coverage(records, ["by_language", *BY_LANGUAGE.filters]))
    return union_by_name(
        coverage_df.filter(F.col("by_language") == extract.by_language).agg(
            F.lit(extract.variant).alias("variant"),
            *content_aggregates(extract),
            *retention_aggregates(extract),
            F.lit(extract.scope_tag).cast(TEXT).alias("scope_tag"),
        )
        for extract in EXTRACTS.values()
    )
