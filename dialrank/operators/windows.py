"""Sliding-window sums over whole weeks, computed for many snapshot dates in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName, as_column
from dialrank.functions.dates import sunday_on_or_after, week_start
from dialrank.functions.measures import measure_sum


class Span(NamedTuple):
    """Inclusive window bounds, as day offsets from the snapshot date (a Sunday)."""

    first: int
    last: int

    @classmethod
    def trailing(cls, weeks: int) -> Span:
        """Return a lookback window that includes both boundary Sundays, so ten weeks is 71 days."""
        return cls(-7 * weeks, 0)

    @classmethod
    def following(cls, weeks: int) -> Span:
        """Return a forward-looking window that excludes the snapshot date."""
        return cls(1, 7 * weeks)

    @classmethod
    def covering(cls, spans: Iterable[Span]) -> Span:
        starts, ends = zip(*spans)
        return cls(min(starts), max(ends))

    def dates(self, sundays: Sequence[date]) -> tuple[date, date]:
        """Return the inclusive date range needed to compute all the given snapshots."""
        return min(sundays) + timedelta(self.first), max(sundays) + timedelta(self.last)


class WindowedSum(NamedTuple):
    """A measure and the window to sum it over."""

    measure: str
    span: Span


def date_bucket_start(day: ColumnOrName) -> Column:
    """Return the start of the date's bucket, which is either a Sunday or Monday to Saturday.

    Window boundaries never split a bucket, so facts can be pre-aggregated by bucket before snapshot
    assignment. Weekly buckets are too coarse, because a trailing window starts and ends on a Sunday.
    """
    return F.least(day, F.date_add(week_start(day), 1))


def is_snapshot_date(sunday: ColumnOrName, sundays: Sequence[date]) -> Column:
    """Check whether a Sunday is in ``sundays``, using a range predicate if they are consecutive."""
    first, last = min(sundays), max(sundays)
    if len(set(sundays)) == (last - first).days // 7 + 1:
        return as_column(sunday).between(first, last)
    return as_column(sunday).isin(list(sundays))


def assign_snapshots(df: DataFrame, span: Span, sundays: Sequence[date]) -> DataFrame:
    """Explode each row into one per ``snapshot_date`` whose window contains its ``stretch`` date.

    This is equivalent to a range join with a calendar table, but uses date arithmetic to avoid a
    shuffle. Each input row yields at most one row per week of the span, plus one.
    """
    earliest = F.greatest(
        sunday_on_or_after(F.date_sub("stretch", span.last)), F.lit(min(sundays))
    )
    latest = F.least(F.date_sub("stretch", span.first), F.lit(max(sundays)))
    snapshot_days = F.sequence(F.unix_date(earliest), F.unix_date(latest), F.lit(7))
    return (
        df.withColumn(
            "snapshot_date", F.explode(F.when(earliest <= latest, snapshot_days))
        )
        .withColumn("snapshot_date", F.date_from_unix_date("snapshot_date"))
        .filter(is_snapshot_date("snapshot_date", sundays))
    )


def windowed_sums(
    df: DataFrame,
    keys: Sequence[str],
    sum_specs: Mapping[str, WindowedSum],
    sundays: Sequence[date],
) -> DataFrame:
    """Aggregate by snapshot date and ``keys``, with one column per entry in ``sum_specs``.

    Only groups with data in the span covering all the windows are returned.
    """
    covering_span = Span.covering(spec.span for spec in sum_specs.values())
    offset = F.datediff("stretch", "snapshot_date")
    aggregates = [
        measure_sum(
            measure, None if span == covering_span else offset.between(*span)
        ).alias(name)
        for name, (measure, span) in sum_specs.items()
    ]
    return (
        assign_snapshots(df, covering_span, sundays)
        .groupBy("snapshot_date", *keys)
        .agg(*aggregates)
    )
