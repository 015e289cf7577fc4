"""Sums, rates and shares. An empty sum is 0; a rate with a zero divisor is null, never NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_MEASURES = frozenset({"revenue", "stat_revenue", "actual_revenue", "upsales"})

# Efficiency rate name -> (numerator, denominator, scale).
RATES = {
    "revenue_per_call": ("revenue", "calls", 1),
    "revenue_per_contact": ("revenue", "contacted", 1),
    "revenue_per_order": ("revenue", "orders", 1),
    "orders_per_100_calls": ("orders", "calls", 100),
    "orders_per_100_contacts": ("orders", "contacted", 100),
    "acq_per_100_calls": ("acquisitions", "calls", 100),
    "acq_per_100_contacts": ("acquisitions", "contacted", 100),
    "calls_per_contact": ("calls", "contacted", 1),
}

# Share name -> source measure.
SHARES = {
    "call_share": "calls",
    "contact_share": "contacted",
    "order_share": "orders",
    "revenue_share": "revenue",
    "acq_share": "acquisitions",
}


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace a null count or amount with 0."""
    return F.coalesce(value, F.lit(0))


def clip_at_zero(value: ColumnOrName) -> Column:
    """Replace a negative or null value with 0."""
    return F.greatest(value, F.lit(0))


def count_sum(value: ColumnOrName) -> Column:
    """Sum a count column, returning 0 instead of null."""
    return zero_if_null(F.sum(value))


def money_sum(value: ColumnOrName) -> Column:
    """Sum a monetary column exactly.

    The sum uses integer cents: a decimal sum would need a 28-digit buffer, which Spark unpacks
    and repacks for every row, whereas a long is updated in place and still fits any ``MONEY``.
    """
    cents = count_sum((as_column(value) * 100).cast("long"))
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def measure_sum(measure: str, condition: Column | None = None) -> Column:
    """Sum the count or monetary column ``measure``, optionally filtered by ``condition``."""
    sum_fn = money_sum if measure in MONEY_MEASURES else count_sum
    return sum_fn(measure if condition is None else F.when(condition, F.col(measure)))


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure name."""
    return [measure_sum(measure).alias(measure) for measure in measures]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` as a double."""
    numerator = as_column(numerator).cast("double")
    return F.try_divide(numerator if scale == 1 else numerator * scale, denominator)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total, 100)


def lift(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percentage lift of ``value`` over ``baseline``."""
    return (ratio(value, baseline) - 1) * 100


def rate_columns(*names: str) -> list[Column]:
    """Compute the named ``RATES`` from aggregated measure columns."""
    return [ratio(*RATES[name]).alias(name) for name in names]


def share_within(measure: ColumnOrName, group_keys: Sequence[str]) -> Column:
    """Return each row's ``measure`` as a percentage of its group total.

    Intended for small, bounded groups, such as a segment's four ranks. For groups that grow with
    the data, see ``operators.groups.with_group_totals``.
    """
    return percent(measure, F.sum(measure).over(Window.partitionBy(*group_keys)))


def shares_within(group_keys: Sequence[str], *names: str) -> list[Column]:
    """Compute the named ``SHARES`` using ``share_within``."""
    return [share_within(SHARES[name], group_keys).alias(name) for name in names]


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double for reporting, using half-even (banker's) rounding."""
    return F.rint(as_column(value) * 10**digits) / 10**digits
