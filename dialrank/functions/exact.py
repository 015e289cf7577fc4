"""Exact ratio arithmetic for rules whose boundary cases are sensitive to floating-point error.

A gap of exactly ten points must count as balanced, and two equal rates must tie. With doubles, a
rounding error can break either rule. Operands are counts, or amounts with at most two decimals.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialrank.functions import ColumnOrName, as_column

_WIDE_INTEGER = "decimal(38,0)"
_STORED_PLACES = 12
_LONG_PLACES = 18
_WIDE_PLACES = 6


def _to_hundredths(value: ColumnOrName) -> Column:
    return (as_column(value).cast("decimal(24,2)") * 100).cast(_WIDE_INTEGER)


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def truncated_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int = 18
) -> Column:
    """Divide by a count and truncate to 12 decimal places. Return 0 if the count is 0 or null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    remainder = (numerator % denominator).cast("decimal(20,2)") * Decimal(
        10**_STORED_PLACES
    )
    fractional_part = _integer_divide(remainder, denominator) * Decimal(1).scaleb(
        -_STORED_PLACES
    )
    operands_nonzero = (numerator != 0) & (denominator != 0)
    quotient = F.when(
        operands_nonzero, _integer_divide(numerator, denominator) + fractional_part
    )
    return F.coalesce(quotient, F.lit(0)).cast(f"decimal({precision},{_STORED_PLACES})")


def ratio_sort_key(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Build an exact, tie-preserving sort key for a ratio whose denominator is a positive count.

    The key holds the result of long division to 36 decimal places, which distinguishes any two
    unequal ratios whose denominators are below 10**18.
    """
    remainder = _to_hundredths(numerator)
    denominator = as_column(denominator)
    parts = []
    for field_name in ("whole", "decimals", "further_decimals"):
        parts.append(_integer_divide(remainder, denominator).alias(field_name))
        remainder = (remainder % denominator) * 10**_LONG_PLACES
    return F.struct(*parts)


@dataclass(frozen=True, eq=False)
class Quotient:
    """A column of fractions that supports exact arithmetic and comparison with a constant.

    A comparison returns null if any divisor in the expression is 0 or any operand is null.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: ColumnOrName, denominator: ColumnOrName) -> Quotient:
        denominator = as_column(denominator)
        return cls(
            _to_hundredths(numerator),
            _to_hundredths(F.when(denominator != 0, denominator)),
        )

    def __sub__(self, other: Quotient) -> Quotient:
        return Quotient(
            self.numerator * other.denominator - other.numerator * self.denominator,
            self.denominator * other.denominator,
        )

    def __mul__(self, factor: Fraction) -> Quotient:
        return Quotient(
            self.numerator * factor.numerator, self.denominator * factor.denominator
        )

    def __truediv__(self, other: Quotient) -> Quotient:
        return Quotient(
            self.numerator * other.denominator,
            F.when(other.numerator != 0, self.denominator * other.numerator),
        )

    def sort_key(self) -> Column:
        """Build a sort key accurate to 36 decimal places. Equal fractions get equal keys."""
        remainder = F.when(self.denominator < 0, -self.numerator).otherwise(
            self.numerator
        )
        denominator, parts = F.abs(self.denominator), []
        for _ in range(1 + 2 * _LONG_PLACES // _WIDE_PLACES):
            parts.append(_integer_divide(remainder, denominator))
            remainder = (remainder % denominator) * 10**_WIDE_PLACES
        return F.when(parts[0].isNotNull(), F.array(*parts))

    def _compare(self, bound: Fraction) -> Column:
        difference = (
            self.numerator * bound.denominator - self.denominator * bound.numerator
        )
        return F.signum(difference) * F.signum(self.denominator)

    def __lt__(self, bound: Fraction) -> Column:
        return self._compare(bound) < 0

    def __gt__(self, bound: Fraction) -> Column:
        return self._compare(bound) > 0

    def __ge__(self, bound: Fraction) -> Column:
        return self._compare(bound) >= 0


def to_exact_fraction(percentage: float) -> Fraction:
    """Convert a percentage to an exact ``Fraction`` using its decimal representation."""
    return Fraction(str(percentage)) / 100
