"""Exact decimal arithmetic for monetary amounts and hours."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_total(value: Column | str) -> Column:
    """Cast to `TOTAL_TYPE`, the output type for all sums, means and percentages."""
    return _to_column(value).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. A column passed by name keeps that name."""
    filled = F.coalesce(value, F.lit(0))
    return filled.alias(value) if isinstance(value, str) else filled


def total_or_zero(name: str) -> Column:
    """Cast the named column to `TOTAL_TYPE`, replacing null with 0."""
    return as_total(coalesce_zero(name)).alias(name)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half away from zero to 2 places, returning null on division by zero.

    Spark rounds a high-precision decimal quotient to 6 places, so double rounding can be off by
    a cent. Subtracting the remainder first truncates the quotient to 3 places, which is exact.
    """
    dividend = _to_column(numerator).cast("decimal(33,2)")
    divisor = _to_column(denominator).cast("decimal(30,2)")
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return as_total(F.try_divide(dividend - remainder, divisor))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `100 * part / total`, rounded like `ratio`."""
    return ratio(_to_column(part).cast("decimal(31,2)") * 100, total)


def mean(value: Column | str) -> Column:
    """Return an aggregate for the mean of the non-null values, rounded like `ratio`."""
    return ratio(F.sum(value), F.count(value))


def to_cents(amount: Column | str) -> Column:
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    return as_total(_to_column(cents) * F.lit(Decimal("0.01")))
