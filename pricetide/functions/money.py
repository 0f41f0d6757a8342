"""Exact price arithmetic on integer cents, which is also much faster than arithmetic on high-precision decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(price_col: str) -> Column:
    """Convert a price column to integer cents."""
    return F.rint(F.col(price_col).cast("double") * 100).cast("bigint")


def from_cents(cents: Column, data_type: str = "decimal(10,2)") -> Column:
    """Convert integer cents to a price."""
    return (cents.cast("decimal(14,0)") * F.lit(Decimal("0.01"))).cast(data_type)


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero."""
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return F.call_function("div", 2 * numerator + rounding_offset, 2 * denominator)


def percent_change(old_price_col: str, new_price_col: str) -> Column:
    """Return the percent change from a positive old price, rounded once to four decimal places."""
    change_ppm = divide_rounded(
        (to_cents(new_price_col) - to_cents(old_price_col)) * 1_000_000,
        to_cents(old_price_col),
    )
    return (change_ppm * F.lit(Decimal("0.0001"))).cast("decimal(18,4)")


def zero_below(value: Column, tolerance: Column | float) -> Column:
    """Zero out values whose magnitude is below `tolerance`, to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
