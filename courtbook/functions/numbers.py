"""Numeric helpers for ratios, rounding and currency."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def decimal_ratio(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """Divide two integers and round half-up. Returns null if the denominator is null or zero.

    Decimal division avoids floating-point error, so a tie such as 1001/2000 always rounds up.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(ratio, places)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """Return ``decimal_ratio`` as a double, the output type for percentages."""
    return decimal_ratio(numerator, denominator, places).cast("double")


def dollars(cents: Column) -> Column:
    """Convert cents to dollars with two decimal places, rounding half away from zero.

    Returns null for NaN, infinities and amounts that overflow ``decimal(16,2)``. Values are rounded
    to whole cents first, so floating-point division cannot affect the rounding.
    """
    return (cents.try_cast("decimal(16,0)") * F.lit(Decimal("0.01"))).cast(
        "decimal(16,2)"
    )


def has_valid_record(wins: Column, losses: Column) -> Column:
    """Check that wins and losses are non-null and non-negative, with at least one game played."""
    return (wins >= 0) & (losses >= 0) & (wins + losses > 0)
