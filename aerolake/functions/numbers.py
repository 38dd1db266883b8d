"""Numeric expressions: delays, percentages and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal notation only: a cast alone would also take '12d' and '0x1p3' for numbers.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_delay_minutes(c: Column, fill: int | None = 0) -> Column:
    """Delay text to whole minutes, truncated toward zero.

    Numeric text such as '12.7' goes through DOUBLE first (a direct INT cast of a
    fraction is null).  Null, non-numeric or out-of-range text gives `fill`.
    """
    minutes = F.when(c.rlike(DECIMAL_NUMBER), c).try_cast("double").try_cast("int")
    return minutes if fill is None else F.coalesce(minutes, F.lit(fill))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as DOUBLE; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to `digits` decimals, exact halves to the even digit.

    The value goes through DECIMAL(38, 18) first so that the rounding works on the
    exact decimal value of the ratio rather than on a binary float neighbour.
    """
    return F.bround(c.cast("decimal(38,18)"), digits).cast("double")


def exact_round_half_even(numerator: Column, denominator: Column, multiplier: int = 1, digits: int = 2) -> Column:
    """round(multiplier * numerator / denominator, digits) on the exact rational value.

    Both inputs are integers (counts, or sums of whole minutes), so the quotient is
    rounded with integer arithmetic: the nearest multiple of 10^-digits, exact halves
    to the even digit.  Null when the denominator is 0 or null.
    """
    scale = 10**digits
    n = numerator.cast("bigint") * F.lit(multiplier * scale)
    d = denominator.cast("bigint")
    r = F.pmod(n, d)
    q = F.try_divide(n - r, d).cast("bigint")
    twice = r * F.lit(2)
    bump = F.when(twice > d, 1).when((twice == d) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(d > 0, ((q + bump).cast("double") / F.lit(float(scale))))
