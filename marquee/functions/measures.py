"""Exact ratios for reports.

Means and percentages are computed from integer sums with integer arithmetic
and rounded half away from zero, so the result does not depend on the order
in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column) -> Column:
    """A money amount with two decimals as an exact whole number of cents."""
    return (amount * 100).cast("long")


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for longs ``a >= 0`` and ``b > 0``.

    A double quotient is off by at most one below 2**53; one correction step
    on each side makes it exact.
    """
    q = F.floor(a / b).cast("long")
    q = F.when(q * b > a, q - 1).otherwise(q)
    return F.when((q + 1) * b <= a, q + 1).otherwise(q)


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2, scale: int = 1) -> Column:
    """``round(numerator * scale / denominator, digits)`` as a double.

    Both inputs are integral.  Rounds half away from zero and yields NULL
    when the denominator is 0 or NULL.
    """
    factor = 10 ** digits
    n = numerator.cast("long") * F.lit(scale * factor)
    d = denominator.cast("long")
    rounded = floor_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return F.when(d != 0, (signed / F.lit(factor)).cast("double"))
