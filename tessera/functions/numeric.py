"""Exact ratio arithmetic.

Ratios of counts and of money are rounded half away from zero on the exact
quotient.  Computing them as integers avoids both binary floating point and
the intermediate rounding of decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def int_div(a: Column, b: Column) -> Column:
    """Truncating integer division ``a div b`` (NULL when ``b`` is 0)."""
    return F.when(b != 0, F.call_function("div", a, b))


def rounded_ratio(num: Column, den: Column, digits: int, factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` must hold whole numbers (counts, or money already
    scaled to cents).  The result is a double; it is 0 when ``den`` is 0 or
    either side is NULL, the convention of the KPI reports.
    """
    n = num.cast(_WIDE) * F.lit(factor * 10 ** digits).cast(_WIDE)
    d = den.cast(_WIDE)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (F.when(n.isNull() | d.isNull() | (d == 0), F.lit(0.0))
            .otherwise(signed.cast("double") / F.lit(float(10 ** digits))))


def cents(amount: Column) -> Column:
    """A money amount with two decimals as a whole number of cents."""
    return (amount * 100).cast(_WIDE)


def percent_change(current: Column, previous: Column, digits: int = 1) -> Column:
    """``(current - previous) / previous * 100`` of money, rounded; 0 when previous is 0 or NULL."""
    return rounded_ratio(cents(current) - cents(previous), cents(previous), digits, 100)
