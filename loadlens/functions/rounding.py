"""Exact rounding.

Load curves are rounded to 0.01 W at several stages, half to even.  Float
means disagree with that rule on ties (10.025 is not representable), and
float sums depend on partition order.  So watts enter as integer units of
1e-4 W, every sum is a ``long``, and each rounding is one exact integer
division.  Values leave as doubles only at the end, ``cents / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer resolution of incoming watts, and of the rounded 2-place values.
UNITS_PER_WATT = 10_000
UNITS_PER_CENT = 100


def half_even_div(num: str, den: str) -> str:
    """SQL text for ``num / den`` rounded half to even.

    ``num`` is an integral expression and ``den`` a positive integral one.
    ``pmod`` keeps the remainder non-negative, so negative numerators round
    correctly too.  On an exact tie the odd quotient moves up to even.
    """
    r = f"pmod({num}, {den})"
    q = f"((({num}) - {r}) div ({den}))"
    return (f"({q} + CASE WHEN 2 * {r} > ({den}) THEN 1 "
            f"WHEN 2 * {r} = ({den}) THEN pmod({q}, 2) ELSE 0 END)")


def nearest_long(x: Column) -> Column:
    """A double as the nearest integer, ties away from zero.

    The same as ``round``, which takes a decimal number through its text for every value.
    """
    whole = x.cast("long")
    rest = x - whole
    return whole + F.when(rest >= 0.5, 1).when(rest <= -0.5, -1).otherwise(0)


def watts_to_units(col: str | Column) -> Column:
    """Watts as integer units of 1e-4 W (input resolution is at least that)."""
    c = F.col(col) if isinstance(col, str) else col
    return nearest_long(c * F.lit(float(UNITS_PER_WATT)))
