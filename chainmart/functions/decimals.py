"""Exact decimal arithmetic.

Spark caps decimals at 38 digits and, when a product or quotient would need more,
silently drops fractional places.  Amounts here are integers in small units (wei,
gwei, price times 10^8), so the helpers below keep every step an integer or an exact
power-of-ten shift, and round once, half up, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_down(units: Column, places: int, precision: int, scale: int) -> Column:
    """``units * 10^-places`` as ``decimal(precision, scale)``.

    ``units`` is an integer amount.  The shift itself is exact (it only moves the
    decimal point); the final cast rounds half up when ``scale < places``.
    """
    exact = F.concat(units.cast("decimal(38,0)").cast("string"), F.lit(f"E-{places}"))
    return exact.cast(f"decimal(38,{places})").cast(f"decimal({precision},{scale})")


def try_shift_down(units: Column, places: int, precision: int, scale: int) -> Column:
    """As :func:`shift_down`, but null when the value does not fit the target type."""
    exact = F.concat(units.cast("decimal(38,0)").cast("string"), F.lit(f"E-{places}"))
    return exact.try_cast(f"decimal(38,{places})").try_cast(f"decimal({precision},{scale})")


def div_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` for integers, rounded half away from zero; denominator > 0.

    Uses an exact remainder, so it holds for any count, unlike decimal division whose
    scale shrinks as the operands grow.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(20,0)")
    mag = F.abs(num)
    rem = mag % den
    quotient = ((mag - rem) / den).cast("decimal(38,0)")
    rounded = quotient + F.when(rem * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    return F.when(num < 0, -rounded).otherwise(rounded)


def mean_half_up(total: Column, count: Column, total_scale: int,
                 precision: int, scale: int) -> Column:
    """Mean of values whose exact sum is ``total`` (a decimal with ``total_scale`` places).

    Returns ``decimal(precision, scale)`` rounded half up once, and null when ``count``
    is zero or ``total`` is null.  Requires ``scale >= total_scale``.
    """
    units = (total * F.lit(10 ** total_scale)).cast("decimal(38,0)")
    widened = units * F.lit(10 ** (scale - total_scale)).cast("decimal(20,0)")
    rounded = div_half_up(widened, count)
    return F.when(count > 0, shift_down(rounded, scale, precision, scale))
