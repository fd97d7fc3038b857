"""Exact unit conversion, rounding and formatting of measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths_c_to_f(col: Column | str, digits: int = 2) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, ``x * 0.1 * 1.8 + 32``.

    The product is taken in decimal arithmetic, so the result is exact before
    it is rounded (half away from zero) to ``digits`` places; it is returned
    as a decimal so that formatting cannot reintroduce binary error.
    """
    exact = _col(col).cast("decimal(20,0)") * F.lit(Decimal("0.18")) + F.lit(Decimal("32"))
    return F.round(exact, digits)


def format_measure(col: Column | str, digits: int = 2, suffix: str = "") -> Column:
    """Fixed-decimal text of a number followed by a unit, e.g. ``-3.10F``.

    The number is rounded half away from zero into a decimal with exactly
    ``digits`` places, whose text always shows them all.
    """
    fixed = F.round(_col(col), digits).cast(f"decimal(38,{digits})")
    return F.concat(fixed.cast("string"), F.lit(suffix))


def safe_ratio(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null."""
    d = _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(_col(num) / d)


def round_half_up_ratio(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den`` for integer inputs, rounded half away from zero, exactly.

    Works in integer arithmetic, ``sign * floor((2 * 10^d * |num| + den) / (2 * den))``,
    so a mean that is exactly half-way between two results always rounds
    away from zero, whatever binary value a floating-point mean would take.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10**digits
    top = F.abs(n) * (2 * scale) + d
    bottom = d * 2
    # top - (top mod bottom) is a multiple of bottom, so this division is exact.
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    scaled = F.when(n < 0, -magnitude).otherwise(magnitude)
    return (scaled / F.lit(scale)).cast(f"decimal(38,{digits})")
