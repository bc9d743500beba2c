"""Exact ratios rounded half away from zero.

Doubles round ties differently from engine to engine and sums of doubles
depend on row order, so every reported mean or share is computed from exact
integers: numerator and denominator are scaled to integers held as
``decimal(38,0)``, divided with Spark's exact integral ``div``, and only the
final rounded value becomes a double.  For ``n / d`` the rounded integer is
``(2|n| + |d|) div (2|d|)`` with the sign of ``n / d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _as_int(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact integer (``c`` has at most ``scale`` decimals)."""
    if scale:
        c = c.cast("decimal(38,%d)" % scale) * F.lit(10**scale).cast(_EXACT)
    return c.cast(_EXACT)


def integral_div(a: Column, b: Column) -> Column:
    """Exact integral division (Spark SQL ``a div b``), as a long."""
    return F.call_function("div", a, b)


def rounded_units(num: Column, den: Column, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero, in units of ``10**-places``, as a long.

    ``num`` may carry ``num_scale`` decimals and ``den`` ``den_scale`` decimals.
    A zero or null denominator gives null.
    """
    n = _as_int(num, num_scale) * F.lit(10 ** (places + den_scale)).cast(_EXACT)
    d = _as_int(den, den_scale) * F.lit(10**num_scale).cast(_EXACT)
    q = integral_div(F.lit(2).cast(_EXACT) * F.abs(n) + F.abs(d), F.lit(2).cast(_EXACT) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(num: Column, den: Column, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    units = rounded_units(num, den, places, num_scale, den_scale)
    if places == 0:
        return units.cast("double")
    return units.cast("double") / F.lit(float(10**places))


def round_ratio_decimal(num: Column, den: Column, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """As :func:`round_ratio`, kept exact as ``decimal(18, places)``."""
    units = rounded_units(num, den, places, num_scale, den_scale)
    return (units.cast(_EXACT) / F.lit(10**places).cast(_EXACT)).cast(f"decimal(18,{places})")


def percent(part: Column, whole: Column, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when ``whole`` is 0."""
    scaled = part.cast("decimal(38,%d)" % num_scale) * F.lit(100).cast(_EXACT)
    return round_ratio(scaled, whole, places, num_scale, den_scale)


def money_units(c: Column) -> Column:
    """A ``decimal(.,2)`` amount as exact integer cents."""
    return _as_int(c, 2)


def round_value(value: Column, places: int, scale: int) -> Column:
    """Round an exact value with ``scale`` decimals half away from zero to ``places``, as a double."""
    return round_ratio(value, F.lit(1), places, num_scale=scale)


def exact_double(value: Column, scale: int) -> Column:
    """A double that already holds a value with at most ``scale`` decimals, as that exact decimal."""
    return value.cast(f"decimal(38,{scale})")
