"""Exact decimal arithmetic for rounded price figures.

Prices land with two or four decimals.  Differences, ratios and means of
them are computed as decimals so that a figure sitting exactly on a
rounding tie (``10.535 - 10.2 = 0.335``) rounds half away from zero as
written, instead of falling on the wrong side of the tie in binary
floating point.  Results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(28,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A price column as a decimal (the shortest decimal form of the double)."""
    return _col(c).cast(PRICE_DECIMAL)


def rounded(c: Column, places: int) -> Column:
    """Round half away from zero to ``places`` and return a double."""
    return F.round(c, places).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of a price column computed in decimal arithmetic."""
    return F.avg(exact(c))


def rounded_ratio(part: Column, whole: Column, places: int, times: int = 1) -> Column:
    """``times * part / whole`` of two decimals, rounded half away from zero; null for a zero ``whole``.

    A decimal quotient would be rounded to its type before it is rounded to ``places``. So the last digit
    comes from the binary quotient and is settled by comparing products, which are exact.
    """
    unit = times * 10**places
    p, w = F.abs(part), F.abs(whole)
    near = F.round(F.try_divide(p.cast("double"), w.cast("double")) * unit, 0).try_cast("decimal(18,0)")
    step = F.when(2 * unit * p < (2 * near - 1) * w, -1).when(2 * unit * p >= (2 * near + 1) * w, 1).otherwise(0)
    size = (near + step).cast("double") / 10**places
    return F.when((part < 0) != (whole < 0), F.lit(0.0) - size).otherwise(size)


def pct_change(new: Column | str, old: Column | str, places: int) -> Column:
    """``(new - old) / old * 100`` rounded half away from zero; null for a zero or null base."""
    return rounded_ratio(exact(new) - exact(old), exact(old), places, times=100)
