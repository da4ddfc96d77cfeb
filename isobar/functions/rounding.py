"""Rounding and clamping as Column expressions.

Two rounding rules are in use.  Values served by the Python back end round
half to even (``bround``); values formatted for display round half up,
``floor(x * 10^d + 0.5) / 10^d``.  Both keep null as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int = 1) -> Column:
    return F.bround(c, digits)


def round_half_up(c: Column, digits: int = 1) -> Column:
    scale = 10.0 ** digits
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_up_int(c: Column) -> Column:
    return F.floor(c + F.lit(0.5))


def clamp(c: Column, low: float, high: float) -> Column:
    """Clamp to [low, high]; null stays null (``least``/``greatest`` would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def level_by_cuts(c: Column, cuts: list[float]) -> Column:
    """Number of inclusive lower cuts that are <= the value; null stays null."""
    total = None
    for cut in cuts:
        term = F.when(c >= F.lit(cut), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))
