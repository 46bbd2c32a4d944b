"""Exact rounding.

Reports round ratios "half away from zero".  Rounding a floating-point ratio
gives the wrong answer whenever the binary value sits just below a half, so a
ratio of two whole numbers is rounded with integer arithmetic instead:

    round(n / d, s) = sign(n * d) * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s

The integer division is done on ``decimal(38,0)`` values, where it is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.normalize import col_

_WHOLE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole ``a >= 0`` and ``b > 0``."""
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    return ((a - F.pmod(a, b)) / b).cast(_WHOLE)


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs must hold whole numbers.  The result is NULL when either input
    is NULL or the denominator is zero.
    """
    n = col_(numerator).cast(_WHOLE)
    d = col_(denominator).cast(_WHOLE)
    power = F.lit(10**scale).cast(_WHOLE)
    magnitude = _floor_div(F.abs(n) * 2 * power + F.abs(d), F.abs(d) * 2)
    signed = magnitude * F.signum(n).cast(_WHOLE) * F.signum(d).cast(_WHOLE)
    value = (signed.cast("double") / F.lit(float(10**scale)))
    return F.when(d != 0, value)


def round_money_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """Exact ratio of two ``decimal(_, 2)`` amounts, rounded half away from zero."""
    n = (col_(numerator) * 100).cast(_WHOLE)
    d = (col_(denominator) * 100).cast(_WHOLE)
    return round_ratio(n, d, scale)


def whole_units(amount: str | Column) -> Column:
    """A decimal amount rounded to a whole unit, half away from zero, as a double."""
    return F.round(col_(amount), 0).cast("double")


def exact_sum(c: str | Column) -> Column:
    """Sum of a decimal column with NULL counted as zero, as ``decimal(38,2)``."""
    return F.coalesce(F.sum(F.coalesce(col_(c), F.lit(0))), F.lit(0)).cast("decimal(38,2)")
