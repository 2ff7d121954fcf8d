"""Exact ratios and rounding.

Averages and quotients are rounded half away from zero on the exact value.
Rounding a double (or a decimal already rounded to a fixed scale) can land on
the wrong side of a half, so these helpers work on whole-number numerators
and denominators in ``bigint`` arithmetic and round once.  Long arithmetic
stays inside generated code; under ANSI mode an overflow fails the job
instead of wrapping, so a result is either exact or absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "long"


def _idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def _signed(q: Column, n: Column, d: Column) -> Column:
    negative = ((n < 0) & (d > 0)) | ((n > 0) & (d < 0))
    return F.when(negative, -q).otherwise(q)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` places, as double.

    ``num`` and ``den`` are whole numbers.  NULL when either is NULL or ``den``
    is 0.
    """
    scale = 10**places
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = _idiv(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when(d != 0, _signed(q, n, d).cast("double") / F.lit(float(scale)))


def round_ratio_long(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, as bigint."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = _idiv(F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when(d != 0, _signed(q, n, d).cast("long"))


def floor_ratio_long(num: Column, den: Column) -> Column:
    """floor(num / den) for non-negative whole numbers, as bigint (integer division)."""
    return F.when(den != 0, _idiv(num.cast("long"), den.cast("long")))


def hundredths(c: Column) -> Column:
    """A ``decimal(p, 2)`` value as a whole number of hundredths (bigint)."""
    return (c * F.lit(100)).cast(_WIDE)
