"""Numeric column helpers.

The project's rounding rule scales, rounds half to even on the double value and scales back,
so 1.015 rounds to 1.01 (its double is just below the half) and 0.125 to 0.12.  Spark's
``round`` and ``bround`` round the decimal text instead, so they are not used for stored values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure text is a number when, trimmed, it is an optional sign, digits with an optional
# point and fraction, and an optional exponent.  Everything else is missing.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_measure(c: Column | str) -> Column:
    """Text measure to double: a decimal number is that number, anything else NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), nan_to_null(text.try_cast("double")))


def rnd(c: Column | str, digits: int) -> Column:
    """Round half to even after scaling by 10**digits in double precision; no negative zero."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Bound a value to lo..hi; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def hundredths(c: Column | str) -> Column:
    """A two-decimal value as an exact count of hundredths (NULL, NaN and infinities give NULL)."""
    return F.rint(nan_to_null(c) * F.lit(100.0)).try_cast("long")


def round_ratio_half_even(num: Column | str, den: Column | str) -> Column:
    """num / den rounded to an integer, exact halves to even, in exact integer arithmetic.

    ``den`` must be positive; NULL when ``den`` is NULL or 0.
    """
    num = _col(num)
    den = F.when(_col(den) > 0, _col(den))  # NULL instead of a division by zero
    rem = F.pmod(num, den)
    # num - rem is a multiple of den, so the decimal quotient is an exact integer.
    q = ((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = rem * 2
    up = F.when(twice > den, F.lit(1)).when(twice < den, F.lit(0)).otherwise(F.pmod(q, F.lit(2)))
    return q + up
