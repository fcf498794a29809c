"""Arithmetic used by the indicators and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_over(x: Column, mean: Column) -> Column:
    """``100 * (x - mean) / mean`` in that order; null for a zero mean.

    A zero mean would otherwise give an infinity (or an ANSI error), so the
    value is left unknown and callers that need the zero-mean case test the
    mean itself.
    """
    return F.when(mean != 0, F.lit(100.0) * (x - mean) / mean)


def shortfall(x: Column, mean: Column) -> Column:
    """``(1 - x / mean) * 100``: how far ``x`` falls short of its mean."""
    return F.when(mean != 0, (F.lit(1.0) - x / mean) * F.lit(100.0))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Bound ``x`` to ``[lo, hi]``; a null stays null."""
    return F.when(x.isNotNull(), F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), x)))


def fixed2_half_up(x: Column) -> Column:
    """Text with exactly two decimals, rounding half away from zero.

    The double is first read as its shortest decimal form (so 2.675 counts as
    2.675, not 2.67499...), then rounded. A negative value keeps its minus
    sign even when it rounds to zero. Null gives null.
    """
    magnitude = F.round(F.abs(x).cast("string").try_cast("decimal(38,20)"), 2)
    # Beyond about 1e18 the decimal cannot hold the value; such numbers have
    # no fraction left to round, so plain fixed formatting is exact.
    text = F.coalesce(magnitude.cast("decimal(38,2)").cast("string"), F.format_string("%.2f", F.abs(x)))
    negative = F.startswith(x.cast("string"), F.lit("-"))
    return F.when(x.isNotNull(), F.when(negative, F.concat(F.lit("-"), text)).otherwise(text))
