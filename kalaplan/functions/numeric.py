"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 4, precision: int = 18) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals, exactly.

    Both inputs are integers, so the rounding is done in integer arithmetic
    (no double or intermediate-decimal rounding). Null when ``count`` is 0 or null.
    """
    f = 10 ** scale
    num = F.abs(total).cast("decimal(38,0)") * F.lit(2 * f) + count.cast("decimal(38,0)")
    den = count.cast("decimal(38,0)") * F.lit(2)
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    value = F.when(total < 0, -q).otherwise(q) / F.lit(f)
    return F.when(count > 0, value.cast(f"decimal({precision},{scale})"))


def pos(c: Column) -> Column:
    """max(0, c)."""
    return F.greatest(c, F.lit(0.0))
