"""Jalali (Persian) calendar as native Column arithmetic.

The arithmetic 33-year cycle maps a day number to a Jalali year; within a
year the first six months have 31 days, the next five 30, and the last 29 or
30. Everything here is integer arithmetic on ``unix_date``, so it stays inside
whole-stage code generation and needs no calendar table or UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Days from the Jalali epoch (cycle origin) to 1970-01-01.
_EPOCH_OFFSET = 492268


def _fdiv(a: Column, b: int) -> Column:
    """Floor division for integer columns (``div`` truncates toward zero)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _parts(date_col: Column):
    n = F.unix_date(date_col).cast("long") + F.lit(_EPOCH_OFFSET)
    year = F.lit(1) + _fdiv(n * 33 + 3, 12053)
    k = n - (year - 1) * 365 - _fdiv(year * 8 + 21, 33)
    month0 = F.when(k < 216, _fdiv(k, 31)).otherwise(_fdiv(k - 6, 30))
    day = F.when(k < 216, k - month0 * 31).otherwise(k - 6 - month0 * 30) + 1
    return year, month0 + 1, day


def jalali_year(date_col: Column) -> Column:
    return _parts(date_col)[0].cast("int")


def jalali_month(date_col: Column) -> Column:
    return _parts(date_col)[1].cast("int")


def jalali_day(date_col: Column) -> Column:
    return _parts(date_col)[2].cast("int")


def jalali_yyyymm(date_col: Column) -> Column:
    year, month, _ = _parts(date_col)
    return (year * 100 + month).cast("int")


def jalali_month_start(date_col: Column) -> Column:
    """Gregorian date of day 1 of the date's Jalali month."""
    return F.date_sub(date_col, jalali_day(date_col) - 1)


def jalali_month_index(date_col: Column) -> Column:
    """Months since the Jalali epoch: 12 * year + month - 1 (consecutive months differ by 1)."""
    year, month, _ = _parts(date_col)
    return (year * 12 + month - 1).cast("int")


def add_jalali(df: DataFrame, date_col: str, prefix: str = "jalali_",
               month_start: str | None = "month_start") -> DataFrame:
    """Add Jalali year, month, day, yyyymm (and the month's first Gregorian day)
    for ``date_col``, computing the shared day number and year only once."""
    n = F.unix_date(F.col(date_col)).cast("long") + F.lit(_EPOCH_OFFSET)
    year = F.lit(1) + _fdiv(n * 33 + 3, 12053)
    out = df.withColumns({"_jn": n, "_jy": year})
    k = F.col("_jn") - (F.col("_jy") - 1) * 365 - _fdiv(F.col("_jy") * 8 + 21, 33)
    out = out.withColumn("_jk", k)
    m0 = F.when(F.col("_jk") < 216, _fdiv(F.col("_jk"), 31)).otherwise(_fdiv(F.col("_jk") - 6, 30))
    day = (F.when(F.col("_jk") < 216, F.col("_jk") - m0 * 31).otherwise(F.col("_jk") - 6 - m0 * 30) + 1).cast("int")
    cols = {f"{prefix}year": F.col("_jy").cast("int"), f"{prefix}month": (m0 + 1).cast("int"),
            f"{prefix}day": day, f"{prefix}yyyymm": (F.col("_jy") * 100 + m0 + 1).cast("int")}
    if month_start:
        cols[month_start] = F.date_sub(F.col(date_col), day - 1)
    out = out.withColumns(cols)
    return out.drop("_jn", "_jy", "_jk")


def month_first_day(yyyymm: int) -> dt.date:
    """Gregorian date of a Jalali month's first day; refuses a month the calendar lacks."""
    year, month = divmod(int(yyyymm), 100)
    if year < 1 or not 1 <= month <= 12:
        raise ValueError(f"the calendar has no month {yyyymm}")
    days = 365 * (year - 1) + (8 * year + 21) // 33 + 31 * min(month - 1, 6) + 30 * max(month - 7, 0)
    return dt.date(1970, 1, 1) + dt.timedelta(days=days - _EPOCH_OFFSET)


def next_month(yyyymm: int) -> int:
    return yyyymm + (89 if yyyymm % 100 == 12 else 1)


def months_through(first: int, last: int) -> list[int]:
    """Every Jalali ``yyyymm`` from ``first`` through ``last``."""
    months = []
    while first <= last:
        months.append(first)
        first = next_month(first)
    return months


def next_month_start(month_start: Column) -> Column:
    """First day of the Jalali month after the one that starts on ``month_start``."""
    return jalali_month_start(F.date_add(month_start, 31))


def calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Calendar dimension: one row per Gregorian day of the Jalali years ``first_year`` through ``last_year``."""
    start, end = month_first_day(first_year * 100 + 1), month_first_day(last_year * 100 + 101)
    days = spark.range((end - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("gregorian_date"))
    return add_jalali(days, "gregorian_date").withColumn("month_end", F.date_sub(next_month_start(F.col("month_start")), 1))


def shift_yyyymm(yyyymm: Column, months: int) -> Column:
    """Shift an integer Jalali ``yyyymm`` by ``months`` (negative goes back), with year borrow."""
    t = F.floor(yyyymm / 100) * 12 + F.pmod(yyyymm, F.lit(100)) - 1 + F.lit(months)
    return (_fdiv(t.cast("long"), 12) * 100 + F.pmod(t, F.lit(12)) + 1).cast("int")


def month6(month: Column) -> Column:
    """A Jalali month as ``yyyymm``: 6-digit values pass, 8-digit ``yyyymmdd`` keep their first 6."""
    digits = F.length(F.abs(month).cast("string"))
    return (F.when((month > 0) & (digits == 6), month)
             .when((month > 0) & (digits == 8), F.floor(month / 100))
             .cast("int"))


def month_shift_table(months: DataFrame, col: str = "month", back: int = 5) -> DataFrame:
    """Distinct months with their 6-digit form and the month ``back`` months earlier."""
    m6 = month6(F.col(col))
    return (months.where(F.col(col).isNotNull()).select(col).distinct()
                  .withColumn("month6", m6)
                  .withColumn("shifted", shift_yyyymm(F.col("month6"), -back)))


def date_parts(date: dt.date | str) -> dict:
    """Jalali parts of one Python date, computed with the same arithmetic (for parameters)."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    n = (date - dt.date(1970, 1, 1)).days + _EPOCH_OFFSET
    year = 1 + (33 * n + 3) // 12053
    k = n - 365 * (year - 1) - (8 * year + 21) // 33
    if k < 216:
        month0, day = k // 31, k % 31 + 1
    else:
        month0, day = (k - 6) // 30, (k - 6) % 30 + 1
    month = month0 + 1
    return {"year": year, "month": month, "day": day, "yyyymm": year * 100 + month,
            "month_start": date - dt.timedelta(days=day - 1)}
