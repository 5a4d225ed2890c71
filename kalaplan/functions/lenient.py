"""Lenient parsing of spreadsheet cells that arrive as raw text.

Workbook cells come as text whatever their type in the sheet: serial dates
("45614", "45614.0"), ISO dates, Jalali text, padded numbers, "N/A". These
helpers read them with ``try_*`` casts so that a bad cell becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates (serial 1 = 1899-12-31, accounting for
# the fictitious 1900-02-29 of the original spreadsheet format).
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465  # 0001-01-01 and 9999-12-31

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO_DATE = r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}$"


def clean_text(c: Column) -> Column:
    """Trim ASCII and Unicode white space at both ends."""
    return F.regexp_replace(c, r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$", "")


def as_number(c: Column) -> Column:
    """The trimmed text as a finite double, or null when it is not a decimal number."""
    t = clean_text(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def lenient_int(c: Column) -> Column:
    """Decimal number text truncated toward zero, as bigint; null if not a number."""
    number = F.when(as_number(c).isNotNull(), clean_text(c).try_cast("decimal(38,18)"))
    return F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)).try_cast("bigint")


def lenient_plain_int(c: Column) -> Column:
    """Plain integer text (no decimal point), as int; null otherwise."""
    t = clean_text(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def lenient_date(c: Column) -> Column:
    """A date cell: a number is whole days after the serial epoch; ISO text with a
    year of at least 1700 is that date; anything else (Jalali text, words) is null,
    as is a number of days that leads outside the years 1 to 9999."""
    t = clean_text(c)
    num = as_number(c)
    serial = F.when((num > FIRST_SERIAL - 1) & (num < LAST_SERIAL + 1),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), num.cast("int")))
    text = F.when(t.rlike(_ISO_DATE),
                  F.try_to_date(F.regexp_replace(t, "/", "-"), "y-M-d"))
    text = F.when(F.year(text) >= 1700, text)
    return F.coalesce(serial, text)
