"""Column functions: Jalali calendar, lenient cell parsing, name keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kalaplan.functions.jalali import add_jalali, date_parts, month6, shift_yyyymm
from kalaplan.functions.lenient import lenient_date, lenient_int, lenient_plain_int
from kalaplan.functions.text import factory_from_filename, name_keys, title_key

JALALI_CASES = [
    ("2024-01-15", 1402, 10, 25), ("2024-03-19", 1402, 12, 29), ("2024-03-20", 1403, 1, 1),
    ("2025-03-20", 1403, 12, 30), ("2025-03-21", 1404, 1, 1), ("2025-03-10", 1403, 12, 20),
    ("2025-02-19", 1403, 12, 1), ("2023-03-21", 1402, 1, 1), ("2001-06-15", 1380, 3, 25),
]


def test_jalali_columns_match_known_dates(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in JALALI_CASES], "d date")
    got = {r["d"].isoformat(): (r["jalali_year"], r["jalali_month"], r["jalali_day"])
           for r in add_jalali(df, "d").collect()}
    for d, y, m, day in JALALI_CASES:
        assert got[d] == (y, m, day)
        assert (date_parts(d)["year"], date_parts(d)["month"], date_parts(d)["day"]) == (y, m, day)


def test_jalali_months_are_contiguous_over_decades(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit("1990-01-01").cast("date"),
                                                      F.lit("2060-12-31").cast("date"))).alias("d"))
    cal = add_jalali(days, "d").groupBy("jalali_year", "jalali_month").agg(F.count("*").alias("n"))
    bad = cal.where(((F.col("jalali_month") <= 6) & (F.col("n") != 31))
                    | ((F.col("jalali_month").between(7, 11)) & (F.col("n") != 30))
                    | ((F.col("jalali_month") == 12) & ~F.col("n").isin(29, 30)))
    # first and last partial months of the range are allowed
    assert bad.count() <= 2


def test_month_shift_and_eight_digit_months(spark):
    df = spark.createDataFrame([(140302,), (14030701,), (1403,), (140201,)], "m int")
    rows = {r["m"]: (r["m6"], r["s"]) for r in df.select(
        "m", month6(F.col("m")).alias("m6"), shift_yyyymm(month6(F.col("m")), -5).alias("s")).collect()}
    assert rows[140302] == (140302, 140209)
    assert rows[14030701] == (140307, 140302)
    assert rows[1403] == (None, None)
    assert rows[140201] == (140201, 140108)


def test_lenient_date_and_int(spark):
    # made-up spreadsheet cells covering serials, ISO text, Jalali text and junk
    cells = ["45306", "45321", "45614.0", "", None, "2024-10-05", "2024/10/5", "1403/07/17", "نامشخص", " 45306 "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(lenient_date(F.col("c"))).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 30), dt.date(2024, 11, 18), None, None,
                   dt.date(2024, 10, 5), dt.date(2024, 10, 5), None, None, dt.date(2024, 1, 15)]
    nums = ["123.5", "-1.9", "456", "invalid", " 490 ", "N/A", "-", None, "480.5"]
    df = spark.createDataFrame([(c,) for c in nums], "c string")
    assert [r[0] for r in df.select(lenient_int(F.col("c"))).collect()] == [123, -1, 456, None, 490, None, None,
                                                                           None, 480]
    months = ["140301", " 140301 ", "140301.0", "x", None]
    df = spark.createDataFrame([(c,) for c in months], "c string")
    assert [r[0] for r in df.select(lenient_plain_int(F.col("c"))).collect()] == [140301, 140301, None, None, None]


def test_factory_from_filename_and_keys(spark):
    names = ["دیتابیس تحویل به پخش ها - داروسازی مهرگان - 1402.xlsx",
             "دیتابیس تحویل به پخش ها -  داروسازی‌البرزشفا  - 1403.xlsx",
             "readme.txt", "a -  - b.xlsx"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(factory_from_filename(F.col("n"))).collect()]
    assert got == ["داروسازی مهرگان", "داروسازی‌البرزشفا", None, None]
    keys = df.select(name_keys(F.lit(" داروسازی‌ آرین ")).alias("k")).first()["k"]
    assert keys["key_nfc"] == "داروسازیآرین"


@pytest.mark.parametrize("a,b,equal", [("پخش علي ", "پخش علی", True), (" پخش", "پخش", True),
                                       ("كيميا", "کیمیا", False)])
def test_title_key_folds_only_yeh_and_padding(spark, a, b, equal):
    row = spark.range(1).select(title_key(F.lit(a)).alias("a"), title_key(F.lit(b)).alias("b")).first()
    assert (row["a"] == row["b"]) is equal


def test_lenient_numbers_keep_every_digit(spark):
    texts = ["9007199254740993", "-9223372036854775808", "9223372036854775808", " 480.9 ", "-480.9", "1e3", "N/A", None]
    found = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int(F.col("t")).alias("n")).collect()]
    assert found == [9007199254740993, -9223372036854775808, None, 480, -480, 1000, None, None]
    days = spark.createDataFrame([("2958465",), ("2958466",), ("45614.0",), ("-693593",), ("1e300",)], "t string")
    assert [r.d for r in days.select(lenient_date(F.col("t")).cast("string").alias("d")).collect()] == [
        "9999-12-31", None, "2024-11-18", "0001-01-01", None]


def test_package_ships_without_the_shared_folder(spark, monkeypatch):
    from kalaplan import session

    def no_local_path(spark):
        raise AssertionError("the shared folder may be one that only Spark can write")
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(session, "shared_dir", no_local_path)
    session.ship_package(spark)
    assert session._SHIPPED
    monkeypatch.undo()
    # tasks started after the second package was registered still find both files
    names = spark.createDataFrame([("a",)], "n string").select(name_keys(F.col("n")).alias("k"))
    assert names.first()["k"]["key_nfc"] == "a"
