"""Source extracts: the row filters and first aggregations applied at the source.

Each function is a plain DataFrame transformation; every predicate is a
column comparison, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.functions.text import STATUS_IN_TRANSIT, STATUS_ON_HAND, rtrim_spaces

FACTORY_STOCK_COLUMNS = ["factory_id", "product_id", "product_batch_no", "as_of_datetime", "on_hand_qty"]
DISTRIBUTOR_STOCK_COLUMNS = ["distributor_id", "center_id", "product_id", "product_batch_no",
                             "as_of_datetime", "on_hand_qty"]


def _on_date(df: DataFrame, since=None, until=None, col: str = "as_of_datetime") -> DataFrame:
    if since is not None:
        df = df.where(F.col(col) >= F.lit(since).cast("date"))
    if until is not None:
        df = df.where(F.col(col) <= F.lit(until).cast("date"))
    return df


def factory_stock_extract(src: DataFrame, since=None, until=None) -> DataFrame:
    """Usable factory stock lines: factory and product present, quantity not zero."""
    df = _on_date(src, since, until)
    return (df.where(F.col("factory_id").isNotNull() & F.col("product_id").isNotNull()
                     & (F.col("on_hand_qty") != 0))
              .select(*FACTORY_STOCK_COLUMNS))


def distributor_stock_extract(src: DataFrame, since=None, until=None) -> DataFrame:
    """Usable distributor stock lines: keys present, quantity not zero, and status
    on hand or in transit. Trailing spaces of the status are ignored; any other
    difference (the Persian-yeh look-alike, leading spaces, null) does not match."""
    df = _on_date(src, since, until)
    status = rtrim_spaces(F.col("status"))
    return (df.where(F.col("distributor_id").isNotNull() & F.col("center_id").isNotNull()
                     & F.col("product_id").isNotNull() & (F.col("on_hand_qty") != 0)
                     & status.isin(STATUS_ON_HAND, STATUS_IN_TRANSIT))
              .select(*DISTRIBUTOR_STOCK_COLUMNS))


def typed_distributor_stock(src: DataFrame, since=None, until=None) -> DataFrame:
    """Stock lines as staged by the typed load: keys present, no quantity or status filter."""
    df = _on_date(src, since, until)
    return df.where(F.col("distributor_id").isNotNull() & F.col("center_id").isNotNull()
                    & F.col("product_id").isNotNull())


def kept_sales(src: DataFrame, since=None, until=None) -> DataFrame:
    """Sales lines that count: distributor, centre and product present, quantity not zero."""
    df = _on_date(src, since, until)
    return df.where(F.col("distributor_id").isNotNull() & F.col("center_id").isNotNull()
                    & F.col("product_id").isNotNull() & (F.col("sales_qty") != 0))


def daily_sales(src: DataFrame, since=None, until=None) -> DataFrame:
    """Net sales per (distributor, product, day), summed over centres and lines.

    Returns net off against sales; a day summing to 0 is kept. The partial
    aggregate runs before the shuffle, so a hot product only ships one row
    per day and task."""
    return (kept_sales(src, since, until)
            .groupBy("distributor_id", "product_id", "as_of_datetime")
            .agg(F.sum("sales_qty").alias("sales_qty")))


def rolling_window_start(snapshot_date: dt.date | str, months: int = 6) -> dt.date:
    """First day of the Gregorian month ``months`` before the snapshot's month."""
    if isinstance(snapshot_date, str):
        snapshot_date = dt.date.fromisoformat(snapshot_date)
    index = snapshot_date.year * 12 + snapshot_date.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def rolling_sales_scope(src: DataFrame, snapshot_date, mode: str = "rolling", months: int = 6) -> DataFrame:
    """Sales history a snapshot needs: from the first of the Gregorian month
    ``months`` back through the snapshot date. Only the rolling mode exists:
    a full or incremental sales extract would publish wrong averages."""
    if mode != "rolling":
        raise ValueError(f"sales extracts only support the rolling mode, not {mode!r}")
    return _on_date(src, rolling_window_start(snapshot_date, months), snapshot_date)


def monthly_targets(src: DataFrame, *jalali_years: int) -> DataFrame:
    """Target per (product, year, month) for the given Jalali years; month is not validated."""
    return (src.where(F.col("product_id").isNotNull() & F.col("year").isNotNull()
                      & F.col("month").isNotNull() & F.col("target_quantity").isNotNull()
                      & F.col("year").isin(*jalali_years))
               .groupBy("product_id", "year", "month")
               .agg(F.sum("target_quantity").alias("target_quantity")))


def incremental_scope(staged_dates: DataFrame, current_batch: int | None, mode: str,
                      snapshot_date=None) -> DataFrame:
    """One-row frame (mode, since_date, until_date) for a load.

    ``single_date`` takes precedence; ``incremental`` starts the day after the
    newest staged date of *other* batches (so a rerun of the same batch does not
    skip its own rows), and falls back to a full load on empty staging.
    """
    spark = staged_dates.sparkSession
    if mode == "full":
        return spark.range(1).select(F.lit("full").alias("mode"), F.lit(None).cast("date").alias("since_date"),
                                     F.lit(None).cast("date").alias("until_date"))
    if mode == "single_date":
        d = F.lit(snapshot_date).cast("date")
        return spark.range(1).select(F.lit("single_date").alias("mode"), d.alias("since_date"), d.alias("until_date"))
    if mode != "incremental":
        raise ValueError(f"unknown load mode {mode!r}")
    others = staged_dates
    if current_batch is not None:
        others = others.where(F.col("batch_id").isNull() | (F.col("batch_id") != current_batch))
    mark = others.agg(F.max("as_of_datetime").alias("mark"))
    return mark.select(F.lit("incremental").alias("mode"),
                       F.date_add(F.col("mark"), 1).alias("since_date"),
                       F.lit(None).cast("date").alias("until_date"))


def rows_in_scope(src: DataFrame, scope: DataFrame, col: str = "as_of_datetime") -> DataFrame:
    """Count source rows inside each scope row's [since, until] range (open ends unbounded).

    The scope has one row per load mode, so it is read to the driver and turned
    into one conditional count per mode: a single scan of the source, no join.
    """
    scopes = scope.collect()
    d = F.col(col)
    counts = []
    for i, row in enumerate(scopes):
        cond = F.lit(True)
        if row["since_date"] is not None:
            cond = cond & (d >= F.lit(row["since_date"]))
        if row["until_date"] is not None:
            cond = cond & (d <= F.lit(row["until_date"]))
        counts.append(F.count_if(cond).alias(f"n{i}"))
    if not scopes:
        return src.sparkSession.createDataFrame(
            [], "mode string, since_date date, until_date date, rows_in_scope bigint")
    totals = src.agg(*counts)
    entries = [F.struct(F.lit(row["mode"]).alias("mode"),
                        F.lit(row["since_date"]).cast("date").alias("since_date"),
                        F.lit(row["until_date"]).cast("date").alias("until_date"),
                        F.col(f"n{i}").cast("long").alias("rows_in_scope"))
               for i, row in enumerate(scopes)]
    return totals.select(F.inline(F.array(*entries)))
