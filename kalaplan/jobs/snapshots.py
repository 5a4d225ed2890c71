"""Read-only snapshot jobs: extracts, sales, stock, targets and the calendar.

Each takes ``(spark, root)`` and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import add_jalali, date_parts
from kalaplan.jobs.params import DEFAULT_DATE
from kalaplan.operators import extract as ex
from kalaplan.operators import sales as sl
from kalaplan.operators import stock as st
from kalaplan.sources.tables import read_table, source_scan as scan

PAIR = ["product_id", "distributor_id"]


def source_scan(spark: SparkSession, root: str, since=dt.date(2025, 1, 1)) -> DataFrame:
    """Sales rows on or after ``since``, read with the declared schema."""
    return scan(spark, root, "src_sales", since=since)


def rolling_sales_scope(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return ex.rolling_sales_scope(read_table(spark, root, "src_sales"), snapshot_date)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return ex.daily_sales(read_table(spark, root, "src_sales"))


def calendar_join(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale date with its Jalali year, month, day, yyyymm and month start."""
    dates = read_table(spark, root, "src_sales").select("as_of_datetime").where(
        F.col("as_of_datetime").isNotNull()).distinct()
    return add_jalali(dates, "as_of_datetime").select(
        "as_of_datetime", "jalali_year", "jalali_month", "jalali_day", "jalali_yyyymm", "month_start")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per (product, distributor, Jalali month) over the full history."""
    return sl.monthly_sales(ex.kept_sales(read_table(spark, root, "src_sales"))).select(
        *PAIR, "month_start", "jalali_year", "jalali_month", "monthly_sales")


def sales_month_to_date(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return sl.sales_month_to_date(read_table(spark, root, "src_sales"), snapshot_date)


def _window_monthly(spark, root, snapshot_date):
    src = read_table(spark, root, "src_sales")
    rows = ex.kept_sales(src, ex.rolling_window_start(snapshot_date), snapshot_date)
    return sl.monthly_sales(rows)


def zero_fill_current_month(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = date_parts(snapshot_date)["month_start"]
    return (sl.zero_fill_current_month(_window_monthly(spark, root, snapshot_date), m)
              .select(*PAIR, "month_start", "monthly_sales"))


def sales_moving_averages(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    m = date_parts(snapshot_date)["month_start"]
    filled = sl.zero_fill_current_month(_window_monthly(spark, root, snapshot_date), m)
    return sl.moving_averages(filled).select(*PAIR, "month_start", "monthly_sales", "sales_ma_3", "sales_ma_6")


def sales_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return sl.sales_snapshot(read_table(spark, root, "src_sales"), snapshot_date)


def coverage_demand(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Unmet demand per pair for both windows: (MA - MTD)+, a missing average counting as 0."""
    snap = sl.sales_snapshot(read_table(spark, root, "src_sales"), snapshot_date)
    zero = F.lit(0).cast("decimal(19,4)")

    def demand(ma: str):
        return F.greatest(F.coalesce(F.col(ma), zero) - F.col("sales_mtd"), zero).cast("decimal(19,4)")
    return snap.select(*PAIR, demand("sales_ma_3").alias("demand_3"), demand("sales_ma_6").alias("demand_6"))


def remaining_target(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Per product with a target or sales row: (target - all distributors' MTD)+."""
    target = st.target_snapshot(read_table(spark, root, "src_targets"), snapshot_date).select(
        "product_id", F.col("target_quantity").alias("target"), F.lit(None).cast("long").alias("mtd_total"))
    mtd = (sl.sales_snapshot(read_table(spark, root, "src_sales"), snapshot_date)
           .groupBy("product_id").agg(F.sum("sales_mtd").alias("mtd_total"))
           .select("product_id", F.lit(None).cast("long").alias("target"), "mtd_total"))
    both = (target.unionByName(mtd).groupBy("product_id")
                  .agg(F.coalesce(F.sum("target"), F.lit(0)).cast("long").alias("target"),
                       F.coalesce(F.sum("mtd_total"), F.lit(0)).cast("long").alias("mtd_total")))
    return both.withColumn("remaining", F.greatest(F.col("target") - F.col("mtd_total"), F.lit(0)).cast("long"))


def factory_stock_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.factory_stock_extract(read_table(spark, root, "src_factory_stock"))


def distributor_stock_extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.distributor_stock_extract(read_table(spark, root, "src_distributor_stock"))


def factory_stock_snapshot(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Per product stock of one staged batch (default: the newest) on that batch's newest day."""
    return st.staged_batch_snapshot(read_table(spark, root, "stg_factory_stock"), batch_id)


def distributor_stock_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return st.distributor_stock_snapshot(read_table(spark, root, "src_distributor_stock"), snapshot_date)


def monthly_targets(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """The snapshot's Jalali year's targets per product and month."""
    return ex.monthly_targets(read_table(spark, root, "src_targets"), date_parts(snapshot_date)["year"])


def target_snapshot(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return st.target_snapshot(read_table(spark, root, "src_targets"), snapshot_date)


def snapshot_regrain(spark: SparkSession, root: str) -> DataFrame:
    """Staged factory stock coarsened to (date, product)."""
    staged = read_table(spark, root, "stg_factory_stock").where(F.col("product_id").isNotNull())
    return st.regrain(staged, ["as_of_datetime", "product_id"]).select(
        "as_of_datetime", "product_id", "on_hand_qty", "batch_id", "created_at")


def incremental_scope(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Scope of each load mode (full, single date, incremental) and its source row count."""
    staged = read_table(spark, root, "stg_factory_stock")
    current = staged.agg(F.max("batch_id")).first()[0]
    current = (current or 0) + 1
    scopes = [ex.incremental_scope(staged, current, mode, snapshot_date)
              for mode in ("full", "single_date", "incremental")]
    scope = scopes[0].unionByName(scopes[1]).unionByName(scopes[2])
    return ex.rows_in_scope(read_table(spark, root, "src_factory_stock"), scope)


def recent_rows_sample(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` source rows, with every column as a tie-breaker (a top-k, by design)."""
    src = read_table(spark, root, "src_factory_stock")
    return src.orderBy(F.col("as_of_datetime").desc_nulls_last(), F.col("factory_id").asc_nulls_first(),
                       F.col("product_id").asc_nulls_first(), F.col("product_batch_no").asc_nulls_first(),
                       F.col("on_hand_qty").asc_nulls_first()).limit(n)


def source_profile(spark: SparkSession, root: str, since=dt.date(2025, 2, 1)) -> DataFrame:
    """Rows per day since ``since`` with the totals over the same rows on every row."""
    rows = read_table(spark, root, "src_factory_stock").where(F.col("as_of_datetime") >= F.lit(since))
    per_day = rows.groupBy("as_of_datetime").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_day.agg(F.sum("rows").alias("total_rows"), F.min("as_of_datetime").alias("first_date"),
                         F.max("as_of_datetime").alias("last_date"),
                         F.count("as_of_datetime").alias("distinct_dates"))
    return per_day.crossJoin(F.broadcast(totals)).select(
        "as_of_datetime", "rows", F.col("total_rows").cast("long"), "first_date", "last_date",
        F.col("distinct_dates").cast("long"))

