"""The five planning snapshots for one date, computed straight from the source tables.

This is the read-only path used by planning and reports; the feeds in
:mod:`kalaplan.plans.feeds` compute the same frames and additionally stage,
publish and record them in the planning store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, jalali_month_start, month_first_day, next_month
from kalaplan.operators import deliveries as dl
from kalaplan.operators.grid import Snapshots
from kalaplan.operators.extract import distributor_stock_extract, factory_stock_extract, monthly_targets
from kalaplan.operators.sales import sales_snapshot, sales_snapshots
from kalaplan.operators.stock import (distributor_stock_snapshot, factory_stock_snapshot, stock_on_dates,
                                      target_snapshot)
from kalaplan.session import reuse
from kalaplan.sources.tables import read_table


def delivery_snapshot(cells: DataFrame, members: DataFrame, products: DataFrame, distributors: DataFrame,
                      snapshot_date) -> DataFrame:
    """Per-pair six-month delivery average and eligibility for the snapshot's Jalali month."""
    counted = dl.cells_of_counted_files(cells, members)
    kept = dl.kept_delivery_rows(counted, products, distributors, six_digit_month=True)
    stats = dl.delivery_stats(kept, date_parts(snapshot_date)["yyyymm"])
    return stats.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "product_id", "distributor_id",
                        "delivered_qty_ma_6", "has_delivery_last_6m")


def month_ends(months: list[int]) -> list[dt.date]:
    """Last day of each Jalali month (``yyyymm``)."""
    return [month_first_day(next_month(m)) - dt.timedelta(days=1) for m in months]


def monthly_deliveries(spark: SparkSession, root: str, months: list[int]) -> DataFrame:
    """Delivery snapshots of many Jalali months in one job; ``snapshot_date`` is each month's first day."""
    counted = dl.cells_of_counted_files(read_table(spark, root, "delivery_cells"),
                                        read_table(spark, root, "archive_members"))
    kept = dl.kept_delivery_rows(counted, read_table(spark, root, "dim_product"),
                                 read_table(spark, root, "dim_distributor"))
    return dl.delivery_stats_by_month(kept, months)


def monthly_snapshots(spark: SparkSession, root: str, months: list[int]) -> Snapshots:
    """The five snapshots at the end of each Jalali month, told apart by ``snapshot_month``, its first day.

    Every source is read once for all months."""
    ends = month_ends(months)

    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    def monthly(days: DataFrame) -> DataFrame:
        return days.withColumn("snapshot_month", jalali_month_start(F.col("snapshot_date")))

    first_days = F.create_map(*[F.lit(v) for m in months for v in (m, month_first_day(m))])
    target = monthly_targets(t("src_targets"), *sorted({m // 100 for m in months})).withColumn(
        "snapshot_month", F.try_element_at(first_days, F.col("year") * 100 + F.col("month")))
    return Snapshots(
        factory_stock=monthly(stock_on_dates(factory_stock_extract(t("src_factory_stock"), min(ends), max(ends)),
                                             ends, ["product_id"])),
        distributor_stock=monthly(stock_on_dates(
            distributor_stock_extract(t("src_distributor_stock"), min(ends), max(ends)),
            ends, ["product_id", "distributor_id"])),
        sales=sales_snapshots(t("src_sales"), ends),
        # a month such as 1402-100 must not be taken for 1403-00
        target=target.where(F.col("month").between(1, 12) & F.col("snapshot_month").isNotNull()),
        deliveries=monthly_deliveries(spark, root, months).withColumnRenamed("snapshot_date", "snapshot_month"),
    )


def snapshots_for(spark: SparkSession, root: str, snapshot_date, materialized: bool = True) -> Snapshots:
    """All five snapshots for ``snapshot_date``.

    With ``materialized`` each snapshot is computed once and kept (memory,
    spilling to disk): they are small aggregates that the grid, the rules and
    the reports each read several times, so re-running the source scans for
    every reader would dominate the run."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    snaps = Snapshots(
        factory_stock=factory_stock_snapshot(t("src_factory_stock"), snapshot_date),
        distributor_stock=distributor_stock_snapshot(t("src_distributor_stock"), snapshot_date),
        sales=sales_snapshot(t("src_sales"), snapshot_date),
        target=target_snapshot(t("src_targets"), snapshot_date),
        deliveries=delivery_snapshot(t("delivery_cells"), t("archive_members"), t("dim_product"),
                                     t("dim_distributor"), snapshot_date),
    )
    if not materialized:
        return snaps
    return Snapshots(*(reuse(getattr(snaps, f)) for f in
                       ("factory_stock", "distributor_stock", "sales", "target", "deliveries")))
