"""Stock and target snapshots.

All are single hash aggregates over pushed-down scans; the partial aggregate
runs map-side, so a hot product costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts
from kalaplan.operators.audit import high_water_marks
from kalaplan.operators.extract import (distributor_stock_extract, factory_stock_extract,
                                        monthly_targets)
from kalaplan.operators.joins import checked_broadcast


def factory_stock_snapshot(src: DataFrame, snapshot_date) -> DataFrame:
    """Factory stock per product as of one day, summed over factories and lots."""
    return (factory_stock_extract(src, snapshot_date, snapshot_date)
            .groupBy("product_id")
            .agg(F.sum("on_hand_qty").alias("on_hand_qty"))
            .select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "product_id", "on_hand_qty"))


def distributor_stock_snapshot(src: DataFrame, snapshot_date) -> DataFrame:
    """Distributor stock per (product, distributor) as of one day, over centres and lots."""
    return (distributor_stock_extract(src, snapshot_date, snapshot_date)
            .groupBy("product_id", "distributor_id")
            .agg(F.sum("on_hand_qty").alias("on_hand_qty"))
            .select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "product_id",
                    "distributor_id", "on_hand_qty"))


def stock_on_dates(lines: DataFrame, dates: list, keys: list[str]) -> DataFrame:
    """Usable stock lines of many days, summed per day and ``keys`` in one pass."""
    return (lines.where(F.col("as_of_datetime").isin(dates))
                 .groupBy(F.col("as_of_datetime").alias("snapshot_date"), *keys)
                 .agg(F.sum("on_hand_qty").alias("on_hand_qty")))


def target_snapshot(src: DataFrame, snapshot_date) -> DataFrame:
    """The snapshot month's targets per product, from the Jalali year's monthly targets.

    The year and month come from the calendar lookup of the snapshot date, not
    from the clock, so a rerun for an old date publishes the same rows."""
    parts = date_parts(snapshot_date)
    return (monthly_targets(src, parts["year"])
            .where((F.col("month") == parts["month"]) & F.col("product_id").isNotNull())
            .select(F.lit(snapshot_date).cast("date").alias("snapshot_date"), "product_id",
                    "year", "month", "target_quantity"))


def staged_batch_snapshot(staged: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Factory stock per product for one staged batch on that batch's newest date.

    Defaults to the newest batch. Late rows with older dates are left out;
    null quantities are ignored (a product with only nulls sums to null)."""
    if batch_id is None:
        batch_id = staged.agg(F.max("batch_id")).first()[0]
    rows = staged.where(F.col("batch_id") == F.lit(batch_id))
    day = rows.agg(F.max("as_of_datetime").alias("snapshot_date"))
    return (rows.where(F.col("product_id").isNotNull())
                .join(F.broadcast(day), rows["as_of_datetime"] == day["snapshot_date"])
                .groupBy("snapshot_date", "product_id")
                .agg(F.sum("on_hand_qty").alias("on_hand_qty"))
                .select("snapshot_date", "product_id", "on_hand_qty",
                        F.lit(batch_id).cast("long").alias("batch_id")))


def rebuilt_history(staged: DataFrame) -> DataFrame:
    """Factory stock per day and product from the rows of all load runs.

    Several runs may have staged the same factory, product, lot and day; only the rows
    of the newest of them count, all of them if that run repeats the key. A null lot is a
    value of its own. ``late_qty`` is the part of the quantity from rows that came after the
    day's high-water mark had passed (see :func:`kalaplan.operators.audit.high_water_marks`).

    The rows move once by their full key. Choosing the run needs no second shuffle, and
    only one row per day, product and task is left to move for the daily sums."""
    key = ["as_of_datetime", "product_id", "factory_id", "product_batch_no"]
    rows = staged.where(F.col("factory_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("as_of_datetime").isNotNull())
    quantity = F.coalesce(F.sum("on_hand_qty"), F.lit(0)).alias("qty")
    by_run = rows.select(*key, "batch_id", "on_hand_qty").repartition(*key).groupBy(*key, "batch_id").agg(quantity)
    newest = by_run.groupBy(*key).agg(F.max(F.struct("batch_id", "qty")).alias("run")).select(
        "as_of_datetime", "product_id", "run.batch_id", "run.qty")
    marked = newest.join(checked_broadcast(high_water_marks(staged)), "batch_id")
    late = F.when(F.col("as_of_datetime") <= F.col("mark"), F.col("qty")).otherwise(0)
    return (marked.groupBy("as_of_datetime", "product_id")
                  .agg(F.sum("qty").alias("on_hand_qty"), F.sum(late).alias("late_qty")))


def regrain(snapshot: DataFrame, keys: list[str], qty: str = "on_hand_qty",
            batch: str = "batch_id", created: str = "ingested_at") -> DataFrame:
    """Coarsen a finer stock snapshot to ``keys``: sum the quantity (null if all
    null), keep the latest batch and the earliest creation time."""
    return (snapshot.groupBy(*keys)
                    .agg(F.sum(qty).alias(qty), F.max(batch).alias("batch_id"),
                         F.min(created).alias("created_at")))
