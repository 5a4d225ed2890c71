"""The current month's sales snapshot kept up to date from a stream of sales lines.

Plan: a file stream of sales lines -> the kept-row filter for the snapshot's
window -> a stateful streaming aggregate of monthly sums per (product,
distributor, Jalali month) in ``update`` mode. Each micro-batch's changed
groups carry their *absolute* running totals, so the ``foreachBatch`` sink
can upsert them into the monthly table idempotently (a replayed epoch writes
the same values) and then republish the snapshot from that table. Progress
and state live in the checkpoint folder, so a stopped query restarts where it
left off without counting a line twice or losing one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import add_jalali, date_parts
from kalaplan.operators.extract import kept_sales, rolling_window_start
from kalaplan.operators.sales import PAIR, moving_averages, zero_fill_current_month
from kalaplan.plans.store import PlanningStore
from kalaplan.schemas import TABLES

MONTHLY_KEY = [*PAIR, "month_start"]


def _snapshot_from_monthly(monthly: DataFrame, snapshot_date) -> DataFrame:
    parts = date_parts(snapshot_date)
    m = parts["month_start"]
    filled = zero_fill_current_month(monthly.select(*MONTHLY_KEY, "monthly_sales"), m)
    return (moving_averages(filled).where(F.col("month_start") == F.lit(m))
            .select(F.col("month_start").alias("snapshot_month"), *PAIR,
                    F.lit(parts["year"]).cast("int").alias("jalali_year"),
                    F.lit(parts["month"]).cast("int").alias("jalali_month"),
                    F.col("monthly_sales").cast("long").alias("sales_mtd"), "sales_ma_3", "sales_ma_6"))


def sales_stream(spark: SparkSession, landing: str, snapshot_date, store: PlanningStore,
                 checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming snapshot over the Parquet files arriving in ``landing``.

    Returns the running :class:`StreamingQuery`; with ``available_now`` it stops
    by itself once every file present at start has been processed."""
    lines = (spark.readStream.schema(TABLES["src_sales"])
                  .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {})).parquet(landing))
    kept = kept_sales(lines, rolling_window_start(snapshot_date), snapshot_date)
    monthly = (add_jalali(kept, "as_of_datetime").groupBy(*MONTHLY_KEY)
               .agg(F.sum("sales_qty").alias("monthly_sales")))

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*MONTHLY_KEY, "monthly_sales")
        current = store.read_table("sales_monthly_state")
        if current is None:
            merged = changed
        else:
            merged = current.join(changed.select(*MONTHLY_KEY), MONTHLY_KEY, "left_anti").unionByName(changed)
        store.write_table("sales_monthly_state", merged)
        store.write_table("sales_stream_snapshot",
                          _snapshot_from_monthly(store.read_table("sales_monthly_state"), snapshot_date))

    writer = (monthly.writeStream.outputMode("update").foreachBatch(upsert)
                     .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, landing: str, snapshot_date, store: PlanningStore, checkpoint: str) -> DataFrame:
    """Process everything in ``landing`` (resuming from ``checkpoint``) and return the snapshot."""
    q = sales_stream(spark, landing, snapshot_date, store, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return current_snapshot(store)


def current_snapshot(store: PlanningStore) -> DataFrame:
    snap = store.read_table("sales_stream_snapshot")
    if snap is None:
        return store.spark.createDataFrame(
            [], "snapshot_month date, product_id bigint, distributor_id bigint, jalali_year int, jalali_month int, "
                "sales_mtd bigint, sales_ma_3 decimal(18,4), sales_ma_6 decimal(18,4)")
    return snap


def checkpoint_folder(store: PlanningStore, name: str) -> str:
    return os.path.join(store.root, "checkpoints", name)
