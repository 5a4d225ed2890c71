"""Delivery averages and eligibility kept up to date as workbook rows stream in.

Two streaming queries share the file source of delivery rows:

* the *stats* query: counted files only (a stream-static semi-join against
  the archive listing), typed, received and resolved to ids (broadcast
  stream-static joins against the dimensions), then a stateful aggregate of
  the window sum and count per pair in ``update`` mode; its ``foreachBatch``
  sink upserts absolute totals (idempotent on replay) and republishes the
  snapshot;
* the *rejects* query: every row with its first failing reason, appended to
  a Parquet sink whose commit log makes the append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month6, shift_yyyymm
from kalaplan.functions.numeric import mean_half_up
from kalaplan.operators import deliveries as dl
from kalaplan.plans.store import PlanningStore
from kalaplan.schemas import TABLES

PAIR = ["product_id", "distributor_id"]


def delivery_streams(spark: SparkSession, landing: str, members: DataFrame, products: DataFrame,
                     distributors: DataFrame, snapshot_date, store: PlanningStore, checkpoint: str,
                     max_files_per_trigger: int | None = None):
    """Start both queries (stats and rejects) with an available-now trigger; returns them."""
    yyyymm = date_parts(snapshot_date)["yyyymm"]
    cells = (spark.readStream.schema(TABLES["delivery_cells"])
                  .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {})).parquet(landing))
    files = dl.counted_files(members).select(F.col("file_name").alias("source_file")).distinct()
    counted = cells.join(F.broadcast(files), "source_file", "left_semi")
    kept = dl.kept_delivery_rows(counted, products, distributors, six_digit_month=True)
    lo = shift_yyyymm(F.lit(yyyymm), -5)
    m6 = month6(F.col("month"))
    qty = F.when((m6 >= lo) & (m6 <= F.lit(yyyymm)), F.col("delivered_quantity"))
    totals = kept.groupBy(*PAIR).agg(F.sum(qty).alias("window_sum"), F.count(qty).alias("window_count"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*PAIR, "window_sum", "window_count")
        current = store.read_table("delivery_pair_state")
        merged = changed if current is None else (
            current.join(changed.select(*PAIR), PAIR, "left_anti").unionByName(changed))
        store.write_table("delivery_pair_state", merged)
        state = store.read_table("delivery_pair_state")
        snap = state.select(
            F.lit(snapshot_date).cast("date").alias("snapshot_date"), *PAIR,
            F.coalesce(mean_half_up(F.col("window_sum"), F.col("window_count")),
                       F.lit(0).cast("decimal(18,4)")).alias("delivered_qty_ma_6"),
            (F.col("window_count") > 0).alias("has_delivery_last_6m"))
        store.write_table("delivery_stream_snapshot", snap)

    stats = (totals.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", f"{checkpoint}/stats").trigger(availableNow=True).start())
    rejects = (dl.reject_reasons(cells, products, distributors).where(F.col("reason").isNotNull())
               .select("source_file", "row_no", "reason", "product_name", "distributor_name")
               .writeStream.outputMode("append").format("parquet")
               .option("path", store.path("rejects", "deliveries"))
               .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    return stats, rejects


def current_snapshot(store: PlanningStore) -> DataFrame:
    snap = store.read_table("delivery_stream_snapshot")
    if snap is None:
        return store.spark.createDataFrame(
            [], "snapshot_date date, product_id bigint, distributor_id bigint, "
                "delivered_qty_ma_6 decimal(18,4), has_delivery_last_6m boolean")
    return snap


def rejected_rows(store: PlanningStore) -> DataFrame | None:
    path = store.path("rejects", "deliveries")
    return store.spark.read.parquet(path) if store.exists(path) else None
