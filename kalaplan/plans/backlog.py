"""Publishing the whole backlog of staged factory stock runs at once.

All runs are judged together: those that ledger, manifest and staging disagree on are
held back with their reasons, and of several good runs for one date only the newest is
published. All dates are then published in one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.operators import audit as au
from kalaplan.plans.store import PlanningStore
from kalaplan.schemas import SNAPSHOT_KEYS
from kalaplan.session import materialize


def publish_backlog(store: PlanningStore, ledger: DataFrame, manifests: DataFrame, staging: DataFrame) -> DataFrame:
    """Publish every staged factory stock batch that may be, and report what became of each.

    Returns batch_id, snapshot_date, decision and rows_published. Held-back batches are kept
    with their reasons in the store's report ``blocked_batches``; nothing of them is deleted."""
    run = store.start_batch("BACKLOG_PUBLISH")
    decided = materialize(au.backlog_decisions(ledger, manifests, staging))
    winners = decided.where(F.col("decision") == "published").select("batch_id", "snapshot_date")
    snapshots = (staging.where(F.col("product_id").isNotNull())
                 .join(winners, "batch_id").where(F.col("as_of_datetime") == F.col("snapshot_date"))
                 .groupBy("snapshot_date", "product_id", "batch_id").agg(F.sum("on_hand_qty").alias("on_hand_qty")))
    dates = [r["snapshot_date"] for r in winners.collect()]  # one per published day
    counts = store.publish_snapshots("factory_stock", snapshots, SNAPSHOT_KEYS["factory_stock"], "snapshot_date", dates)
    blocked = decided.where(F.col("decision") == "blocked").select(F.col("batch_id").alias("blocked_batch"),
                                                                   "snapshot_date", "reasons")
    store.write_report("factory_stock", "blocked_batches", run, blocked)
    store.finish_batch(run, "SUCCESS", f"{len(dates)} dates published")
    rows = store.spark.createDataFrame(list(counts.items()), "snapshot_date date, rows bigint")
    published = (decided.where(F.col("decision") == "published").join(rows, "snapshot_date")
                 .select("batch_id", "rows"))
    return decided.join(published, "batch_id", "left").select(
        "batch_id", "snapshot_date", "decision", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_published"))
