"""Jobs that repair planning inputs and show what the repairs change."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month6
from kalaplan.jobs.params import DEFAULT_DATE, NOT_SHIPPED
from kalaplan.operators import allocate as al
from kalaplan.operators import deliveries as dl
from kalaplan.operators import repairs as rp
from kalaplan.operators import rules as ru
from kalaplan.operators.extract import kept_sales
from kalaplan.operators.grid import Snapshots
from kalaplan.operators.sales import PAIR, snapshot_from_rows
from kalaplan.plans.inputs import snapshots_for
from kalaplan.plans.store import PlanningStore
from kalaplan.session import materialize, new_work_folder
from kalaplan.sources.tables import read_table


def flagged_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines of all dates with ``suspect``; the medians are written once, the lines are not copied."""
    lines = kept_sales(read_table(spark, root, "src_sales")).where(F.col("as_of_datetime").isNotNull())
    return rp.flag_keying_errors(lines, materialize(rp.typical_quantities(lines)))


def sales_screening(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE,
                    store: PlanningStore | None = None) -> DataFrame:
    """What keying errors do to the sales snapshot, per pair that has some in its window.

    Suspect lines of all dates are written to the store's ``sales_quarantine`` table for review."""
    store = store or PlanningStore(spark)
    flagged = flagged_sales(spark, root)
    store.write_table("sales_quarantine", flagged.where("suspect").drop("suspect"))
    return rp.screening_effect(flagged, store.read_table("sales_quarantine"), snapshot_date)


def resolved_deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(deliveries that the feed keeps, deliveries it loses with the ids that their spelling gives)."""
    cells = dl.cells_of_counted_files(read_table(spark, root, "delivery_cells"),
                                      read_table(spark, root, "archive_members"))
    typed = dl.type_delivery_rows(dl.drop_empty_rows(cells)).withColumn("month", month6(F.col("month")))
    dims = read_table(spark, root, "dim_product"), read_table(spark, root, "dim_distributor")
    received = materialize(rp.resolve_strictly(dl.received_deliveries(typed), *dims).select(
        "product_name", "distributor_name", *PAIR, "month", "delivered_quantity", "lost"))
    return received.where(~F.col("lost")), materialize(rp.resolve_by_spelling(received.where("lost"), *dims))


def both_ids(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("product_id").isNotNull() & F.col("distributor_id").isNotNull())


def delivery_name_recovery(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE,
                           store: PlanningStore | None = None) -> DataFrame:
    """Deliveries recovered despite their spelling, and whether they make the pair eligible.

    Names that still match nothing are written to the store's ``unknown_delivery_names`` table."""
    store = store or PlanningStore(spark)
    kept, lost = resolved_deliveries(spark, root)
    store.write_table("unknown_delivery_names", rp.unknown_names(lost))
    recovered, month = both_ids(lost), date_parts(snapshot_date)["yyyymm"]
    totals = recovered.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("recovered_rows"),
                                          F.sum("delivered_quantity").alias("recovered_qty"))
    before = dl.delivery_stats(kept, month).select(*PAIR, F.col("has_delivery_last_6m").alias("eligible_before"))
    after = dl.delivery_stats(kept.unionByName(recovered), month).select(
        *PAIR, F.col("has_delivery_last_6m").alias("eligible_after"))
    return (totals.join(before, PAIR, "left").join(after, PAIR)
                  .withColumn("eligible_before", F.coalesce("eligible_before", F.lit(False)))
                  .select(*PAIR, "recovered_rows", "recovered_qty", "eligible_before", "eligible_after"))


def repaired_snapshots(spark: SparkSession, root: str, snapshot_date, snapshots: Snapshots) -> Snapshots:
    """``snapshots`` with sales free of keying errors and deliveries that include the recovered ones."""
    lines = rp.in_window(flagged_sales(spark, root), snapshot_date).where(~F.col("suspect"))
    kept, lost = resolved_deliveries(spark, root)
    deliveries = dl.delivery_stats(kept.unionByName(both_ids(lost)), date_parts(snapshot_date)["yyyymm"])
    return dataclasses.replace(snapshots, sales=materialize(snapshot_from_rows(lines, snapshot_date)),
                               deliveries=materialize(deliveries))


def repaired_plan(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Exact plan on repaired inputs beside the plan on the inputs as they are.

    The repaired plan is written as a table of its own; published snapshots are not touched."""
    as_they_are = snapshots_for(spark, root, snapshot_date)

    def shipped(snapshots: Snapshots) -> DataFrame:
        pairs, _ = al.build_model(snapshots, ru.settings_frame(spark))
        return (al.exact_allocation(materialize(pairs)).where(F.col("quantity") > NOT_SHIPPED)
                  .select("distributor_id", "product_id", "quantity"))

    path = os.path.join(new_work_folder(spark, "repaired-plan"), "plan")
    shipped(repaired_snapshots(spark, root, snapshot_date, as_they_are)).write.parquet(path)
    unrepaired = shipped(as_they_are).withColumnRenamed("quantity", "unrepaired_quantity")
    return (spark.read.parquet(path).join(unrepaired, ["distributor_id", "product_id"], "full")
                 .fillna(0.0, ["quantity", "unrepaired_quantity"]))
