"""Jobs over the whole history: calendar, rebuilt stock, monthly delivery snapshots, plans and how they fared.

Jalali months are given as ``yyyymm``. All months of a job are computed together, with the
month as part of every key, so each source is read once.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import calendar, date_parts, month_first_day, next_month, next_month_start
from kalaplan.functions.numeric import pos
from kalaplan.jobs.params import HISTORY_MONTHS, NOT_SHIPPED
from kalaplan.operators import allocate as al
from kalaplan.operators import audit as au
from kalaplan.operators import extract as ex
from kalaplan.operators import rules as ru
from kalaplan.operators import sales as sl
from kalaplan.operators import stock as st
from kalaplan.plans import backlog, inputs
from kalaplan.plans.store import PlanningStore
from kalaplan.schemas import SNAPSHOT_KEYS
from kalaplan.session import materialize, new_work_folder
from kalaplan.sources.tables import read_table

PAIR = ["distributor_id", "product_id"]


def jalali_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The Jalali calendar of all years that sales touch, written as the store's ``calendar`` table."""
    first, last = read_table(spark, root, "src_sales").agg(F.min("as_of_datetime"), F.max("as_of_datetime")).first()
    store = PlanningStore(spark)
    if first is None:  # no dated sales, so no years
        store.write_table("calendar", calendar(spark, 1400, 1400).limit(0))
    else:
        store.write_table("calendar", calendar(spark, date_parts(first)["year"], date_parts(last)["year"]))
    return store.read_table("calendar").select("gregorian_date", "jalali_year", "jalali_month", "jalali_day",
                                               "jalali_yyyymm", "month_start", "month_end")


def stock_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Daily factory stock per product from all load runs, late rows counted on their own day."""
    store = PlanningStore(spark)
    store.write_table("factory_stock_history", st.rebuilt_history(read_table(spark, root, "stg_factory_stock")))
    return store.read_table("factory_stock_history").select("as_of_datetime", "product_id", "on_hand_qty", "late_qty")


def publish_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Publish all staged factory stock runs that pass reconciliation; the others are held back."""
    return backlog.publish_backlog(PlanningStore(spark), au.batch_ledger(read_table(spark, root, "batch_events")),
                                   read_table(spark, root, "extract_manifests"),
                                   read_table(spark, root, "stg_factory_stock"))


def delivery_snapshot_backfill(spark: SparkSession, root: str, months: tuple[int, ...] = HISTORY_MONTHS) -> DataFrame:
    """Delivery averages and eligibility as of every given Jalali month, published one partition a month.

    A month that the calendar lacks is refused before anything is written."""
    dates = [month_first_day(m) for m in months]
    store = PlanningStore(spark)
    store.publish_snapshots("deliveries", inputs.monthly_deliveries(spark, root, list(months)),
                            SNAPSHOT_KEYS["deliveries"], "snapshot_date", dates)
    return spark.read.parquet(store.path("snapshots", "deliveries")).select(
        "snapshot_date", "product_id", "distributor_id", "delivered_qty_ma_6", "has_delivery_last_6m")


def monthly_plans(spark: SparkSession, root: str, months: list[int]) -> tuple[DataFrame, DataFrame]:
    """The exact plan for the end of each Jalali month, and the products of each month's grid.

    Plans are independent: what one ships is not in a later month's stock. They are written one
    partition a month, with every pair that stock, sales or deliveries mention."""
    snapshots = inputs.monthly_snapshots(spark, root, months)
    pairs, products = al.build_model(snapshots, ru.settings_frame(spark), by=("snapshot_month",), keep=materialize)
    plan = al.exact_allocation(pairs, keys=("snapshot_month",))
    folder = os.path.join(new_work_folder(spark, "monthly-plans"), "plans")
    (plan.select("snapshot_month", *PAIR, "quantity", "distributor_inventory")
         .write.partitionBy("snapshot_month").parquet(folder))
    return spark.read.parquet(folder), products.select("snapshot_month", "product_id")


def plan_history(spark: SparkSession, root: str, months: tuple[int, ...] = HISTORY_MONTHS) -> DataFrame:
    """What each month's plan ships to each pair, beside what the month before's plan shipped."""
    plans, _ = monthly_plans(spark, root, list(months))
    shipped = plans.where(F.col("quantity") > NOT_SHIPPED)
    none = F.lit(0.0)
    now = shipped.select("snapshot_month", *PAIR, "quantity", none.alias("previous_quantity"))
    before = shipped.select(next_month_start(F.col("snapshot_month")).alias("snapshot_month"), *PAIR,
                            none.alias("quantity"), F.col("quantity").alias("previous_quantity"))
    return (now.unionByName(before.where(F.col("snapshot_month").isin([month_first_day(m) for m in months])))
               .groupBy("snapshot_month", *PAIR)
               .agg(F.sum("quantity").alias("quantity"), F.sum("previous_quantity").alias("previous_quantity")))


def plan_backtest(spark: SparkSession, root: str, months: tuple[int, ...] = HISTORY_MONTHS[:-1]) -> DataFrame:
    """Each month's plan against the sales of the month after it, per product.

    Shortages are taken per pair before they are summed, so one distributor's surplus never
    covers another's shortage. Pairs that sold without being in the grid count as well."""
    plans, products = monthly_plans(spark, root, list(months))
    none = F.lit(0.0)
    planned = plans.select("snapshot_month", *PAIR, F.col("quantity").alias("shipped"),
                           F.col("distributor_inventory").alias("stock"), none.alias("sold"))
    # a sale in month m + 1 is what the plan of month m is held against
    # (chosen by day, because a condition on the month would work it out twice for every line)
    following = [next_month(m) for m in months]
    in_time = reduce(or_, [F.col("as_of_datetime").between(month_first_day(m), end)
                           for m, end in zip(following, inputs.month_ends(following))])
    monthly = sl.monthly_sales(ex.kept_sales(read_table(spark, root, "src_sales")).where(in_time))
    planned_for = F.create_map(*[F.lit(v) for m in months for v in (
        month_first_day(next_month(m)), month_first_day(m))])
    sold = (monthly.withColumn("snapshot_month", F.try_element_at(planned_for, F.col("month_start")))
                   .select("snapshot_month", *PAIR, none.alias("shipped"), none.alias("stock"),
                           pos(F.col("monthly_sales").cast("double")).alias("sold")))
    pairs = planned.unionByName(sold).groupBy("snapshot_month", *PAIR).agg(
        *[F.sum(c).alias(c) for c in ("shipped", "stock", "sold")])
    short = pos(F.col("sold") - F.col("stock"))
    measured = pairs.select("snapshot_month", "product_id", "shipped", "stock", "sold",
                            short.alias("short_without_plan"),
                            pos(F.col("sold") - F.col("stock") - F.col("shipped")).alias("short_with_plan"))
    columns = measured.columns[2:]
    # products of the grid that no pair mentions: every distributor of the month has nothing of them
    idle = (products.join(plans.select("snapshot_month").distinct(), "snapshot_month", "left_semi")
                    .select("snapshot_month", "product_id", *[none.alias(c) for c in columns]))
    return measured.unionByName(idle).groupBy("snapshot_month", "product_id").agg(*[F.sum(c).alias(c) for c in columns])
