"""Feed jobs: run the five feeds into a planning store and report on the store.

Each job opens a fresh store under the shared work folder (see
:func:`kalaplan.session.shared_dir`), seeds its ledger from the source run
history (``batch_events``) so new batch ids follow the existing ones, runs
the steps and returns what was published, read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month_first_day
from kalaplan.jobs.params import DEFAULT_DATE
from kalaplan.operators import extract as ex
from kalaplan.operators import sales as sl
from kalaplan.plans.feeds import FEEDS, fingerprint_text, published, run_feed
from kalaplan.plans.store import PlanningStore, RefusedError
from kalaplan.session import new_work_folder
from kalaplan.sources.tables import read_table

FEED_ORDER = ["factory_stock", "distributor_stock", "sales", "target", "deliveries"]
FEED_COLUMNS = {
    "factory_stock": ["snapshot_date", "product_id", "on_hand_qty", "batch_id"],
    "distributor_stock": ["snapshot_date", "product_id", "distributor_id", "on_hand_qty", "batch_id"],
    "sales": [*sl.SNAPSHOT_COLUMNS, "batch_id"],
    "target": ["snapshot_date", "product_id", "year", "month", "target_quantity", "batch_id"],
    "deliveries": ["snapshot_date", "product_id", "distributor_id", "delivered_qty_ma_6",
                   "has_delivery_last_6m", "batch_id"],
}


def open_store(spark: SparkSession, root: str, seed_ledger: bool = True) -> PlanningStore:
    store = PlanningStore(spark)
    if seed_ledger:
        store.seed_ledger(read_table(spark, root, "batch_events"))
    return store


def _feed_job(spark, root, feed, snapshot_date):
    store = open_store(spark, root)
    result = run_feed(store, root, feed, snapshot_date, raise_errors=True)
    return published(store, feed, snapshot_date).where(F.col("batch_id") == result.batch_id) \
        .select(*FEED_COLUMNS[feed])


def factory_stock_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return _feed_job(spark, root, "factory_stock", snapshot_date)


def distributor_stock_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return _feed_job(spark, root, "distributor_stock", snapshot_date)


def sales_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return _feed_job(spark, root, "sales", snapshot_date)


def target_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    return _feed_job(spark, root, "target", snapshot_date)


def delivery_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, month: int | None = None) -> DataFrame:
    """Six-month delivery history per pair; a Jalali ``month`` (``yyyymm``) overrides the date."""
    return _feed_job(spark, root, "deliveries", snapshot_date if month is None else month_first_day(month))


def daily_refresh(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """All five feeds for one date, in order; a failing feed does not stop the others."""
    store = open_store(spark, root)
    rows = []
    for feed in FEED_ORDER:
        r = run_feed(store, root, feed, snapshot_date)
        rows.append((feed, r.status, int(r.rows_published)))
    return spark.createDataFrame(rows, "feed string, status string, rows_published bigint")


def feed_resume_after_stop(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Factory stock feed stopped after its extract was saved, then resumed with the same batch."""
    store = open_store(spark, root)
    stopped = run_feed(store, root, "factory_stock", snapshot_date, extract_only=True, raise_errors=True)
    resumed = run_feed(store, root, "factory_stock", snapshot_date, batch_id=stopped.batch_id, load_only=True,
                       raise_errors=True)
    if store.batch_status(resumed.batch_id) != "SUCCESS":
        raise RuntimeError("resumed run did not finish")
    return published(store, "factory_stock", snapshot_date).select(*FEED_COLUMNS["factory_stock"])


def sales_snapshot_backfill(spark: SparkSession, root: str, first: tuple[int, int] | None = None,
                            last: tuple[int, int] | None = None) -> DataFrame:
    """Sales snapshots for every Jalali month of the data's span (month end as the
    snapshot date), computed in one job and written one partition per month."""
    src = read_table(spark, root, "src_sales")
    if first is None or last is None:
        lo, hi = src.agg(F.min("as_of_datetime"), F.max("as_of_datetime")).first()
        p_lo, p_hi = date_parts(lo), date_parts(hi)
        first = first or (p_lo["year"], p_lo["month"])
        last = last or (p_hi["year"], p_hi["month"])
    ends = sl.jalali_month_ends(spark, first, last)
    snaps = sl.sales_snapshots(src, ends)
    folder = new_work_folder(spark, "sales-backfill")
    snaps.write.mode("overwrite").partitionBy("snapshot_month").parquet(folder)
    return spark.read.parquet(folder).select(*sl.SNAPSHOT_COLUMNS)


def typed_stock_load(spark: SparkSession, root: str) -> DataFrame:
    """Two incremental loads of distributor stock into empty staging (batches 1 and 2)."""
    store = PlanningStore(spark)
    src = read_table(spark, root, "src_distributor_stock")
    out = []
    for run in (1, 2):
        staged = store.staging("distributor_stock_typed")
        staged_dates = staged if staged is not None else spark.createDataFrame(
            [], "batch_id bigint, as_of_datetime date")
        scope = ex.incremental_scope(staged_dates, run, "incremental").first()
        since = scope["since_date"]
        load_type = "INCREMENTAL" if since is not None else "FULL"
        rows = ex.typed_distributor_stock(src, since=since)
        inserted = store.write_staging("distributor_stock_typed", rows, run)
        out.append((run, inserted, load_type, since))
    return spark.createDataFrame(out, "run int, inserted_rows bigint, load_type string, since_date date")


def stage_write(spark: SparkSession, root: str, since=dt.date(2025, 3, 1), batch_id: int = 9000000000001) -> DataFrame:
    """Stage the same extract twice as one batch; the second write replaces the first."""
    store = PlanningStore(spark)
    rows = ex._on_date(read_table(spark, root, "src_factory_stock"), since=since)
    for _ in range(2):
        store.write_staging("factory_stock", rows, batch_id, source_system="source",
                            source_table="src_factory_stock")
    return store.staging("factory_stock").where(F.col("batch_id") == batch_id).select(
        "batch_id", "factory_id", "product_id", "product_batch_no", "as_of_datetime", "on_hand_qty", "ingested_at")


def extract_checkpoint(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE,
                       batch_id: int = 9000000000002, batch_type: str = "FACTORY_INVENTORY") -> DataFrame:
    """Save one date's factory stock extract with its manifest and check the refusals."""
    store = PlanningStore(spark)
    d = dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    src = read_table(spark, root, "src_factory_stock")
    extract = src.where(F.col("as_of_datetime") == F.lit(d))
    fp = fingerprint_text(batch_type, "factory_stock_extract", d, d, True)
    store.save_extract(batch_id, batch_type, extract, fp, source_row_count=extract.count())
    back = store.load_extract(batch_id, batch_type, fp)
    if back.exceptAll(extract).limit(1).count() or extract.exceptAll(back).limit(1).count():
        raise RuntimeError("saved extract does not round-trip")
    try:
        store.load_extract(batch_id, batch_type, "0" * 64)
        raise RuntimeError("a wrong fingerprint was accepted")
    except RefusedError:
        pass
    m = store.latest_manifest(batch_id, batch_type)
    return spark.createDataFrame(
        [(m["batch_id"], m["batch_type"], m["status"], m["row_count"], m["source_row_count"],
          list(m["column_names"]), m["extract_query_hash"])],
        "batch_id bigint, batch_type string, status string, row_count bigint, source_row_count bigint, "
        "column_names array<string>, extract_query_hash string")


def snapshot_publish(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE) -> DataFrame:
    """Publish the factory stock snapshot for one date twice; counts of each publish."""
    store = PlanningStore(spark)
    rows = FEEDS["factory_stock"].snapshot(spark, root, FEEDS["factory_stock"].extract(spark, root, _d(snapshot_date)),
                                           _d(snapshot_date)).withColumn("batch_id", F.lit(0).cast("long"))
    out = []
    for n in (1, 2):
        c = store.publish_snapshot("factory_stock", rows, ["snapshot_date", "product_id"], "snapshot_date",
                                   _d(snapshot_date))
        out.append((n, c["inserted"], c["updated"], c["total"]))
    return spark.createDataFrame(out, "publish_no int, inserted bigint, updated bigint, total bigint")


def _d(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def snapshot_upsert(spark: SparkSession, root: str, target_date=dt.date(2025, 3, 9),
                    source_date=DEFAULT_DATE) -> DataFrame:
    """Keyed upsert of one day's factory stock snapshot into the previous day's.

    The run's ledger entry records how many rows were inserted and updated."""
    from kalaplan.plans.merge import upsert
    store = PlanningStore(spark)
    spec = FEEDS["factory_stock"]

    def snap(d):
        return spec.snapshot(spark, root, spec.extract(spark, root, d), d).select("product_id", "on_hand_qty")
    store.write_table("factory_stock_current",
                      snap(_d(target_date)).withColumn("created_at", F.current_timestamp()))
    run = store.start_batch("SNAPSHOT_UPSERT")
    merged, counts = upsert(store, "factory_stock_current", snap(_d(source_date)), ["product_id"])
    store.finish_batch(run, "SUCCESS", f"{counts.get('insert', 0)} inserted, {counts.get('update', 0)} updated")
    return merged.select("product_id", "on_hand_qty", "action", "created_at")


def snapshot_scan(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE,
                  other_date=dt.date(2025, 3, 9)) -> DataFrame:
    """Publish distributor stock for two dates, then read back exactly the one for the date."""
    store = open_store(spark, root)
    for d in (other_date, _d(snapshot_date)):
        run_feed(store, root, "distributor_stock", d, raise_errors=True)
    return published(store, "distributor_stock", snapshot_date).select(
        "snapshot_date", "product_id", "distributor_id", "on_hand_qty")


def dimension_copy(spark: SparkSession, root: str, pattern: str = "dim_%") -> DataFrame:
    """Copy tables matching ``pattern`` into an empty planning store, then again as a merge."""
    from kalaplan.plans.merge import copy_tables
    store = PlanningStore(spark)
    copy_tables(store, root, pattern, mode="error")
    report = copy_tables(store, root, pattern, mode="merge")
    return spark.createDataFrame([(r["table_name"], r["source_rows"], r["target_rows"]) for r in report],
                                 "table_name string, source_rows bigint, target_rows bigint")


def batch_purge(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Stage the factory stock run history into a fresh store, publish each batch's
    snapshot, purge one batch (default: the smallest id) and report the staging left.

    The run's ledger entry records how many staged rows the batch held before."""
    from kalaplan.plans.merge import load_staging_history
    store = PlanningStore(spark)
    staged = read_table(spark, root, "stg_factory_stock")
    load_staging_history(store, "factory_stock", staged)
    if batch_id is None:
        batch_id = staged.agg(F.min("batch_id")).first()[0]
    run = store.start_batch("BATCH_PURGE")
    held = store.purge_batch("factory_stock", batch_id, snapshot=("factory_stock", "snapshot_date"))
    store.finish_batch(run, "SUCCESS", f"batch {batch_id} held {held} staged rows")
    left = store.staging("factory_stock")
    return left.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def custom_feed(spark: SparkSession, root: str, snapshot_date=DEFAULT_DATE, projection=None) -> DataFrame:
    """Factory stock feed with a user's staging projection in place of the standard one.

    The default example projection normalises lot numbers (trimmed, upper case,
    blank or "N/A" becoming null) before staging."""
    def normalise_lots(df: DataFrame) -> DataFrame:
        lot = F.upper(F.trim(F.col("product_batch_no")))
        return df.withColumn("product_batch_no", F.when(lot.isin("", "N/A"), F.lit(None)).otherwise(lot))
    store = open_store(spark, root)
    result = run_feed(store, root, "factory_stock", snapshot_date, projection=projection or normalise_lots,
                      raise_errors=True)
    return store.staging("factory_stock").where(F.col("batch_id") == result.batch_id)

