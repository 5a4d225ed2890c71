"""End-to-end feeds: extract -> save -> stage -> check -> publish -> record.

Each feed is one Spark job per step over the source tables, driven by a
:class:`FeedSpec` that says what to extract, what to stage and how to turn
the staged rows into the published snapshot. Runs are recorded in the store
ledger as RUNNING, then SUCCESS or FAILED; a failed run publishes nothing.

Steps and their checks:

1. extract  the feed's source filter for the snapshot date; saved with a
            manifest (fingerprint, row count) so a stopped run can resume;
2. stage    the saved extract replaces the batch's staging partition; the
            staged count must equal the extract count;
3. check    ledger, manifest and staging must agree on the batch, or the run
            ends here and the published snapshot stays as it was;
4. publish  the snapshot computed from the staged rows replaces the
            snapshot's partition for the date, after a key-uniqueness check.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month6, month_first_day
from kalaplan.operators import audit as au
from kalaplan.operators import deliveries as dl
from kalaplan.operators import extract as ex
from kalaplan.operators import sales as sl
from kalaplan.plans.store import PlanningStore, RefusedError
from kalaplan.schemas import SNAPSHOT_KEYS
from kalaplan.sources.tables import read_table


@dataclass
class FeedSpec:
    name: str                     # staging and snapshot name
    batch_type: str               # ledger type
    query: str                    # extract query name (part of the fingerprint)
    extract: Callable             # (spark, root, date) -> DataFrame
    snapshot: Callable            # (spark, root, staged, date) -> DataFrame
    partition_col: str = "snapshot_date"
    partition_value: Callable = lambda d: d
    replace_all: bool = False     # full refresh of staging instead of one batch partition
    reports: Callable = lambda spark, root, staged: {}  # name -> staged rows worth a look


def fingerprint_text(batch_type: str, query: str, since, snapshot_date, single_date: bool = False) -> str:
    """Lower-case hex SHA-256 of the newline-joined extract description; the same
    value :func:`kalaplan.operators.audit.fingerprint` computes as a column for recorded
    manifests."""
    parts = [batch_type, query, since.isoformat() if since else "", snapshot_date.isoformat(),
             str(bool(single_date))]
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


# ---------------------------------------------------------------- the five feeds

def _factory_extract(spark, root, d):
    return ex.factory_stock_extract(read_table(spark, root, "src_factory_stock"), d, d)


def _factory_snapshot(spark, root, staged, d):
    return (staged.groupBy("product_id").agg(F.sum("on_hand_qty").alias("on_hand_qty"))
                  .select(F.lit(d).cast("date").alias("snapshot_date"), "product_id", "on_hand_qty"))


def _distributor_extract(spark, root, d):
    return ex.distributor_stock_extract(read_table(spark, root, "src_distributor_stock"), d, d)


def _distributor_snapshot(spark, root, staged, d):
    return (staged.groupBy("product_id", "distributor_id").agg(F.sum("on_hand_qty").alias("on_hand_qty"))
                  .select(F.lit(d).cast("date").alias("snapshot_date"), "product_id", "distributor_id",
                          "on_hand_qty"))


def _sales_extract(spark, root, d):
    return ex.daily_sales(ex.rolling_sales_scope(read_table(spark, root, "src_sales"), d))


def _sales_snapshot(spark, root, staged, d):
    return sl.snapshot_from_rows(staged, d)


def _target_extract(spark, root, d):
    return ex.monthly_targets(read_table(spark, root, "src_targets"), date_parts(d)["year"])


def _target_snapshot(spark, root, staged, d):
    return (staged.where((F.col("month") == date_parts(d)["month"]) & F.col("product_id").isNotNull())
                  .select(F.lit(d).cast("date").alias("snapshot_date"), "product_id", "year", "month",
                          "target_quantity"))


def _delivery_extract(spark, root, d):
    return dl.type_delivery_rows(read_table(spark, root, "delivery_cells"))


def _delivery_snapshot(spark, root, staged, d):
    counted = dl.cells_of_counted_files(staged, read_table(spark, root, "archive_members"))
    typed = counted.withColumn("month", month6(F.col("month")))
    matched, _ = dl.resolve_delivery_ids(dl.received_deliveries(typed), read_table(spark, root, "dim_product"),
                                         read_table(spark, root, "dim_distributor"))
    stats = dl.delivery_stats(matched, date_parts(d)["yyyymm"])
    return stats.select(F.lit(d).cast("date").alias("snapshot_date"), "product_id", "distributor_id",
                        "delivered_qty_ma_6", "has_delivery_last_6m")


def _delivery_reports(spark, root, staged):
    """Received rows whose names match no dimension row, and the state of every workbook."""
    names = {c: F.nullif(F.col(c), F.lit("")) for c in ("product_name", "distributor_name")}
    received = staged.where(dl.is_received(F.col("receipt_status"))).withColumns(names)
    _, unmatched = dl.resolve_delivery_ids(received, read_table(spark, root, "dim_product"),
                                           read_table(spark, root, "dim_distributor"))
    return {"unmatched_names": unmatched,
            "files": dl.file_completeness(staged, read_table(spark, root, "archive_members"))}


FEEDS = {
    "factory_stock": FeedSpec("factory_stock", "FACTORY_INVENTORY", "factory_stock_extract",
                              _factory_extract, _factory_snapshot),
    "distributor_stock": FeedSpec("distributor_stock", "DISTRIBUTOR_INVENTORY", "distributor_stock_extract",
                                  _distributor_extract, _distributor_snapshot),
    "sales": FeedSpec("sales", "SALES_SNAPSHOT", "daily_sales", _sales_extract, _sales_snapshot,
                      partition_col="snapshot_month", partition_value=lambda d: date_parts(d)["month_start"]),
    "target": FeedSpec("target", "TARGET", "monthly_targets", _target_extract, _target_snapshot),
    "deliveries": FeedSpec("deliveries", "DISTRIBUTOR_DELIVERIES", "delivery_rows", _delivery_extract,
                           _delivery_snapshot, replace_all=True, reports=_delivery_reports),
}


# ---------------------------------------------------------------- runner

@dataclass
class FeedResult:
    feed: str
    batch_id: int
    status: str
    rows_published: int
    message: str | None = None


def refuse_disagreement(store: PlanningStore, spec: FeedSpec, batch_id: int, fingerprint: str, staged: DataFrame,
                        as_extracted: bool, expects_rows: bool) -> None:
    """Raise unless the ledger, the newest manifest and the staged rows agree on a batch.

    A user's projection may drop rows, so only rows staged ``as_extracted`` must
    be as many as the manifest says."""
    manifest = store.manifests().where(F.col("batch_id") == batch_id).orderBy(F.desc("created_at")).limit(1)
    if not as_extracted:
        manifest = manifest.withColumn("row_count", F.lit(None).cast("long"))
    ledger = au.batch_ledger(store.ledger_events().where(F.col("batch_id") == batch_id))
    found = au.batch_reconcile(ledger, manifest, staged, spec.batch_type, publishing=expects_rows,
                               expected_fingerprint=fingerprint).collect()
    if found:
        raise RefusedError(f"batch {batch_id} not published: {', '.join(sorted(r['reason'] for r in found))}")


def usable_extract(store: PlanningStore, spec: FeedSpec, batch_id: int, fingerprint: str,
                   source: DataFrame) -> DataFrame | None:
    """The batch's saved extract, if it still describes the source; None where it must be taken (again).

    It does when its manifest is complete and right and the source has as many rows now as then."""
    try:
        extract = store.load_extract(batch_id, spec.batch_type, fingerprint)
    except RefusedError:
        return None
    taken = store.latest_manifest(batch_id, spec.batch_type)["source_row_count"]
    return extract if source.count() == taken else None


def run_feed(store: PlanningStore, root: str, feed: str, snapshot_date=None,
             batch_id: int | None = None, projection: Callable[[DataFrame], DataFrame] | None = None,
             raise_errors: bool = False, extract_only: bool = False, load_only: bool = False,
             force_extract: bool = False, month: int | None = None) -> FeedResult:
    """Run one feed for ``snapshot_date``.

    A run goes on from the extract that its ``batch_id`` saved earlier, if there is one that still
    fits the source, and gives it up once it has been loaded.

    ``extract_only`` saves the extract and leaves the run RUNNING, to be finished by another call
    with its batch id. ``load_only`` stages and publishes a saved extract without reading the
    source, and is refused without one. ``force_extract`` takes a new extract in any case.
    ``projection`` replaces the standard staging projection (a user's own
    ``DataFrame -> DataFrame`` applied to the extract before staging). ``month``, a Jalali
    ``yyyymm``, overrides the date with that month's first day."""
    if load_only and (extract_only or force_extract):
        raise ValueError("load_only uses a saved extract, so it cannot be combined with taking one")
    spark = store.spark
    spec = FEEDS[feed]
    d = _as_date(snapshot_date) if month is None else month_first_day(month)
    fp = fingerprint_text(spec.batch_type, spec.query, None, d, False)
    resuming = batch_id is not None and store.batch_status(batch_id) is not None
    if not resuming:
        batch_id = store.start_batch(spec.batch_type, batch_id=batch_id)
    try:
        extract = None
        if load_only:
            extract = store.load_extract(batch_id, spec.batch_type, fp)
        elif force_extract:
            store.discard_extract(batch_id, spec.batch_type)
        elif resuming:
            extract = usable_extract(store, spec, batch_id, fp, spec.extract(spark, root, d))
        if extract is None:
            store.save_extract(batch_id, spec.batch_type, spec.extract(spark, root, d), fp)
            extract = store.load_extract(batch_id, spec.batch_type, fp)
        if extract_only:
            return FeedResult(feed, batch_id, "RUNNING", 0)
        rows = projection(extract) if projection is not None else extract
        expected = rows.count()
        staged_count = store.write_staging(spec.name, rows, batch_id, source_table=spec.query,
                                           replace_all=spec.replace_all)
        if staged_count != expected:
            raise RefusedError(f"staged {staged_count} rows, extract holds {expected}")
        tagged = store.staging(spec.name).where(F.col("batch_id") == batch_id)
        refuse_disagreement(store, spec, batch_id, fp, tagged, projection is None, expected > 0)
        staged = tagged.drop("batch_id", "ingested_at", "source_system", "source_table")
        for name, found in spec.reports(spark, root, staged).items():
            store.write_report(spec.name, name, batch_id, found)
        snap = spec.snapshot(spark, root, staged, d).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts = store.publish_snapshot(spec.name, snap, SNAPSHOT_KEYS[spec.name], spec.partition_col,
                                        spec.partition_value(d))
        store.discard_extract(batch_id, spec.batch_type)
        store.finish_batch(batch_id, "SUCCESS")
        return FeedResult(feed, batch_id, "SUCCESS", counts["total"])
    except Exception as exc:
        store.finish_batch(batch_id, "FAILED", str(exc))
        if raise_errors:
            raise
        refused = isinstance(exc, RefusedError)
        return FeedResult(feed, batch_id, "REFUSED" if refused and load_only else "FAILED", 0, str(exc))


def published(store: PlanningStore, feed: str, snapshot_date) -> DataFrame:
    spec = FEEDS[feed]
    return store.snapshot(spec.name, spec.partition_col, spec.partition_value(_as_date(snapshot_date)))
