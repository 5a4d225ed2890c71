"""What a feed checks before it publishes, and what it reports besides the snapshot."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from kalaplan.jobs import audit, deliveries, feeds
from kalaplan.operators.audit import batch_reconcile
from kalaplan.plans.feeds import published, run_feed
from kalaplan.plans.store import MANIFEST_SCHEMA, PlanningStore
from kalaplan.sources.tables import read_table

DAY = dt.date(2025, 3, 10)


def test_a_disagreeing_batch_is_not_published(spark, small_root):
    store = PlanningStore(spark)
    first = run_feed(store, small_root, "factory_stock", DAY, raise_errors=True)
    before = sorted(published(store, "factory_stock", DAY).collect())
    other = store.start_batch("TARGET")
    refused = run_feed(store, small_root, "factory_stock", DAY, batch_id=other)
    assert refused.status == "FAILED" and "wrong_type" in refused.message
    assert before and sorted(published(store, "factory_stock", DAY).collect()) == before
    assert store.batch_status(first.batch_id) == "SUCCESS" and store.batch_status(other) == "FAILED"


def test_a_day_without_rows_publishes_nothing_and_succeeds(spark, small_root):
    store = PlanningStore(spark)
    result = run_feed(store, small_root, "factory_stock", dt.date(1990, 1, 1), raise_errors=True)
    assert (result.status, result.rows_published) == ("SUCCESS", 0)


def test_every_manifest_is_compared_with_staging(spark):
    at = dt.datetime(2025, 3, 10)
    ledger = spark.createDataFrame([(1, "T")], "batch_id long, batch_type string")
    manifests = spark.createDataFrame([(1, "T", "EXTRACT_COMPLETE", "h", n, n, [], "cache", at) for n in (1, 2)],
                                      MANIFEST_SCHEMA)
    staging = spark.createDataFrame([(1,), (1,)], "batch_id long")

    def reasons(found, fingerprint):
        return {r.reason for r in batch_reconcile(ledger, found, staging, "T", expected_fingerprint=fingerprint).collect()}
    assert reasons(manifests, "h") == {"staging_count"}
    assert reasons(manifests.where("row_count = 2"), "h") == set()
    assert reasons(manifests.where("row_count = 2"), "other") == {"hash_changed"}


def test_delivery_feed_stages_all_rows_and_reports_the_rest(spark, small_root):
    store = PlanningStore(spark)
    run_feed(store, small_root, "deliveries", DAY, raise_errors=True)
    cells = read_table(spark, small_root, "delivery_cells")
    assert store.staging("deliveries").count() == cells.count()
    ids = defaultdict(set)  # a title that several products share matches none of them
    for r in read_table(spark, small_root, "dim_product").where("title is not null").collect():
        ids[r.title.strip().replace("\u064a", "\u06cc")].add(r.product_id)
    unmatched = store.report("deliveries", "unmatched_names")
    assert unmatched.where("unmatched is null").count() == 0
    names = {r.product_name for r in unmatched.where("unmatched = 'product'").collect()} - {None}
    assert names and all(len(ids[n.strip().replace("\u064a", "\u06cc")]) != 1 for n in names)
    assert store.report("deliveries", "files").where("state = 'found'").count() > 0


def test_unmatched_rows_are_written(spark, small_root, tmp_path):
    folder = str(tmp_path / "rejects")
    matched = deliveries.resolve_delivery_ids(spark, small_root, folder)
    rejected = spark.read.parquet(folder)
    assert matched.count() + rejected.count() == read_table(spark, small_root, "delivery_cells").count()
    assert {r.unmatched for r in rejected.select("unmatched").distinct().collect()} <= {"product", "distributor", "both"}


def test_comparison_report_names_every_changed_key(spark, small_root):
    report = audit.batch_compare_report(spark, small_root)
    changed = audit.batch_diff(spark, small_root).where("delta != 0")
    want = {(f"{r.factory_id}/{r.product_id}/{r.product_batch_no}", float(r.delta)) for r in changed.collect()}
    found = report.where((F.col("section") == "differences") & (F.col("metric") == "delta"))
    assert {(r["item"], r["value"]) for r in found.collect()} == want


def test_purge_leaves_the_other_batches(spark, small_root):
    before = {r["batch_id"]: r["count"] for r in read_table(spark, small_root, "stg_factory_stock").groupBy(
        "batch_id").count().collect()}
    left = {r["batch_id"]: r["rows"] for r in feeds.batch_purge(spark, small_root).collect()}
    assert left == {b: n for b, n in before.items() if b != min(before)}
