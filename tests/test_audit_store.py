"""Run ledger, reconciliation and the planning store (stage, publish, saved extracts)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kalaplan.operators import audit as au
from kalaplan.plans.store import PlanningStore, RefusedError

EVENTS = "event_id bigint, batch_id bigint, batch_type string, status string, event_at timestamp, message string, triggered_by string"


def ts(h):
    return dt.datetime(2025, 3, 1, h)


def test_ledger_refuses_malformed_events(spark):
    ev = spark.createDataFrame([
        (1, 10, "FACTORY_INVENTORY", "RUNNING", ts(1), None, "cli"),
        (2, 10, None, "success", ts(2), None, None),
        (3, 10, None, "SUCCESS", ts(2), None, None),         # the finish reported twice
        (4, 11, " ", "RUNNING", ts(1), None, None),           # blank type: refused start
        (5, 12, None, "FAILED", ts(3), "boom", None),         # finish of a batch that never started
        (6, 13, "target", "RUNNING", ts(1), None, None),
        (7, 13, None, " ", ts(5), None, None),                # blank status: refused
    ], EVENTS)
    rows = {r["batch_id"]: r for r in au.batch_ledger(ev).collect()}
    assert set(rows) == {10, 13}
    assert rows[10]["status"] == "SUCCESS" and rows[10]["finished_at"] == ts(2)
    assert rows[13]["status"] == "RUNNING" and rows[13]["finished_at"] is None
    assert rows[13]["batch_type"] == "TARGET"


MANIFEST = ("batch_id bigint, batch_type string, status string, extract_query_hash string, row_count bigint, "
            "source_row_count bigint, column_names array<string>, last_verified_step string, created_at timestamp")


def _reconcile(spark, staging_rows, hash_ok=True):
    ev = spark.createDataFrame([(1, 10202, "FACTORY_INVENTORY", "RUNNING", ts(1), None, None)], EVENTS)
    created = dt.datetime(2025, 3, 1, 2)
    fp = au.extract_fingerprints(spark.createDataFrame(
        [(10202, "FACTORY_INVENTORY", "EXTRACT_COMPLETE", None, 100, 100, ["a"], "x", created)], MANIFEST)).first()[
        "fingerprint"]
    man = spark.createDataFrame([(10202, "FACTORY_INVENTORY", "EXTRACT_COMPLETE", fp if hash_ok else "0" * 64, 100,
                                  100, ["a"], "x", created)], MANIFEST)
    st = spark.createDataFrame([(10202, 1)] * staging_rows, "batch_id bigint, x int") if staging_rows else \
        spark.createDataFrame([], "batch_id bigint, x int")
    return {r["reason"] for r in au.batch_reconcile(au.batch_ledger(ev), man, st, publishing=False).collect()}


def test_reconcile_reasons(spark):
    assert _reconcile(spark, 0) == set()
    assert _reconcile(spark, 50) == {"staging_count"}
    assert _reconcile(spark, 0, hash_ok=False) == {"hash_changed"}


def test_staging_rerun_replaces_the_batch(spark):
    store = PlanningStore(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k bigint, v string")
    other = spark.createDataFrame([(9, "z")], "k bigint, v string")
    store.write_staging("t", other, 1)
    assert store.write_staging("t", rows, 2) == 3
    assert store.write_staging("t", rows, 2) == 3
    counts = {r["batch_id"]: r["count"] for r in store.staging("t").groupBy("batch_id").count().collect()}
    assert counts == {1: 1, 2: 3}


def test_publish_checks_keys_and_keeps_old_snapshot(spark):
    store = PlanningStore(spark)
    d = dt.date(2025, 3, 10)
    good = spark.createDataFrame([(d, 1, 5), (d, 2, 6)], "snapshot_date date, product_id bigint, q bigint")
    assert store.publish_snapshot("s", good, ["snapshot_date", "product_id"], "snapshot_date", d) == \
        {"inserted": 2, "updated": 0, "total": 2}
    dup = spark.createDataFrame([(d, 1, 5), (d, 1, 6)], "snapshot_date date, product_id bigint, q bigint")
    with pytest.raises(RefusedError):
        store.publish_snapshot("s", dup, ["snapshot_date", "product_id"], "snapshot_date", d)
    assert store.snapshot("s", "snapshot_date", d).count() == 2
    empty = spark.createDataFrame([], "snapshot_date date, product_id bigint, q bigint")
    assert store.publish_snapshot("s", empty, ["snapshot_date", "product_id"], "snapshot_date", d)["inserted"] == 0


def test_saved_extract_round_trip_and_refusals(spark):
    store = PlanningStore(spark)
    # made-up extract row for the test
    ex = spark.createDataFrame([(1, "A", 10)], "factory_id bigint, product_batch_no string, on_hand_qty bigint")
    store.save_extract(7, "FACTORY_INVENTORY", ex, "f" * 64, source_row_count=1)
    assert store.load_extract(7, "FACTORY_INVENTORY", "f" * 64).collect() == ex.collect()
    with pytest.raises(RefusedError):
        store.load_extract(7, "FACTORY_INVENTORY", "e" * 64)
    store._write_manifest(8, "FACTORY_INVENTORY", "EXTRACTING", "f" * 64, None, None, ex.columns, "extract")
    with pytest.raises(RefusedError):
        store.load_extract(8, "FACTORY_INVENTORY", "f" * 64)


def test_ledger_start_and_finish(spark):
    store = PlanningStore(spark)
    b = store.start_batch("TARGET")
    store.finish_batch(b, "success")
    assert store.batch_status(b) == "SUCCESS"
    with pytest.raises(ValueError):
        store.finish_batch(b + 100, "SUCCESS")
    with pytest.raises(ValueError):
        store.start_batch("  ")
    assert store.ledger_events().where(F.col("batch_id") == b).count() == 2


def test_empty_results_replace_earlier_ones(spark):
    store = PlanningStore(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    for batch in (1, 2):
        store.write_staging("e", rows, batch)
    assert store.write_staging("e", rows.limit(0), 1) == 0
    assert store.staging("e").count() == 2 and dict(store.staging("e").dtypes)["batch_id"] == "bigint"
    store.write_staging("e", rows, 3, replace_all=True)
    assert {r.batch_id for r in store.staging("e").collect()} == {3}
    assert store.purge_batch("e", 3) == 2 and store.staging("e").count() == 0

    d = dt.date(2025, 3, 10)
    snap = spark.createDataFrame([(d, 1, 7), (d, 2, 8)], "snapshot_date date, product_id bigint, batch_id bigint")
    store.publish_snapshot("e", snap, ["product_id"], "snapshot_date", d)
    assert store.remove_snapshot_rows("e", "snapshot_date", F.col("batch_id") == 7) == 1
    assert [r.product_id for r in store.snapshot("e", "snapshot_date", d).collect()] == [2]
    assert store.publish_snapshot("e", snap.limit(0), ["product_id"], "snapshot_date", d)["total"] == 0
