"""Sales, delivery and batch-diff operators on small rows built here (worked cases)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kalaplan.operators import audit as au
from kalaplan.operators import deliveries as dl
from kalaplan.operators.sales import sales_snapshot, sales_snapshots

SALES_SCHEMA = "distributor_id bigint, center_id bigint, product_id bigint, as_of_datetime date, sales_qty bigint"
D = dt.date(2024, 1, 15)


def _sales(spark, rows):
    return spark.createDataFrame([(1, 10, 7, dt.date.fromisoformat(d), q) for d, q in rows], SALES_SCHEMA)


def test_moving_averages_skip_months_without_sales(spark):
    src = _sales(spark, [("2023-08-01", 60), ("2023-10-01", 10), ("2023-11-01", 20), ("2023-12-01", 30),
                         ("2024-01-10", 5)])
    r = sales_snapshot(src, D).first()
    assert (r["sales_mtd"], r["sales_ma_3"], r["sales_ma_6"]) == (5, Decimal("20.0000"), Decimal("30.0000"))
    assert r["snapshot_month"] == dt.date(2023, 12, 22)


def test_only_old_sales_gives_zero_mtd(spark):
    r = sales_snapshot(_sales(spark, [("2023-08-01", 9)]), D).first()
    assert (r["sales_mtd"], r["sales_ma_3"], r["sales_ma_6"]) == (0, Decimal("9.0000"), Decimal("9.0000"))


def test_only_current_month_gives_null_averages(spark):
    r = sales_snapshot(_sales(spark, [("2024-01-10", 7)]), D).first()
    assert (r["sales_mtd"], r["sales_ma_3"], r["sales_ma_6"]) == (7, None, None)


def test_odd_rows_are_filtered_and_repeats_count(spark):
    rows = [(1, 10, 7, dt.date(2024, 1, 10), 4), (1, 10, 7, dt.date(2024, 1, 10), 4),   # a repeated row
            (None, 10, 7, dt.date(2024, 1, 10), 100), (1, None, 7, dt.date(2024, 1, 10), 100),
            (1, 10, 7, dt.date(2024, 1, 10), 0), (1, 10, 7, dt.date(2024, 1, 16), 100)]
    src = spark.createDataFrame(rows, SALES_SCHEMA)
    r = sales_snapshot(src, D).collect()
    assert len(r) == 1 and r[0]["sales_mtd"] == 8


def test_backfill_months_equal_single_snapshots(spark):
    src = _sales(spark, [("2023-08-01", 60), ("2023-10-01", 10), ("2023-11-01", 20), ("2023-12-01", 30),
                         ("2024-01-10", 5), ("2024-02-25", 3)])
    ends = [dt.date(2023, 12, 21), dt.date(2024, 1, 20), dt.date(2024, 2, 19)]
    many = {r["snapshot_month"]: r for r in sales_snapshots(src, ends).collect()}
    for d in ends:
        one = sales_snapshot(src, d).first()
        assert tuple(many[one["snapshot_month"]]) == tuple(one)


def _typed(spark, rows):
    schema = "product_id bigint, distributor_id bigint, delivered_quantity bigint, month int"
    return spark.createDataFrame(rows, schema)


def test_delivery_average_is_per_delivery_over_six_months(spark):
    kept = _typed(spark, [(1, 2, 10, 140210), (1, 2, 20, 140210), (1, 2, 60, 140205), (1, 2, 999, 140204)])
    r = dl.delivery_stats(kept, 140210).first()
    assert r["delivered_qty_ma_6"] == Decimal("30.0000") and r["has_delivery_last_6m"] is True
    old = dl.delivery_stats(_typed(spark, [(1, 2, 50, 140204)]), 140210).first()
    assert old["delivered_qty_ma_6"] == Decimal("0.0000") and old["has_delivery_last_6m"] is False


def test_delivery_names_resolve_with_yeh_folding_and_reject_duplicates(spark):
    products = spark.createDataFrame([(1, "قرص علی "), (2, "شربت"), (3, "شربت")], "product_id bigint, title string")
    dists = spark.createDataFrame([(9, "پخش یک")], "distributor_id bigint, title string")
    rows = spark.createDataFrame([("f", 1, " قرص علي", "پخش يک"), ("f", 2, "شربت", "پخش یک"),
                                  ("f", 3, "قرص علی", None)],
                                 "source_file string, row_no bigint, product_name string, distributor_name string")
    matched, rejected = dl.resolve_delivery_ids(rows, products, dists)
    assert [(r["row_no"], r["product_id"], r["distributor_id"]) for r in matched.collect()] == [(1, 1, 9)]
    assert sorted((r["row_no"], r["unmatched"]) for r in rejected.collect()) == [(2, "product"), (3, "distributor")]


STG = "batch_id bigint, factory_id bigint, product_id bigint, product_batch_no string, on_hand_qty bigint"


def test_batch_diff_matches_lots_unless_asked_not_to(spark):
    rows = [(1, 5, 7, "L1", 10), (1, 5, 7, "L2", 20), (2, 5, 7, "L1", 10), (2, 5, 7, "L2", 20)]
    st = spark.createDataFrame(rows, STG)
    matched = au.batch_diff(st, 1, 2).collect()
    assert len(matched) == 2 and all(r["delta"] == 0 for r in matched)
    crossed = au.batch_diff(st, 1, 2, match_lot=False).collect()
    assert len(crossed) == 4 and sum(1 for r in crossed if r["delta"] != 0) == 2
