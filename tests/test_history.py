"""Jobs over many months or load runs: worked cases, and agreement with the jobs for a single date."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kalaplan.functions.jalali import date_parts, month_first_day, months_through
from kalaplan.jobs import feeds, history, planning, snapshots
from kalaplan.operators.stock import rebuilt_history
from kalaplan.plans.backlog import publish_backlog
from kalaplan.plans.feeds import run_feed
from kalaplan.plans.store import MANIFEST_SCHEMA, PlanningStore
from kalaplan.operators.sales import sales_snapshots
from kalaplan.plans.inputs import month_ends
from kalaplan.sources.tables import read_table

STAGED = "batch_id long, factory_id long, product_id long, product_batch_no string, as_of_datetime date, on_hand_qty long"


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def test_month_starts_invert_the_calendar():
    for m in months_through(139001, 145012):
        parts = date_parts(month_first_day(m))
        assert (parts["yyyymm"], parts["day"]) == (m, 1)
    for wrong in (140313, 140300, 5):
        with pytest.raises(ValueError):
            month_first_day(wrong)


def test_newest_run_of_a_key_counts_with_all_its_rows(spark):
    # made-up stock lines: run 1 up to day 5, run 2 up to day 9 with late rows of days 3 and 5
    staged = spark.createDataFrame([
        (1, 1, 7, "a", day(3), 10), (1, 1, 7, None, day(3), 4), (1, 1, 7, "b", day(5), 1),
        (2, 1, 7, "a", day(3), 20), (2, 1, 7, "a", day(3), 30), (2, 1, 7, "b", day(5), None),
        (2, 2, 8, "a", day(9), -5), (2, 2, 8, "c", day(9), 5), (2, None, 8, "a", day(9), 99),
        (2, 2, None, "a", day(9), 99), (2, 2, 8, "a", None, 99)], STAGED)
    found = {(r.as_of_datetime, r.product_id): (r.on_hand_qty, r.late_qty) for r in rebuilt_history(staged).collect()}
    assert found == {(day(3), 7): (54, 50), (day(5), 7): (0, 0), (day(9), 8): (0, 0)}


def test_backlog_publishes_one_good_run_per_date(spark):
    # made-up runs: 1 and 2 are good for one date, 3 was staged short, 4 is unknown to the ledger, 5 has no dates, 6 no rows
    rows = [(b, 1, p, "a", day(4), 10 * b + p) for b in (1, 2) for p in (1, 2)]
    rows += [(2, 1, None, "a", day(4), 1), (2, 1, 1, "a", day(1), 500), (3, 1, 1, "a", day(5), 1),
             (4, 1, 1, "a", day(6), 1), (5, 1, 1, "a", None, 1)]
    staged = spark.createDataFrame(rows, STAGED)
    ledger = spark.createDataFrame([(b, "FACTORY_INVENTORY") for b in (1, 2, 3, 5, 6)], "batch_id long, batch_type string")
    manifests = spark.createDataFrame([
        (b, "FACTORY_INVENTORY", "EXTRACT_COMPLETE", "f" * 64, n, n, [], "cache", dt.datetime(2025, 3, 9))
        for b, n in ((2, 4), (3, 2))], MANIFEST_SCHEMA)
    store = PlanningStore(spark)
    for _ in range(2):
        found = {r.batch_id: tuple(r)[1:] for r in publish_backlog(store, ledger, manifests, staged).collect()}
        assert found == {1: (day(4), "superseded", 0), 2: (day(4), "published", 2), 3: (day(5), "blocked", 0),
                         4: (day(6), "blocked", 0), 5: (None, "blocked", 0), 6: (None, "blocked", 0)}
    snapshot = store.snapshot("factory_stock", "snapshot_date", day(4))
    assert {r.product_id: r.on_hand_qty for r in snapshot.collect()} == {1: 21, 2: 22}
    reasons = {r.blocked_batch: r.reasons for r in store.report("factory_stock", "blocked_batches").collect()}
    assert reasons == {3: ["staging_count"], 4: ["unknown_batch"], 5: [], 6: ["no_staging"]}


def test_unknown_month_is_refused_before_anything_is_written(spark, small_root):
    with pytest.raises(ValueError, match="140313"):
        history.delivery_snapshot_backfill(spark, small_root, months=(140312, 140313))
    store = PlanningStore(spark)
    with pytest.raises(ValueError, match="140313"):
        run_feed(store, small_root, "deliveries", month=140313)
    assert store.ledger_events().count() == 0 and store.staging("deliveries") is None


def test_backfilled_deliveries_equal_the_feed_of_that_month(spark, small_root):
    all_months = history.delivery_snapshot_backfill(spark, small_root, months=(140309, 140312))
    one = feeds.delivery_feed(spark, small_root, month=140309).drop("batch_id")
    back = all_months.where(F.col("snapshot_date") == month_first_day(140309)).select(*one.columns)
    assert one.count() and back.exceptAll(one).count() == 0 and one.exceptAll(back).count() == 0


MONTHS = (140311, 140312)


@pytest.fixture(scope="module")
def single_plans(spark, root):
    """Per month, the plan and stock of every grid pair as the jobs for one date give them."""
    plans = {}
    for m, end in zip(MONTHS, (dt.date(2025, 2, 18), dt.date(2025, 3, 20))):
        grid = planning.planning_grid(spark, root, end).select("distributor_id", "product_id", "distributor_inventory")
        rows = planning.allocate_exact(spark, root, end).join(grid, ["distributor_id", "product_id"]).collect()
        plans[m] = {(r.distributor_id, r.product_id): (r.quantity, r.distributor_inventory) for r in rows}
    return plans


def test_plan_history_equals_the_single_plans(spark, root, single_plans):
    first, second = ({k: q for k, (q, _) in single_plans[m].items() if q > 1e-6} for m in MONTHS)
    expected = {(month_first_day(MONTHS[0]), *k): (q, 0.0) for k, q in first.items()}
    expected |= {(month_first_day(MONTHS[1]), *k): (second.get(k, 0.0), first.get(k, 0.0)) for k in first | second}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.plan_history(spark, root, MONTHS).collect()}
    assert second and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_plan_backtest_never_lends_one_distributors_stock_to_another(spark, root, single_plans):
    sales = snapshots.monthly_sales(spark, root).where(F.col("month_start") == month_first_day(MONTHS[1])).collect()
    sold = {(r.distributor_id, r.product_id): max(r.monthly_sales, 0) for r in sales}
    expected = defaultdict(lambda: [0.0] * 5)
    for pair in sold.keys() | single_plans[MONTHS[0]].keys():
        quantity, stock = single_plans[MONTHS[0]].get(pair, (0.0, 0.0))
        gone = sold.get(pair, 0)
        for i, v in enumerate((quantity, stock, gone, max(0, gone - stock), max(0, gone - stock - quantity))):
            expected[pair[1]][i] += v
    found = {r.product_id: list(r)[2:] for r in history.plan_backtest(spark, root, MONTHS[:1]).collect()}
    assert found.keys() == expected.keys() and any(v[3] > v[4] for v in found.values())
    assert all(found[p] == pytest.approx(expected[p]) for p in found)


def test_months_are_worked_out_once_for_each_sales_line(spark, root):
    sales = read_table(spark, root, "src_sales")
    plan = sales_snapshots(sales, month_ends([140310, 140311]))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("12053" in line for line in filters)  # the calendar's days in 33 years
