"""Allocators against worked cases, brute force and each other."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kalaplan.operators import allocate as al
from kalaplan.operators import rules as ru

from planning_cases import objective, snapshots_from_cases

# Worked cases: one product each; ratios 1.5, window 6, every pair eligible, no delivery history.
CASES = {
    "a": dict(supply=100, target=200, wt=1, pairs=[dict(stock=10, ma6=50, mtd=5), dict(stock=20, ma6=30, mtd=10)]),
    "b": dict(supply=200, target=300, wt=1, pairs=[dict(stock=15, ma6=40, mtd=8), dict(stock=25, ma6=60, mtd=12)]),
    "c": dict(supply=500, target=1000, wt=2, pairs=[dict(stock=50, ma6=200, mtd=40), dict(stock=30, ma6=150, mtd=30)]),
    "d": dict(supply=1000, target=2000, wt=2, pairs=[dict(stock=100, ma6=200, mtd=30), dict(stock=80, ma6=180, mtd=20),
                                                     dict(stock=120, ma6=160, mtd=25)]),
    "e": dict(supply=800, target=1500, wt=2, pairs=[dict(stock=50, ma6=150, mtd=25), dict(stock=60, ma6=120, mtd=15),
                                                    dict(stock=40, ma6=100, mtd=20)]),
}
EXPECTED = {  # exact objective, greedy shipments, greedy objective
    "a": (315, [73.5820, 26.4180], 347.5),
    "b": (460, [80.5263, 119.4737], 580),
    "c": (2630, [284.0847, 215.9153], 2630),
    "d": (5175, [369.3315, 353.0622, 277.6064], 5175),
    "e": (4020, [326.7533, 267.3086, 205.9381], 4020),
}


def _plan(spark, case, method):
    s = snapshots_from_cases(spark, [case])
    settings = ru.settings_frame(spark, sales_window=6, weight_target_units=float(case["wt"]))
    pairs, products = al.build_model(s, settings)
    plan = {"exact": al.exact_allocation, "greedy": al.greedy_allocation,
            "annealed": al.annealed_allocation}[method](pairs)
    scores = ru.score(plan, products).agg(F.sum("objective")).first()[0]
    xs = [r["quantity"] for r in plan.orderBy("distributor_id").collect()]
    return xs, scores, plan, products


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_and_greedy_match_worked_cases(spark, name):
    case = CASES[name]
    exact_obj, greedy_x, greedy_obj = EXPECTED[name]
    xs, obj, _, _ = _plan(spark, case, "exact")
    assert obj == pytest.approx(exact_obj, abs=1e-6)
    gx, gobj, _, _ = _plan(spark, case, "greedy")
    assert gx == pytest.approx(greedy_x, abs=1e-4)
    assert gobj == pytest.approx(greedy_obj, abs=1e-3)


def test_case_a_need_and_target(spark):
    s = snapshots_from_cases(spark, [CASES["a"]])
    pairs, products = al.build_model(s, ru.settings_frame(spark, sales_window=6, weight_target_units=1.0))
    needs = [r["need"] for r in pairs.orderBy("distributor_id").collect()]
    assert needs[0] == pytest.approx(57.5)      # 1.5 * 45 - 10: the first distributor covers 67.5 before stock
    assert products.first()["target_need"] + 30 == pytest.approx(277.5)


def _random_case(rng: random.Random) -> dict:
    pairs = [dict(stock=rng.randint(0, 6), ma6=rng.randint(0, 12), mtd=rng.randint(0, 4), avg=rng.randint(0, 6),
                  eligible=rng.random() < 0.8) for _ in range(rng.randint(1, 3))]
    return dict(supply=rng.randint(-2, 10), target=rng.randint(0, 20), pairs=pairs)


def test_exact_equals_brute_force_on_small_integer_cases(spark):
    rng = random.Random(11)
    cases = [_random_case(rng) for _ in range(60)]
    settings = dict(coverage_ratio=1.0, target_coverage_ratio=1.0, sales_window=6, delivery_lower=1.0,
                    delivery_upper=2.0, weight_demand=2.0, weight_target_units=3.0, weight_smoothing=1.0,
                    weight_shipment=1.0)
    s = snapshots_from_cases(spark, cases)
    pairs, products = al.build_model(s, ru.settings_frame(spark, **settings))
    plan = al.exact_allocation(pairs)
    got = {}
    for r in plan.collect():
        got.setdefault(r["product_id"] - 1000, {})[r["distributor_id"]] = r["quantity"]
    for i, case in enumerate(cases):
        n = len(case["pairs"])
        xs = [got.get(i, {}).get(j + 1, 0.0) for j in range(n)]
        if case["supply"] < 0:
            assert all(x == 0 for x in xs)
            continue
        ranges = [range(0, case["supply"] + 1) if p["eligible"] else range(0, 1) for p in case["pairs"]]
        best = min(objective(case, list(c), settings) for c in itertools.product(*ranges)
                   if sum(c) <= case["supply"])
        assert sum(xs) <= case["supply"] + 1e-9
        assert all(x >= -1e-9 for x in xs)
        assert all(x == 0 for x, p in zip(xs, case["pairs"]) if not p["eligible"])
        assert objective(case, xs, settings) == pytest.approx(best, abs=1e-6), (case, xs)


def test_heuristics_never_beat_exact_and_stay_feasible(spark):
    rng = random.Random(5)
    cases = [_random_case(rng) for _ in range(30)]
    s = snapshots_from_cases(spark, cases)
    pairs, products = al.build_model(s, ru.settings_frame(spark))
    objs = {}
    for name, fn in (("exact", al.exact_allocation), ("greedy", al.greedy_allocation),
                     ("annealed", al.annealed_allocation)):
        plan = fn(pairs)
        scores = ru.score(plan, products)
        objs[name] = {r["product_id"]: r["objective"] for r in scores.collect()}
        bad = ru.feasibility_violations(plan, products, keys=("scenario",))
        # products with negative supply cannot be feasible at all
        neg = {r["product_id"] for r in products.where(F.col("supply") < 0).collect()}
        assert {r["product_id"] for r in bad.collect()} <= neg
    for p, v in objs["exact"].items():
        assert v <= objs["greedy"][p] + 1e-6
        assert v <= objs["annealed"][p] + 1e-6


def test_annealing_is_seeded(spark):
    rng = random.Random(9)
    cases = [_random_case(rng) for _ in range(10)]
    s = snapshots_from_cases(spark, cases)
    pairs, _ = al.build_model(s, ru.settings_frame(spark))
    a = sorted(tuple(r) for r in al.annealed_allocation(pairs, seed=3).select("product_id", "distributor_id", "quantity").collect())
    b = sorted(tuple(r) for r in al.annealed_allocation(pairs.repartition(3), seed=3).select("product_id", "distributor_id", "quantity").collect())
    assert a == b


def test_annealed_plans_lie_between_the_start_and_the_exact_plan(spark, small_root):
    from kalaplan.jobs import planning
    rows = planning.allocate_annealed(spark, small_root).collect()
    assert rows and all(r.feasible for r in rows)
    assert all(r.exact_objective - 1e-6 <= r.objective <= r.start_objective + 1e-6 for r in rows)
    moved = [r for r in rows if r.start_objective > r.exact_objective + 1]
    assert sum(r.objective < r.start_objective for r in moved) >= 0.9 * len(moved)
