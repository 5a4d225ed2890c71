"""Small planning inputs built in the tests (one product per case)."""

from __future__ import annotations

from pyspark.sql import functions as F

from kalaplan.operators.grid import Snapshots


def snapshots_from_cases(spark, cases: list[dict]) -> Snapshots:
    """Each case: supply, target, and per distributor stock, ma3, ma6, mtd, avg, eligible.

    Case ``i`` becomes product ``1000 + i``; distributors are numbered 1.. per case."""
    fs, ds, sales, tg, dl = [], [], [], [], []
    for i, c in enumerate(cases):
        p = 1000 + i
        fs.append((p, int(c["supply"])))
        tg.append((p, int(c["target"])))
        for j, d in enumerate(c["pairs"], start=1):
            ds.append((p, j, int(d.get("stock", 0))))
            sales.append((p, j, int(d.get("mtd", 0)), float(d.get("ma3", d.get("ma6", 0))), float(d.get("ma6", 0))))
            dl.append((p, j, float(d.get("avg", 0)), bool(d.get("eligible", True))))
    return Snapshots(
        factory_stock=spark.createDataFrame(fs, "product_id bigint, on_hand_qty bigint"),
        distributor_stock=spark.createDataFrame(ds, "product_id bigint, distributor_id bigint, on_hand_qty bigint"),
        sales=spark.createDataFrame(sales, "product_id bigint, distributor_id bigint, sales_mtd bigint, "
                                           "sales_ma_3 double, sales_ma_6 double")
                   .withColumn("sales_ma_3", F.col("sales_ma_3").cast("decimal(18,4)"))
                   .withColumn("sales_ma_6", F.col("sales_ma_6").cast("decimal(18,4)")),
        target=spark.createDataFrame(tg, "product_id bigint, target_quantity bigint"),
        deliveries=spark.createDataFrame(dl, "product_id bigint, distributor_id bigint, delivered_qty_ma_6 double, "
                                             "has_delivery_last_6m boolean")
                        .withColumn("delivered_qty_ma_6", F.col("delivered_qty_ma_6").cast("decimal(18,4)")),
    )


def objective(case: dict, xs: list[float], s: dict) -> float:
    """Objective of a plan for one case, computed directly from the rule definitions."""
    mtd_total = sum(d.get("mtd", 0) for d in case["pairs"])
    stock_total = sum(d.get("stock", 0) for d in case["pairs"])
    remaining = max(0.0, case["target"] - mtd_total)
    g = s["target_coverage_ratio"] * remaining - stock_total
    total = 0.0
    for d, x in zip(case["pairs"], xs):
        ma = d.get("ma3", d.get("ma6", 0)) if s["sales_window"] == 3 else d.get("ma6", 0)
        demand = max(0.0, ma - d.get("mtd", 0))
        a = s["coverage_ratio"] * demand - d.get("stock", 0)
        up = s["delivery_upper"] * d.get("avg", 0)
        lo = s["delivery_lower"] * d.get("avg", 0) if (demand > 0 or remaining > 0) else 0.0
        total += (s["weight_shipment"] * x + s["weight_demand"] * max(0.0, a - x)
                  + s["weight_smoothing"] * (max(0.0, lo - x) + max(0.0, x - up)))
    return total + s["weight_target_units"] * max(0.0, g - sum(xs))
